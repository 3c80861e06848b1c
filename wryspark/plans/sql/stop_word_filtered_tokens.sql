-- Word tokens without stop words (stripped, compared case-sensitively).
WITH stops AS (
    SELECT list(DISTINCT regexp_replace(word, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS words
    FROM stop_words
)
SELECT comment_id,
       list_filter(regexp_extract_all(comment, '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains(stops.words, t)) AS tokens
FROM labeled_comments, stops
