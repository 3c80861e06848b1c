-- Punct tokens padded with '<pad>' to five; never truncated.
WITH t AS (SELECT comment_id, regexp_extract_all(coalesce(comment, 'nan'), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]') AS tokens FROM labeled_comments)
SELECT comment_id, list_concat(tokens, list_transform(range(greatest(5 - len(tokens), 0)), lambda i: '<pad>')) AS tokens FROM t
