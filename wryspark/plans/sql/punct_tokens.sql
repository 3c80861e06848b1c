-- Word runs and single punctuation marks of every stored row.
SELECT comment_id, regexp_extract_all(comment, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]') AS tokens FROM labeled_comments
