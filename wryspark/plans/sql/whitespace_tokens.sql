-- Whitespace-separated tokens of every stored row.
SELECT comment_id, regexp_extract_all(comment, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+') AS tokens FROM labeled_comments
