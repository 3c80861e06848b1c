-- Word tokens (runs of 2+ letters, digits, underscores) of every stored row.
SELECT comment_id, regexp_extract_all(comment, '[\p{L}\p{N}_]{2,}') AS tokens FROM labeled_comments
