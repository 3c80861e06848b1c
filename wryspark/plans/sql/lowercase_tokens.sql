-- Lower-cased whitespace tokens of every stored row.
SELECT comment_id, list_transform(regexp_extract_all(comment, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+'), lambda t: lower(t)) AS tokens FROM labeled_comments
