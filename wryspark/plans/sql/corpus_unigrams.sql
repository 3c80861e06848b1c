-- Occurrences of every punct token over all stored rows.
SELECT token, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(comment, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]')) AS token FROM labeled_comments)
GROUP BY token
