-- Specials, then the 25,000 most frequent training-review punct tokens.
WITH rev AS (
    SELECT path, content FROM review_files WHERE regexp_matches(path, '^reviews/train/(pos|neg)/([^/]+)\.txt$')
),
tr AS (SELECT *, row_number() OVER (ORDER BY md5('1234:' || path), path) AS r, count(*) OVER () AS n FROM rev),
tok AS (SELECT unnest(regexp_extract_all(content, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]')) AS token FROM tr WHERE r <= round(0.7 * n)),
c AS (SELECT token, count(*) AS freq FROM tok WHERE token NOT IN ('<unk>', '<pad>') GROUP BY token),
ranked AS (SELECT token, row_number() OVER (ORDER BY freq DESC, token) AS rk, freq FROM c)
SELECT token, CAST(rk + 1 AS INTEGER) AS token_id, freq FROM ranked WHERE rk <= 25000
UNION ALL SELECT '<unk>', 0, 0
UNION ALL SELECT '<pad>', 1, 0
