-- Validation and test reviews in length-sorted batches of 64 per part.
WITH rev AS (
    SELECT path, regexp_extract(path, '^reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 1) AS split0,
           CASE WHEN regexp_extract(path, '^reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 2) = 'pos' THEN 1 ELSE 0 END AS label,
           CAST(len(regexp_extract_all(content, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]')) AS INTEGER) AS n_tokens
    FROM review_files WHERE regexp_matches(path, '^reviews/(train|test)/(pos|neg)/([^/]+)\.txt$')
),
tr AS (
    SELECT *, row_number() OVER (ORDER BY md5('1234:' || path), path) AS r, count(*) OVER () AS n FROM rev WHERE split0 = 'train'
),
parts AS (
    SELECT path, 'valid' AS split, label, n_tokens FROM tr WHERE r > round(0.7 * n)
    UNION ALL SELECT path, 'test', label, n_tokens FROM rev WHERE split0 = 'test'
)
SELECT path, split, label, n_tokens, (row_number() OVER (PARTITION BY split ORDER BY n_tokens, path) - 1) // 64 AS batch_id
FROM parts
