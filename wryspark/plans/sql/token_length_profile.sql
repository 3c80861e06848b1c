-- Token-count profile per label with exact cumulative-share quantiles.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
t AS (SELECT y AS label, len(regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS n FROM lab),
h AS (SELECT label, n, count(*) AS c FROM t GROUP BY label, n),
cum AS (SELECT *, sum(c) OVER (PARTITION BY label ORDER BY n) AS cs, sum(c) OVER (PARTITION BY label) AS tot FROM h)
SELECT label, CAST(sum(c) AS BIGINT) AS n_rows, CAST(min(n) AS INTEGER) AS min_tokens,
       CAST(min(CASE WHEN cs >= 0.5 * tot THEN n END) AS INTEGER) AS median_tokens,
       CAST(min(CASE WHEN cs >= 0.99 * tot THEN n END) AS INTEGER) AS p99_tokens,
       CAST(max(n) AS INTEGER) AS max_tokens,
       sum(c * n) / sum(c) AS mean_tokens
FROM cum GROUP BY label
