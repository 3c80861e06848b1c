-- Padding of length-sorted versus hash-ordered batches of 32 on the validation part.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
s1 AS (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:' || CAST(comment_id AS VARCHAR)), comment_id, y,
                                       comment NULLS FIRST) AS r1,
           count(*) OVER () AS n1
    FROM lab
),
s2 AS (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:valid:' || CAST(comment_id AS VARCHAR)), comment_id, y,
                                       comment NULLS FIRST) AS r2,
           count(*) OVER () AS n2
    FROM s1 WHERE r1 > ceil(0.1 * n1)
),
parts AS (
    SELECT *, CASE WHEN r2 <= round(0.9 * n2) THEN 'train' ELSE 'valid' END AS split FROM s2
    UNION ALL BY NAME
    SELECT *, NULL AS r2, NULL AS n2, 'test' AS split FROM s1 WHERE r1 <= ceil(0.1 * n1)
),
v AS (SELECT comment_id, text, len(regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS n_tokens FROM parts WHERE split = 'valid'),
b AS (
    SELECT n_tokens,
           (row_number() OVER (ORDER BY n_tokens, comment_id, text) - 1) // 32 AS bs,
           (row_number() OVER (ORDER BY md5('42:' || CAST(comment_id AS VARCHAR)), comment_id, text) - 1) // 32 AS bu
    FROM v
),
ps AS (SELECT sum(m * c - s) AS pad FROM (SELECT max(n_tokens) AS m, count(*) AS c, sum(n_tokens) AS s FROM b GROUP BY bs)),
pu AS (SELECT sum(m * c - s) AS pad FROM (SELECT max(n_tokens) AS m, count(*) AS c, sum(n_tokens) AS s FROM b GROUP BY bu))
SELECT (SELECT count(*) FROM v) AS n_rows, CAST(coalesce((SELECT sum(n_tokens) FROM v), 0) AS BIGINT) AS n_tokens,
       CAST(coalesce((SELECT pad FROM ps), 0) AS BIGINT) AS pad_sorted, CAST(coalesce((SELECT pad FROM pu), 0) AS BIGINT) AS pad_unsorted
