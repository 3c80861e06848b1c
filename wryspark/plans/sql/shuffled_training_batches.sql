-- Per-epoch training batches: rows shuffled by MD5 per epoch, cut into pools of 3,200 rows, length-sorted in each pool.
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
train AS (
    SELECT comment_id, comment, CAST(len(regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS INTEGER) AS n_tokens FROM parts WHERE split = 'train'
),
per_epoch AS (SELECT CAST(e AS INTEGER) AS epoch, t.* FROM train t, range(1, 21) r(e)),
pooled AS (
    SELECT *, (row_number() OVER (PARTITION BY epoch ORDER BY md5('42:' || CAST(epoch AS VARCHAR) || ':' || CAST(comment_id AS VARCHAR)),
                                                   comment_id, comment NULLS FIRST) - 1) // 3200 AS pool_id
    FROM per_epoch
)
SELECT epoch, comment_id, CAST(pool_id AS BIGINT) AS pool_id,
       CAST(pool_id * 100 + (row_number() OVER (PARTITION BY epoch, pool_id ORDER BY n_tokens, comment_id, comment NULLS FIRST) - 1) // 32 AS BIGINT) AS batch_id
FROM pooled
