-- Validation and test rows ranked by the padded lengths of comment and parent, cut into batches of 32.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
s1 AS (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:' || CAST(comment_id AS VARCHAR)), comment_id, y,
                                       comment NULLS FIRST, parent_comment NULLS FIRST) AS r1,
           count(*) OVER () AS n1
    FROM lab
),
s2 AS (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:valid:' || CAST(comment_id AS VARCHAR)), comment_id, y,
                                       comment NULLS FIRST, parent_comment NULLS FIRST) AS r2,
           count(*) OVER () AS n2
    FROM s1 WHERE r1 > ceil(0.1 * n1)
),
parts AS (
    SELECT *, CASE WHEN r2 <= round(0.9 * n2) THEN 'train' ELSE 'valid' END AS split FROM s2
    UNION ALL BY NAME
    SELECT *, NULL AS r2, NULL AS n2, 'test' AS split FROM s1 WHERE r1 <= ceil(0.1 * n1)
),
n AS (
    SELECT *, CAST(greatest(5, len(regexp_extract_all(text, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]'))) AS INTEGER) AS n_comment,
           CAST(greatest(5, len(regexp_extract_all(coalesce(parent_comment, 'nan'), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x0b\x1c-\x1f\x85]'))) AS INTEGER) AS n_parent
    FROM parts WHERE split <> 'train'
),
b AS (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY n_comment + n_parent, comment_id, comment NULLS FIRST, parent_comment NULLS FIRST) - 1) // 32 AS batch_id
    FROM n
)
SELECT split, comment_id, batch_id, n_comment, n_parent, max(n_comment) OVER w AS comment_width, max(n_parent) OVER w AS parent_width
FROM b WINDOW w AS (PARTITION BY split, batch_id)
