-- The first ceil(0.25 n) labelled rows in MD5 order are held out.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
ordered AS (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:' || CAST(comment_id AS VARCHAR)), comment_id, y,
                                       comment NULLS FIRST) AS r,
           count(*) OVER () AS n
    FROM lab
),
parts AS (
    SELECT *, CASE WHEN r <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split FROM ordered
)
SELECT comment_id, y AS label, split FROM parts
