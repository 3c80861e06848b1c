-- Valid labelled rows split 90/10 in MD5 order: the first ceil(10%) are 'valid', texts as stored.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y FROM labeled_comments WHERE label IN ('0', '1')
),
ordered AS (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:' || CAST(comment_id AS VARCHAR)), comment_id, y,
                                       comment NULLS FIRST) AS r,
           count(*) OVER () AS n
    FROM lab
)
SELECT comment_id, CASE WHEN r <= ceil(0.1 * n) THEN 'valid' ELSE 'train' END AS split, y AS label, comment, parent_comment
FROM ordered
