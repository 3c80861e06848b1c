-- Stored texts found on both sides of the 25% holdout.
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
SELECT comment, sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END) AS n_train,
       sum(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS n_test,
       count(DISTINCT comment_id) AS n_ids, min(y) = max(y) AS labels_agree
FROM parts WHERE comment IS NOT NULL
GROUP BY comment
HAVING sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END) > 0 AND sum(CASE WHEN split = 'test' THEN 1 ELSE 0 END) > 0
