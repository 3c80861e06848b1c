-- Texts under two or more comment ids, with label counts.
SELECT comment, count(DISTINCT comment_id) AS n_ids, count(*) AS n_rows,
       sum(CASE WHEN label = '0' THEN 1 ELSE 0 END) AS n_label0, sum(CASE WHEN label = '1' THEN 1 ELSE 0 END) AS n_label1
FROM labeled_comments
WHERE label IN ('0', '1') AND comment IS NOT NULL
GROUP BY comment HAVING count(DISTINCT comment_id) >= 2
