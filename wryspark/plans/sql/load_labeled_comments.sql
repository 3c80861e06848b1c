-- The clean training table: valid labels as int, null comment read as 'nan'.
SELECT comment_id, CAST(label AS INTEGER) AS label, coalesce(comment, 'nan') AS comment, parent_comment, subreddit, created_utc
FROM labeled_comments WHERE label IN ('0', '1')
