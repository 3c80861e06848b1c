-- Five labelled rows from position 0 in a stable order.
SELECT comment_id, label, comment, parent_comment, subreddit, author, score, created_utc
FROM labeled_comments
ORDER BY comment_id NULLS FIRST, label NULLS FIRST, comment NULLS FIRST, parent_comment NULLS FIRST,
         subreddit NULLS FIRST, author NULLS FIRST, score NULLS FIRST, created_utc NULLS FIRST
LIMIT 5 OFFSET 0
