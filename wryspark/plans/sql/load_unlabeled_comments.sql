-- One row per comment id from its first delivery, with the delivery count.
SELECT comment_id AS id,
       coalesce(arg_min_null(comment, (ingested_at, comment IS NOT NULL, comment)), 'nan') AS comment,
       arg_min_null(created_utc, (ingested_at, comment IS NOT NULL, comment)) AS created_utc,
       min(ingested_at) AS ingested_at,
       count(*) AS n_deliveries
FROM unlabeled_comments GROUP BY comment_id
