-- Validation id lists in length-sorted batches of 32, right-padded with id 1 to the longest list of their batch.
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
train_tokens AS (
    SELECT unnest(regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS token FROM parts WHERE split = 'train'
),
counted AS (
    SELECT token, count(*) AS freq FROM train_tokens WHERE token NOT IN ('<unk>', '<pad>') GROUP BY token
),
vocab AS (
    SELECT token, CAST(row_number() OVER (ORDER BY freq DESC, token) + 1 AS INTEGER) AS token_id, freq FROM counted
    UNION ALL SELECT '<unk>', 0, 0
    UNION ALL SELECT '<pad>', 1, 0
),
valid AS (
    SELECT comment_id, text, regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+') AS toks FROM parts WHERE split = 'valid'
),
batched AS (
    SELECT *, (row_number() OVER (ORDER BY len(toks), comment_id, text) - 1) // 32 AS batch_id,
           row_number() OVER () AS rid
    FROM valid
),
flat AS (SELECT rid, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM batched),
ided AS (SELECT f.rid, f.pos, coalesce(v.token_id, 0) AS token_id FROM flat f LEFT JOIN vocab v USING (token)),
seqs AS (SELECT rid, list(token_id ORDER BY pos) AS ids FROM ided GROUP BY rid),
listed AS (SELECT b.comment_id, b.batch_id, coalesce(s.ids, []::INTEGER[]) AS ids FROM batched b LEFT JOIN seqs s USING (rid)),
widest AS (SELECT *, max(len(ids)) OVER (PARTITION BY batch_id) AS w FROM listed)
SELECT comment_id, batch_id, list_concat(ids, list_transform(range(w - len(ids)), lambda i: 1)) AS token_ids,
       CAST(w - len(ids) AS INTEGER) AS n_pad
FROM widest
