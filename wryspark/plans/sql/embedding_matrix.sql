-- The training vocabulary aligned with word vectors: the exact token's vector, else 100 zeros (specials always zero).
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
lines AS (
    SELECT row_number() OVER () AS pos,
           string_split(regexp_replace(line, '[\s\p{Z}\x0b\x1c-\x1f\x85]+$', ''), ' ') AS f
    FROM word_vectors_raw
),
valid AS (
    SELECT pos, f[1] AS token, f[2:] AS vals
    FROM lines
    WHERE f[1] <> '' AND len(f) = 101
      AND list_bool_and(list_transform(f[2:], lambda v: regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
vectors AS (SELECT token, arg_max(list_transform(vals, lambda v: CAST(v AS FLOAT)), pos) AS vector FROM valid GROUP BY token)
SELECT v.token_id, v.token,
       w.vector IS NOT NULL AND v.token NOT IN ('<unk>', '<pad>') AS has_vector,
       CASE WHEN w.vector IS NOT NULL AND v.token NOT IN ('<unk>', '<pad>') THEN w.vector
            ELSE list_transform(range(100), lambda i: CAST(0 AS FLOAT)) END AS vector
FROM vocab v LEFT JOIN vectors w USING (token)
