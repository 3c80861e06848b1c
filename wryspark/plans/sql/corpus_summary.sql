-- Split sizes, unlabelled count, vocabulary size and vector table shape.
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
vec_fields AS (
    SELECT string_split(regexp_replace(line, '[\s\p{Z}\x0b\x1c-\x1f\x85]+$', ''), ' ') AS f FROM word_vectors_raw
),
vec_tokens AS (
    SELECT DISTINCT f[1] AS token FROM vec_fields
    WHERE f[1] <> '' AND len(f) = 101
      AND list_bool_and(list_transform(f[2:], lambda v: regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')))
)
SELECT (SELECT count(*) FROM parts WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM parts WHERE split = 'valid') AS n_valid,
       (SELECT count(*) FROM parts WHERE split = 'test') AS n_test,
       (SELECT count(DISTINCT comment_id) FROM unlabeled_comments) AS n_unlabeled,
       (SELECT count(*) FROM vocab) AS vocab_size,
       (SELECT count(*) FROM vec_tokens) AS n_vectors,
       100 AS vector_dim,
       (SELECT count(*) FROM vocab JOIN vec_tokens USING (token) WHERE token NOT IN ('<unk>', '<pad>')) AS n_covered
