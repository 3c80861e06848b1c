-- The 100 most frequent training tokens without a vector.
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
vec_fields AS (
    SELECT string_split(regexp_replace(line, '[\s\p{Z}\x0b\x1c-\x1f\x85]+$', ''), ' ') AS f FROM word_vectors_raw
),
vec_tokens AS (
    SELECT DISTINCT f[1] AS token FROM vec_fields
    WHERE f[1] <> '' AND len(f) = 101
      AND list_bool_and(list_transform(f[2:], lambda v: regexp_matches(v, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')))
),
tok AS (SELECT unnest(regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+')) AS token FROM parts WHERE split = 'train'),
c AS (SELECT token, count(*) AS freq FROM tok GROUP BY token),
oov AS (SELECT * FROM c WHERE token NOT IN (SELECT token FROM vec_tokens)),
r AS (SELECT *, row_number() OVER (ORDER BY freq DESC, token) AS rank FROM oov)
SELECT CAST(rank AS INTEGER) AS rank, token, freq, lower(token) IN (SELECT token FROM vec_tokens) AS has_lower_vector
FROM r WHERE rank <= 100
