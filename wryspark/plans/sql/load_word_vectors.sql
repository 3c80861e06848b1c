-- One vector per token among well-formed lines (a token and exactly 100 decimal values); the last stored line wins.
WITH lines AS (
    SELECT row_number() OVER () AS pos,
           string_split(regexp_replace(line, '[\s\p{Z}\x0b\x1c-\x1f\x85]+$', ''), ' ') AS f
    FROM word_vectors_raw
),
valid AS (
    SELECT pos, f[1] AS token, f[2:] AS vals
    FROM lines
    WHERE f[1] <> '' AND len(f) = 101
      AND list_bool_and(list_transform(f[2:], lambda v: regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
)
SELECT token, arg_max(list_transform(vals, lambda v: CAST(v AS FLOAT)), pos) AS vector
FROM valid
GROUP BY token
