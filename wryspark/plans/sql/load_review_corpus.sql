-- Review files under reviews/{train,test}/{pos,neg}/NAME.txt with split, label, rating.
SELECT path,
       regexp_extract(path, '^reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 1) AS split,
       regexp_extract(path, '^reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 2) AS label,
       TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_extract(path, '^reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 3), '_([^_]*)$', 1), '^[+-]?[0-9]+$')
                     THEN regexp_extract(regexp_extract(path, '^reviews/(train|test)/(pos|neg)/([^/]+)\.txt$', 3), '_([^_]*)$', 1) END AS INTEGER) AS rating,
       content AS text
FROM review_files
WHERE regexp_matches(path, '^reviews/(train|test)/(pos|neg)/([^/]+)\.txt$')
