-- Word terms in at least two labelled rows, numbered in code-point order.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
docs AS (SELECT row_number() OVER () AS r, regexp_extract_all(text, '[\p{L}\p{N}_]{2,}') AS tokens FROM lab),
df AS (SELECT term, count(*) AS doc_freq FROM (SELECT DISTINCT r, unnest(tokens) AS term FROM docs) GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, doc_freq FROM df WHERE doc_freq >= 2
