-- Vocabulary term counts per labelled row in long form.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
docs AS (SELECT row_number() OVER () AS r, comment_id, regexp_extract_all(text, '[\p{L}\p{N}_]{2,}') AS tokens FROM lab),
df AS (SELECT term, count(*) AS doc_freq FROM (SELECT DISTINCT r, unnest(tokens) AS term FROM docs) GROUP BY term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM df WHERE doc_freq >= 2),
occ AS (SELECT r, comment_id, unnest(tokens) AS term FROM docs)
SELECT o.comment_id, v.term_id, count(*) AS n FROM occ o JOIN vocab v USING (term) GROUP BY o.r, o.comment_id, v.term_id
