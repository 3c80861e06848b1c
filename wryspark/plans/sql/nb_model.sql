-- Naive Bayes fitted on all labelled rows: priors and term log probabilities.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
all_toks AS (
    SELECT r, y, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}')) AS term FROM (SELECT *, row_number() OVER () AS r FROM lab)
),
vocab AS (
    SELECT term FROM (SELECT DISTINCT r, term FROM all_toks) GROUP BY term HAVING count(*) >= 2
),
v AS (SELECT count(*) AS vsize FROM vocab),
priors AS (SELECT y AS label, ln(count(*) / (SELECT count(*) FROM lab)) AS log_prior FROM lab GROUP BY y),
tc AS (SELECT t.y AS label, t.term, count(*) AS n_tc FROM all_toks t JOIN vocab USING (term) GROUP BY t.y, t.term),
nc AS (SELECT label, sum(n_tc) AS n_c FROM tc GROUP BY label),
model AS (
    SELECT c.label, vocab.term,
           ln((coalesce(tc.n_tc, 0) + 1.0) / (coalesce(nc.n_c, 0) + (SELECT vsize FROM v))) AS log_prob
    FROM vocab CROSS JOIN (VALUES (0), (1)) c(label)
    LEFT JOIN tc ON tc.label = c.label AND tc.term = vocab.term
    LEFT JOIN nc ON nc.label = c.label
),
ids AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id FROM vocab)
SELECT m.label, m.term, ids.term_id, p.log_prior, m.log_prob
FROM model m JOIN ids USING (term) JOIN priors p USING (label)
