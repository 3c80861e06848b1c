-- Both class log scores and the decision for every unlabelled comment.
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
firsts AS (
    SELECT comment_id AS id,
           arg_min_null(comment, (ingested_at, comment IS NOT NULL, comment)) AS comment,
           count(*) AS n_deliveries
    FROM unlabeled_comments GROUP BY comment_id
),
unl AS (SELECT id, coalesce(comment, 'nan') AS text FROM firsts),
occ AS (SELECT id, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}')) AS term FROM unl),
sums AS (SELECT o.id, m.label, sum(m.log_prob) AS s FROM occ o JOIN model m USING (term) GROUP BY o.id, m.label),
scores AS (
    SELECT u.id,
           (SELECT log_prior FROM priors WHERE label = 0) + coalesce(max(CASE WHEN s.label = 0 THEN s.s END), 0) AS score0,
           (SELECT log_prior FROM priors WHERE label = 1) + coalesce(max(CASE WHEN s.label = 1 THEN s.s END), 0) AS score1
    FROM unl u LEFT JOIN sums s USING (id) GROUP BY u.id
)
SELECT id, score0, score1, CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS label FROM scores
