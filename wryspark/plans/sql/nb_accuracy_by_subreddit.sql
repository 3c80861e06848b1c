-- Naive Bayes holdout accuracy per subreddit.
WITH lab AS (
    SELECT *, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
ordered AS (
    SELECT *,
           row_number() OVER (ORDER BY md5('42:' || CAST(comment_id AS VARCHAR)), comment_id, y,
                                       comment NULLS FIRST) AS r,
           count(*) OVER () AS n
    FROM lab
),
parts AS (
    SELECT *, CASE WHEN r <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split FROM ordered
),
toks AS (
    SELECT r, y, split, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}')) AS term FROM parts
),
vocab AS (
    SELECT term FROM (SELECT DISTINCT r, term FROM toks) GROUP BY term HAVING count(*) >= 2
),
v AS (SELECT count(*) AS vsize FROM vocab),
train AS (SELECT * FROM parts WHERE split = 'train'),
priors AS (SELECT y AS label, ln(count(*) / (SELECT count(*) FROM train)) AS log_prior FROM train GROUP BY y),
tc AS (
    SELECT t.y AS label, t.term, count(*) AS n_tc FROM toks t JOIN vocab USING (term)
    WHERE t.split = 'train' GROUP BY t.y, t.term
),
nc AS (SELECT label, sum(n_tc) AS n_c FROM tc GROUP BY label),
model AS (
    SELECT c.label, vocab.term,
           ln((coalesce(tc.n_tc, 0) + 1.0) / (coalesce(nc.n_c, 0) + (SELECT vsize FROM v))) AS log_prob
    FROM vocab CROSS JOIN (VALUES (0), (1)) c(label)
    LEFT JOIN tc ON tc.label = c.label AND tc.term = vocab.term
    LEFT JOIN nc ON nc.label = c.label
),
sums AS (
    SELECT t.r, m.label AS cls, sum(m.log_prob) AS s
    FROM toks t JOIN model m ON m.term = t.term
    WHERE t.split = 'test' GROUP BY t.r, m.label
),
scored AS (
    SELECT p.r, p.y AS label, p.subreddit,
           (SELECT log_prior FROM priors WHERE label = 0) + coalesce(max(CASE WHEN s.cls = 0 THEN s.s END), 0) AS score0,
           (SELECT log_prior FROM priors WHERE label = 1) + coalesce(max(CASE WHEN s.cls = 1 THEN s.s END), 0) AS score1
    FROM parts p LEFT JOIN sums s ON s.r = p.r
    WHERE p.split = 'test' GROUP BY p.r, p.y, p.subreddit
),
pred AS (SELECT *, CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS prediction FROM scored)
SELECT subreddit, count(*) AS n_holdout, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM pred GROUP BY subreddit
