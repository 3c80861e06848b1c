-- Each month's labels judged by naive Bayes fitted on all rows posted before the month.
WITH lab AS (
    SELECT row_number() OVER () AS r, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text,
           CAST(date_trunc('month', created_utc) AS DATE) AS month
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
months AS (SELECT DISTINCT month FROM lab),
toks AS (SELECT r, y, month, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}')) AS term FROM lab),
priors AS (
    SELECT m.month, count(*) AS n, ln(nullif(count(*) FILTER (l.y = 0), 0) / count(*)) AS p0, ln(nullif(count(*) FILTER (l.y = 1), 0) / count(*)) AS p1
    FROM months m JOIN lab l ON l.month < m.month GROUP BY m.month
),
terms AS (
    SELECT m.month, t.term, count(*) FILTER (t.y = 0) AS n0, count(*) FILTER (t.y = 1) AS n1
    FROM months m JOIN toks t ON t.month < m.month GROUP BY m.month, t.term HAVING count(DISTINCT t.r) >= 2
),
totals AS (SELECT month, count(*) AS v, sum(n0) AS n0, sum(n1) AS n1 FROM terms GROUP BY month),
sums AS (
    SELECT t.r, sum(ln((terms.n0 + 1.0) / (totals.n0 + v))) AS s0, sum(ln((terms.n1 + 1.0) / (totals.n1 + v))) AS s1
    FROM toks t JOIN terms USING (month, term) JOIN totals USING (month) GROUP BY t.r
),
scored AS (
    SELECT l.month, l.y, p.n, p0 + coalesce(s0, 0) AS score0, p1 + coalesce(s1, 0) AS score1
    FROM lab l JOIN priors p USING (month) LEFT JOIN sums USING (r)
),
pred AS (SELECT *, CASE WHEN score1 IS NULL THEN 0 WHEN score0 IS NULL OR score1 > score0 THEN 1 ELSE 0 END AS prediction FROM scored)
SELECT month, any_value(n)::BIGINT AS n_train, coalesce(any_value(v), 0)::BIGINT AS vocab_size, count(*)::BIGINT AS n_test,
       count(*) FILTER (prediction = y)::BIGINT AS n_correct, count(*) FILTER (prediction = y) / count(*) AS accuracy
FROM pred LEFT JOIN totals USING (month) GROUP BY month
