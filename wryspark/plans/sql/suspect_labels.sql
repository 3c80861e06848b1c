-- Labelled rows whose label the model of the other four folds contradicts, with both log scores.
WITH settings AS (SELECT 0 AS setting),
lab AS (
    SELECT row_number() OVER () AS r, comment_id, CAST(label AS INTEGER) AS y, coalesce(comment, 'nan') AS text,
           CAST('0x' || substr(md5('42:' || CAST(comment_id AS VARCHAR)), 1, 8) AS BIGINT) % 5 AS fold
    FROM labeled_comments
    WHERE label IN ('0', '1')
),
toks AS (SELECT 0 AS setting, r, y, fold, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}')) AS term FROM lab),
vocab AS (
    SELECT setting, term FROM (SELECT DISTINCT setting, r, term FROM toks) GROUP BY setting, term HAVING count(*) >= 2
),
v AS (SELECT setting, count(*) AS vsize FROM vocab GROUP BY setting),
folds AS (SELECT f AS fold FROM range(5) t(f)),
-- A class without rows outside a fold has no prior there.
priors AS (
    SELECT f.fold, c.y, ln(nullif(count(*) FILTER (l.y = c.y), 0) / count(*)) AS log_prior
    FROM folds f JOIN lab l ON l.fold <> f.fold CROSS JOIN (VALUES (0), (1)) c(y) GROUP BY f.fold, c.y
),
own AS (SELECT setting, fold, y, term, count(*) AS n FROM toks JOIN vocab USING (setting, term) GROUP BY setting, fold, y, term),
tc AS (SELECT setting, f.fold, o.y, term, sum(n) AS n FROM folds f JOIN own o ON o.fold <> f.fold GROUP BY setting, f.fold, o.y, term),
nc AS (SELECT setting, fold, y, sum(n) AS n FROM tc GROUP BY setting, fold, y),
sums AS (
    SELECT t.setting, t.r, c.y AS cls, sum(ln((coalesce(tc.n, 0) + 1.0) / (coalesce(nc.n, 0) + v.vsize))) AS s
    FROM toks t JOIN vocab USING (setting, term) JOIN v USING (setting) CROSS JOIN (VALUES (0), (1)) c(y)
    LEFT JOIN tc ON tc.setting = t.setting AND tc.fold = t.fold AND tc.y = c.y AND tc.term = t.term
    LEFT JOIN nc ON nc.setting = t.setting AND nc.fold = t.fold AND nc.y = c.y
    GROUP BY t.setting, t.r, c.y
),
scored AS (
    SELECT s.setting, l.r, l.comment_id, l.y,
           p0.log_prior + coalesce(s0.s, 0) AS score0, p1.log_prior + coalesce(s1.s, 0) AS score1
    FROM settings s CROSS JOIN lab l
    LEFT JOIN priors p0 ON p0.fold = l.fold AND p0.y = 0
    LEFT JOIN priors p1 ON p1.fold = l.fold AND p1.y = 1
    LEFT JOIN sums s0 ON s0.setting = s.setting AND s0.r = l.r AND s0.cls = 0
    LEFT JOIN sums s1 ON s1.setting = s.setting AND s1.r = l.r AND s1.cls = 1
),
pred AS (SELECT *, CASE WHEN score1 IS NULL THEN 0 WHEN score0 IS NULL OR score1 > score0 THEN 1 ELSE 0 END AS prediction FROM scored)
SELECT comment_id, y AS label, CASE WHEN y = 0 THEN score0 ELSE score1 END AS score_label,
       CASE WHEN y = 0 THEN score1 ELSE score0 END AS score_other
FROM pred WHERE prediction <> y
