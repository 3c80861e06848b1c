-- Shape report per saved model and tensor.
WITH t AS (
    SELECT model, tensor, count(*) AS n_rows, count(DISTINCT row_idx) AS dr, min(row_idx) AS mn, max(row_idx) AS mx,
           min(len(weights)) AS wmin, max(len(weights)) AS wmax, count(token) AS nt, count(DISTINCT token) AS dt,
           max(CASE WHEN row_idx = 0 THEN token END) AS t0, max(CASE WHEN row_idx = 1 THEN token END) AS t1
    FROM checkpoints GROUP BY model, tensor
),
e AS (SELECT model, CASE WHEN min(epoch) = max(epoch) THEN min(epoch) END AS epoch FROM checkpoints GROUP BY model)
SELECT t.model, e.epoch, t.tensor, t.n_rows,
       CAST(CASE WHEN wmin = wmax THEN wmin END AS INTEGER) AS width,
       (dr = n_rows AND mn = 0 AND mx = n_rows - 1 AND wmin = wmax AND
        CASE WHEN tensor = 'embedding' THEN nt = n_rows AND dt = n_rows AND coalesce(t0, '') = '<unk>' AND coalesce(t1, '') = '<pad>'
             ELSE nt = 0 END) AS valid
FROM t JOIN e USING (model)
