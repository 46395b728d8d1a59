-- Precision, recall, F1 and accuracy of matured predictions at 0.35.
WITH e AS ({evaluated_rows}),
c AS (
  SELECT count(*) AS n, avg(y) AS positive_rate,
         count(*) FILTER (WHERE p < 0.35 AND y = 0) AS tn, count(*) FILTER (WHERE p >= 0.35 AND y = 0) AS fp,
         count(*) FILTER (WHERE p < 0.35 AND y = 1) AS fn, count(*) FILTER (WHERE p >= 0.35 AND y = 1) AS tp
  FROM e
), m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pr, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS rc FROM c
)
SELECT n AS rows, positive_rate, pr AS precision, rc AS recall,
       CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END AS f1, (tp + tn) / n AS accuracy
FROM m
