-- Exact AUC per model version over all positive-negative pairs, ties counting one half.
WITH e AS ({evaluated_rows}),
s AS (SELECT model_version, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM e GROUP BY model_version, p),
r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM s
)
SELECT model_version, sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc_roc
FROM r GROUP BY model_version
