-- Days from expected label date to the first outcome report, per prediction month.
WITH cur AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
first AS (SELECT loan_account_no, min(arrival_date) AS a FROM loan_outcomes GROUP BY 1),
j AS (SELECT date_trunc('month', prediction_timestamp)::DATE AS prediction_month, f.a, f.a - cur.expected_label_date AS lat
      FROM cur LEFT JOIN first f USING (loan_account_no))
SELECT prediction_month, count(*) AS predictions, count(a) AS reported, quantile_cont(lat, 0.5) AS median_latency_days,
       avg(CASE WHEN lat > 30 THEN 1.0 ELSE 0.0 END) FILTER (WHERE a IS NOT NULL) AS late_share
FROM j GROUP BY 1
