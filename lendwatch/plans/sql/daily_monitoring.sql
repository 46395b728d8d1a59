-- Volume, score level and decision shares per prediction day and model version.
WITH cur AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
SELECT CAST(prediction_timestamp AS DATE) AS prediction_date, model_version, count(*) AS predictions,
       avg(CASE WHEN isnan(default_probability) THEN NULL ELSE default_probability END) AS mean_default_probability,
       max(CASE WHEN isnan(default_probability) THEN NULL ELSE default_probability END) AS max_default_probability,
       avg(CASE WHEN decision = 'APPROVED' THEN 1.0 ELSE 0.0 END) AS approved_share,
       avg(CASE WHEN decision = 'NEEDS_MANUAL_REVIEW' THEN 1.0 ELSE 0.0 END) AS review_share,
       avg(CASE WHEN decision = 'HIGH_RISK_MANUAL_REVIEW' THEN 1.0 ELSE 0.0 END) AS high_risk_share,
       avg(CASE WHEN loan_account_no = 'LN-PROBE-000001' THEN 1.0 ELSE 0.0 END) AS probe_share
FROM cur GROUP BY 1, 2
