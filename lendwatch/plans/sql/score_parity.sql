-- Spread of repeated valid scores per account and model version.
SELECT loan_account_no, model_version, count(*) AS scores, max(default_probability) - min(default_probability) AS max_abs_diff,
       max(default_probability) - min(default_probability) < 0.001 AS parity_ok
FROM model_scores WHERE default_probability IS NOT NULL AND NOT isnan(default_probability)
GROUP BY loan_account_no, model_version HAVING count(*) >= 2
