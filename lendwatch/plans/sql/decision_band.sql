-- Three-way decision band of every stored score (NaN counts as missing).
SELECT score_id, default_probability,
       CASE WHEN default_probability IS NULL OR isnan(default_probability) THEN NULL
            WHEN default_probability < 0.20 THEN 'APPROVED'
            WHEN default_probability < 0.35 THEN 'NEEDS_MANUAL_REVIEW'
            ELSE 'HIGH_RISK_MANUAL_REVIEW' END AS decision
FROM model_scores
