-- Mature, scored, distinct predictions with the newest outcome known by 2026-10-15.
WITH cur AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
known AS (
  SELECT loan_account_no, days_past_due,
         row_number() OVER (PARTITION BY loan_account_no ORDER BY arrival_date DESC, reported_at DESC, days_past_due DESC) AS rn
  FROM loan_outcomes WHERE days_past_due IS NOT NULL AND arrival_date <= DATE '2026-10-15'
)
SELECT cur.*, default_probability AS p, CASE WHEN k.days_past_due >= 90 THEN 1 ELSE 0 END AS y
FROM cur JOIN known k ON k.loan_account_no = cur.loan_account_no AND k.rn = 1
WHERE cur.expected_label_date <= DATE '2026-10-15' AND default_probability IS NOT NULL AND NOT isnan(default_probability)
