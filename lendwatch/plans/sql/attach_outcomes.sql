-- Newest outcome known by 2026-10-15 attached to every matured prediction.
WITH cur AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log),
known AS (
  SELECT loan_account_no, days_past_due, arrival_date,
         row_number() OVER (PARTITION BY loan_account_no ORDER BY arrival_date DESC, reported_at DESC, days_past_due DESC) AS rn
  FROM loan_outcomes WHERE days_past_due IS NOT NULL AND arrival_date <= DATE '2026-10-15'
)
SELECT cur.prediction_id, cur.loan_account_no,
       coalesce(cur.expected_label_date <= DATE '2026-10-15', false) AS is_mature,
       CASE WHEN cur.expected_label_date <= DATE '2026-10-15' AND k.days_past_due IS NOT NULL THEN CASE WHEN k.days_past_due >= 90 THEN 1 ELSE 0 END END AS "actual_TARGET",
       CASE WHEN cur.expected_label_date <= DATE '2026-10-15' THEN k.days_past_due END AS actual_days_past_due,
       CASE WHEN cur.expected_label_date <= DATE '2026-10-15' AND k.days_past_due IS NOT NULL THEN k.arrival_date END AS actual_label_arrival_date
FROM cur LEFT JOIN known k ON k.loan_account_no = cur.loan_account_no AND k.rn = 1
