-- Default rate of matured loans per origination month.
WITH m AS (
  SELECT try_strptime(loan_origination_date, '%Y-%m-%d')::DATE AS d, "TARGET", days_past_due FROM loan_book
  WHERE lower(regexp_replace(label_is_mature, '^\s+|\s+$', '', 'g')) = 'true' AND "TARGET" IS NOT NULL
    AND regexp_matches(loan_origination_date, '^\d{4}-\d{2}-\d{2}$')
)
SELECT date_trunc('month', d)::DATE AS origination_month, count(*) AS loans, count(*) FILTER (WHERE "TARGET" = 1) AS defaults,
       count(*) FILTER (WHERE "TARGET" = 1) / count(*) AS default_rate, avg(days_past_due) AS mean_days_past_due
FROM m WHERE d IS NOT NULL GROUP BY 1
