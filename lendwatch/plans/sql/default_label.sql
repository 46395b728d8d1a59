-- Label derived from days past due, and its agreement with the stored label.
SELECT loan_account_no, days_past_due, "TARGET",
       CASE WHEN days_past_due IS NULL THEN NULL WHEN days_past_due >= 90 THEN 1 ELSE 0 END AS default_label,
       "TARGET" = CASE WHEN days_past_due IS NULL THEN NULL WHEN days_past_due >= 90 THEN 1 ELSE 0 END AS target_agrees
FROM loan_book
