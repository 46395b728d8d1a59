-- Asset cost over monthly income; null for zero or null income.
SELECT loan_account_no,
       CASE WHEN total_income IS NULL OR total_income = 0 OR loan_asset_cost IS NULL THEN NULL
            ELSE loan_asset_cost / total_income END AS loan_to_income_ratio
FROM loan_book
