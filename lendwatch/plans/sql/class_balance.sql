-- Count and share of each label value among matured loans.
WITH m AS (
  SELECT "TARGET" FROM loan_book WHERE lower(regexp_replace(label_is_mature, '^\s+|\s+$', '', 'g')) = 'true'
)
SELECT "TARGET", count(*) AS count, count(*) / (SELECT count(*) FROM m) AS share FROM m GROUP BY "TARGET"
