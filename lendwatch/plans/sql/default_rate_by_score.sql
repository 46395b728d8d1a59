-- Default rate per bureau-score bucket among matured loans, all six buckets kept.
WITH m AS (
  SELECT CASE WHEN bureau_score = -1 THEN 'No history (-1)' WHEN bureau_score < 600 THEN '550–599' WHEN bureau_score < 650 THEN '600–649'
              WHEN bureau_score < 700 THEN '650–699' WHEN bureau_score < 750 THEN '700–749' ELSE '750–780' END AS bucket, "TARGET"
  FROM loan_book WHERE lower(regexp_replace(label_is_mature, '^\s+|\s+$', '', 'g')) = 'true' AND "TARGET" IS NOT NULL AND bureau_score IS NOT NULL
), b(bucket, bucket_order) AS (VALUES ('No history (-1)', 1), ('550–599', 2), ('600–649', 3), ('650–699', 4), ('700–749', 5), ('750–780', 6))
SELECT b.bucket, b.bucket_order, count(m."TARGET") AS loans, avg(m."TARGET") AS default_rate FROM b LEFT JOIN m USING (bucket) GROUP BY 1, 2
