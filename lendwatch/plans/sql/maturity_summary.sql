-- Mature, pending and other loan counts and shares; naive against matured default rate.
WITH f AS (
  SELECT lower(regexp_replace(label_is_mature, '^\s+|\s+$', '', 'g')) AS flag, "TARGET" FROM loan_book
)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE flag = 'true') AS mature_rows,
       count(*) FILTER (WHERE flag = 'false') AS pending_rows,
       count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('true', 'false')) AS other_rows,
       count(*) FILTER (WHERE flag = 'true') / count(*) AS mature_share,
       count(*) FILTER (WHERE flag = 'false') / count(*) AS pending_share,
       avg("TARGET") AS naive_default_rate,
       avg("TARGET") FILTER (WHERE flag = 'true') AS matured_default_rate
FROM f
