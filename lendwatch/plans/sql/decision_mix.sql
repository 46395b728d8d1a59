-- Count and share of distinct logged predictions per decision, null decision included.
WITH cur AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
SELECT decision, count(*) AS count, count(*) / (SELECT count(*) FROM cur) AS share FROM cur GROUP BY decision
