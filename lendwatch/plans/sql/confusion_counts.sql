-- Confusion counts of matured predictions at 0.35.
WITH e AS ({evaluated_rows})
SELECT count(*) FILTER (WHERE p < 0.35 AND y = 0) AS true_negative,
       count(*) FILTER (WHERE p >= 0.35 AND y = 0) AS false_positive,
       count(*) FILTER (WHERE p < 0.35 AND y = 1) AS false_negative,
       count(*) FILTER (WHERE p >= 0.35 AND y = 1) AS true_positive
FROM e
