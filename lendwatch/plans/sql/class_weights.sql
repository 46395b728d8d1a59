-- Class counts and weights of matured loans with a label.
WITH m AS (
  SELECT "TARGET" FROM loan_book
  WHERE lower(regexp_replace(label_is_mature, '^\s+|\s+$', '', 'g')) = 'true' AND "TARGET" IS NOT NULL
), c AS (
  SELECT count(*) FILTER (WHERE "TARGET" = 0) AS negatives, count(*) FILTER (WHERE "TARGET" = 1) AS positives FROM m
)
SELECT negatives, positives,
       negatives / greatest(positives, 1) AS positive_weight,
       CASE WHEN negatives > 0 THEN (negatives + positives) / (2.0 * negatives) END AS balanced_weight_negative,
       CASE WHEN positives > 0 THEN (negatives + positives) / (2.0 * positives) END AS balanced_weight_positive
FROM c
