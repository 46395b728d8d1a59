-- Binary predicted label at the 0.35 cut and its review wording.
SELECT score_id,
       CASE WHEN default_probability IS NULL OR isnan(default_probability) THEN NULL
            WHEN default_probability >= 0.35 THEN 1 ELSE 0 END AS predicted_label,
       CASE WHEN default_probability IS NULL OR isnan(default_probability) THEN NULL
            WHEN default_probability >= 0.35 THEN 'NEEDS REVIEW' ELSE 'APPROVED' END AS review_text
FROM model_scores
