-- The ROC curve of each model and cohort.
WITH tallies AS (
    SELECT model_name, cohort, pd AS threshold, sum(target)::BIGINT AS positives, count(*) - positives AS negatives
    FROM labelled_scores GROUP BY model_name, cohort, pd
)
SELECT *,
    (sum(positives) OVER falling)::BIGINT AS tp,
    (sum(negatives) OVER falling)::BIGINT AS fp,
    sum(positives) OVER whole AS defaults,
    sum(negatives) OVER whole AS goods,
    tp / nullif(defaults, 0) AS tpr,
    fp / nullif(goods, 0) AS fpr
FROM tallies
WINDOW whole AS (PARTITION BY model_name, cohort), falling AS (PARTITION BY model_name, cohort ORDER BY threshold DESC)
