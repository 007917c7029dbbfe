-- The ROC area is taken from mid-ranks here, not from the curve.
WITH ranked AS (
    SELECT model_name, cohort, target,
        nullif(sum(target) OVER whole, 0) AS p,
        nullif(sum(1 - target) OVER whole, 0) AS g,
        sum(target) OVER falling AS tp,
        sum(1 - target) OVER falling AS fp,
        (rank() OVER falling + tp + fp) / 2 AS mid_rank
    FROM labelled_scores
    WINDOW whole AS (PARTITION BY model_name, cohort), falling AS (PARTITION BY model_name, cohort ORDER BY pd DESC)
)
SELECT model_name, cohort, count(*) AS n, sum(target)::BIGINT AS defaults,
    1 - sum(target * (mid_rank - (p + 1) / 2) / (p * g)) AS roc_auc,
    2 * roc_auc - 1 AS gini,
    max(tp / p - fp / g) AS ks,
    sum(target / p * tp / (tp + fp)) FILTER (g > 0) AS pr_auc
FROM ranked
GROUP BY model_name, cohort
