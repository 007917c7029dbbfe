WITH predictions AS (
    SELECT model_version, id AS sk_id_curr, pd FROM tree_predictions WHERE population = 'mart'
    UNION ALL
    SELECT model_version, sk_id_curr, pd FROM scorecard_scoring
),
ranked AS (
    SELECT model_version, target, pd,
        nullif(sum(target) OVER whole, 0) AS p,
        nullif(sum(1 - target) OVER whole, 0) AS g,
        sum(target) OVER falling AS tp,
        sum(1 - target) OVER falling AS fp,
        (rank() OVER falling + tp + fp) / 2 AS mid_rank,
        avg(pd - target) OVER (PARTITION BY model_version, len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE <= pd]))
            AS gap
    FROM predictions JOIN application_train USING (sk_id_curr)
    WINDOW whole AS (PARTITION BY model_version), falling AS (PARTITION BY model_version ORDER BY pd DESC)
)
SELECT model_version, model_alias, count(*) AS n, sum(target)::BIGINT AS defaults, avg(pd) AS mean_pd,
    1 - sum(target * (mid_rank - (p + 1) / 2) / (p * g)) AS roc_auc,
    2 * roc_auc - 1 AS gini,
    max(tp / p - fp / g) AS ks,
    sum(target / p * tp / (tp + fp)) FILTER (g > 0) AS pr_auc,
    avg((pd - target) ** 2) AS brier,
    avg(abs(gap)) AS ece
FROM ranked JOIN model_registry USING (model_version)
GROUP BY model_version, model_alias
