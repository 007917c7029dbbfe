WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start FROM labelled_scores
),
ranked AS (
    SELECT model_name, month_start, target, pd,
        nullif(sum(target) OVER whole, 0) AS p,
        nullif(sum(1 - target) OVER whole, 0) AS g,
        sum(target) OVER falling AS tp,
        sum(1 - target) OVER falling AS fp,
        (rank() OVER falling + tp + fp) / 2 AS mid_rank
    FROM dated
    WINDOW whole AS (PARTITION BY model_name, month_start),
        falling AS (PARTITION BY model_name, month_start ORDER BY pd DESC)
)
SELECT model_name, month_start, count(*) AS n, avg(target) AS default_rate, avg(pd) AS mean_pd,
    1 - 2 * sum(target * (mid_rank - (p + 1) / 2) / (p * g)) AS gini,
    max(tp / p - fp / g) AS ks
FROM ranked
GROUP BY ALL
