WITH segments AS (
    SELECT model_name, CASE WHEN pd < 0.05 THEN 'low' WHEN pd < 0.15 THEN 'medium' ELSE 'high' END AS segment,
        target, pd, least(greatest(pd, 1e-6), 1 - 1e-6) AS p
    FROM labelled_scores WHERE cohort = 'holdout'
)
SELECT model_name, segment, count(*) AS n, n / sum(n) OVER (PARTITION BY model_name) AS share,
    sum(target)::BIGINT AS defaults, avg(target) AS default_rate, avg(pd) AS mean_pd,
    avg(round_even(600 + 50 * log2((1 - p) / (50 * p)), 0)) AS mean_score
FROM segments
GROUP BY model_name, segment
