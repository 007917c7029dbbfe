WITH segments AS (
    SELECT population, id, segment, count(*) OVER (PARTITION BY segment) AS size
    FROM champion_predictions WHERE population = 'mart'
)
SELECT segment, feature, count(*) AS n_cited, count(*) FILTER (strength = 1) AS n_first,
    count(*) / any_value(size) AS share, avg(contribution) AS mean_contribution
FROM segments JOIN shapley_values USING (population, id)
WHERE contribution > 0 AND strength <= 3
GROUP BY ALL
