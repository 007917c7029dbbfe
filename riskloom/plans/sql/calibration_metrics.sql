WITH bins AS (
    SELECT model_name, cohort, len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE <= pd]) AS bin_no,
        count(*) AS size, sum((pd - target) ** 2) AS squared, abs(sum(pd - target)) AS gap
    FROM labelled_scores GROUP BY ALL
)
SELECT model_name, cohort, sum(size)::BIGINT AS n, sum(squared) / n AS brier, sum(gap) / n AS ece
FROM bins
GROUP BY model_name, cohort
