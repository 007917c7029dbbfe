WITH correlations AS (
    SELECT feature, position, corr(number, target) AS correlation
    FROM mart_cells WHERE is_train AND number IS NOT NULL
    GROUP BY ALL HAVING min(number) < max(number) AND min(target) < max(target)
)
SELECT feature, correlation,
    row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, position)::INT AS correlation_rank
FROM correlations
QUALIFY correlation_rank <= 15
