WITH numbers AS (SELECT feature, number FROM mart_cells WHERE is_train AND number IS NOT NULL),
sorted AS (SELECT feature, count(*) - 1 AS last, list(number ORDER BY number) AS v FROM numbers GROUP BY feature),
deciles AS (
    SELECT feature, unnest([
        v[k * last // 10 + 1] + k * last % 10 / 10 * (v[(k * last + 9) // 10 + 1] - v[k * last // 10 + 1])
        FOR k IN range(11)]) AS edge
    FROM sorted
),
edges AS (
    SELECT * FROM deciles
    QUALIFY coalesce(edge - lag(edge) OVER (PARTITION BY feature ORDER BY edge) > 1e-9 * abs(edge), true)
),
bins AS (
    SELECT feature, (row_number() OVER rising - 1)::INT AS bin_no, if(bin_no > 0, edge, NULL) AS low,
        if(lead(edge, 2) OVER rising IS NULL, NULL, lead(edge) OVER rising) AS high
    FROM edges WINDOW rising AS (PARTITION BY feature ORDER BY edge) QUALIFY lead(edge) OVER rising IS NOT NULL
)
SELECT bins.*, count(number) AS n, n / sum(n) OVER (PARTITION BY bins.feature) AS share
FROM bins LEFT JOIN numbers ON numbers.feature = bins.feature
    AND coalesce(number >= low - 1e-9 * abs(low), true) AND coalesce(number < high - 1e-9 * abs(high), true)
WHERE coalesce(low, high) IS NOT NULL
GROUP BY bins.feature, bin_no, low, high
