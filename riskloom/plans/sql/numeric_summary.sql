WITH sorted AS (
    SELECT feature, count(number) AS n, count(*) - n AS null_count, avg(number) AS mean,
        stddev_samp(number) AS std, list(number ORDER BY number) AS numbers
    FROM mart_cells WHERE kind = 'numerical' GROUP BY feature
)
SELECT * EXCLUDE (numbers),
    numbers[1] AS min_value,
    numbers[floor(0.25 * (n - 1) + 1.5)::BIGINT] AS p25,
    numbers[floor(0.5 * (n - 1) + 1.5)::BIGINT] AS p50,
    numbers[floor(0.75 * (n - 1) + 1.5)::BIGINT] AS p75,
    numbers[n] AS max_value
FROM sorted
