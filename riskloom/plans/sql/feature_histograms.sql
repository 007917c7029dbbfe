WITH numbers AS (
    UNPIVOT (
        SELECT ext_source_2, credit_income_ratio, if(is_train, -days_birth / 365, NULL) AS age_years
        FROM application_features
    ) ON COLUMNS(*) INTO NAME feature VALUE number
),
ranges AS (
    SELECT feature, if(min(number) = max(number), 0.5, 0) AS padding,
        if(feature = 'credit_income_ratio', 0, min(number) - padding) AS a,
        if(feature = 'credit_income_ratio', 20, max(number) + padding) AS b
    FROM numbers GROUP BY feature
),
bins AS (
    SELECT feature, i::INT AS bin_no, a + i * ((b - a) / 50) AS low, if(i = 49, b, a + (i + 1) * ((b - a) / 50)) AS high
    FROM (SELECT *, unnest(range(50)) AS i FROM ranges)
)
SELECT bins.*, count(number) AS n
FROM bins LEFT JOIN numbers
    ON numbers.feature = bins.feature AND number >= low AND (number < high OR bin_no = 49 AND number = high)
GROUP BY ALL
