SELECT id AS request_id, pd AS raw_pd, calibrated_pd AS pd,
    round_even(600 + 50 * log2((1 - p) / (50 * p)), 0)::INT AS score,
    CASE WHEN calibrated_pd < 0.05 THEN 'low' WHEN calibrated_pd < 0.15 THEN 'medium' ELSE 'high' END AS segment
FROM (SELECT *, least(greatest(calibrated_pd, 1e-6), 1 - 1e-6) AS p FROM champion_predictions)
WHERE population = 'request'
