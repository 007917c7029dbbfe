WITH scores AS (SELECT coalesce(list(pd), []) AS pds FROM champion_predictions WHERE population = 'request')
SELECT upper_bound, len([pd FOR pd IN pds IF pd <= upper_bound]) AS n, len(pds) AS n_total,
    coalesce(list_sum(pds), 0) AS pd_sum
FROM (SELECT pds, unnest([0.01, 0.05, 0.1, 0.2, 0.3, 0.5, 1])::DOUBLE AS upper_bound FROM scores)
