WITH scores AS (SELECT * FROM candidate_scores WHERE pd BETWEEN 0 AND 1 AND cohort IN ('holdout', 'live')),
models AS (
    SELECT model_name, count(*) FILTER (cohort = 'holdout') AS n_baseline, count(*) - n_baseline AS n_current,
        quantile_cont(pd, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) FILTER (cohort = 'holdout') AS q
    FROM scores GROUP BY model_name
),
layout AS (SELECT *, [q[k] FOR k IN range(1, 12) IF k = 1 OR q[k] - q[k - 1] > 1e-9 * q[k]][2:-2] AS edges FROM models),
shares AS (
    SELECT model_name, n_baseline, n_current, len([edge FOR edge IN edges IF pd >= edge * (1 - 1e-9)]) AS bin_no,
        greatest(count(*) FILTER (cohort = 'holdout') / nullif(n_baseline, 0), 1e-6) AS e,
        greatest(count(*) FILTER (cohort = 'live') / nullif(n_current, 0), 1e-6) AS a
    FROM scores JOIN layout USING (model_name) GROUP BY model_name, n_baseline, n_current, bin_no
)
SELECT model_name, n_baseline, n_current, if(n_baseline = 0 OR n_current = 0, 0, sum((a - e) * ln(a / e))) AS psi,
    CASE WHEN psi < 0.1 THEN 'none' WHEN psi > 0.2 THEN 'significant' ELSE 'moderate' END AS severity,
    psi > 0.2 AS alert
FROM shares
GROUP BY model_name, n_baseline, n_current
