WITH scores AS (
    SELECT is_train, pd FROM champion_predictions JOIN application_features ON id = sk_id_curr WHERE population = 'mart'
),
deciles AS (
    SELECT list_sort(list_distinct(quantile_cont(pd, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])))[2:-2]
        AS edges
    FROM scores WHERE is_train
),
shares AS (
    SELECT len([edge FOR edge IN edges IF pd >= edge * (1 - 1e-9)]) AS bin_no,
        greatest(count(*) FILTER (is_train) / sum(count(*) FILTER (is_train)) OVER (), 1e-6) AS e,
        greatest(count(*) FILTER (NOT is_train) / sum(count(*) FILTER (NOT is_train)) OVER (), 1e-6) AS a
    FROM (SELECT *, (SELECT edges FROM deciles) AS edges FROM scores) GROUP BY bin_no
)
SELECT feature, psi, alert, drift_rank FROM mart_psi
UNION ALL
SELECT 'pd', coalesce(sum((a - e) * ln(a / e)) FILTER (isfinite(a + e)), 0) AS psi, psi > 0.2, NULL FROM shares
