WITH arrivals AS (
    SELECT DISTINCT request_id, request_date, epoch_us(request_date + INTERVAL 2 DAY) AS deadline,
        epoch_us(received_at) < deadline AS timely
    FROM score_requests JOIN request_dates USING (request_id)
),
form AS (
    SELECT pd FROM champion_predictions JOIN application_train ON id = sk_id_curr WHERE population = 'form'
),
deciles AS (
    SELECT edge FROM (SELECT unnest(quantile_cont(pd, [0, .1, .2, .3, .4, .5, .6, .7, .8, .9, 1])) AS edge FROM form)
    QUALIFY coalesce(edge > lag(edge) OVER (ORDER BY edge) * (1 + 1e-9), true)
),
pd_bins AS (
    SELECT row_number() OVER rising AS bin_no, if(lag(edge) OVER rising IS NULL, NULL, edge) AS low,
        if(lead(edge, 2) OVER rising IS NULL, NULL, lead(edge) OVER rising) AS high
    FROM deciles WINDOW rising AS (ORDER BY edge) QUALIFY lead(edge) OVER rising IS NOT NULL
),
baseline AS (
    SELECT feature, bin_no, low, high, share FROM drift_baseline
    UNION ALL
    SELECT 'pd', bin_no, low, high,
        avg((coalesce(pd >= low * (1 - 1e-9), true) AND coalesce(pd < high * (1 - 1e-9), true))::INT)
    FROM pd_bins, form GROUP BY ALL
),
cells AS (
    SELECT request_id, feature, number FROM request_cells WHERE kind = 'numerical'
    UNION ALL
    SELECT id, 'pd', pd FROM champion_predictions WHERE population = 'request'
),
shares AS (
    SELECT request_date, feature, count(number) FILTER (timely) AS n_current, count(*) FILTER (NOT timely) AS n_late,
        if(share IS NULL, NULL, greatest(share, 1e-6)) AS e,
        greatest(count(number) FILTER (
            timely AND coalesce(number >= low - 1e-9 * abs(low), true)
            AND coalesce(number < high - 1e-9 * abs(high), true)
        ) / nullif(n_current, 0), 1e-6) AS a
    FROM cells JOIN arrivals USING (request_id) LEFT JOIN baseline USING (feature)
    WHERE deadline <= (SELECT max(epoch_us(received_at)) FROM score_requests)
    GROUP BY request_date, feature, bin_no, share HAVING bool_or(timely)
)
SELECT request_date, feature, n_current, if(n_current = 0, 0, coalesce(sum((a - e) * ln(a / e)), 0)) AS psi,
    psi > 0.2 AS alert, n_late
FROM shares
GROUP BY request_date, feature, n_current, n_late
