WITH cells AS (SELECT * FROM request_cells JOIN request_dates USING (request_id) WHERE kind = 'numerical'),
shares AS (
    SELECT request_date, feature, count(number) AS n_current, if(share IS NULL, NULL, greatest(share, 1e-6)) AS e,
        greatest(count(number) FILTER (
            coalesce(number >= low - 1e-9 * abs(low), true) AND coalesce(number < high - 1e-9 * abs(high), true)
        ) / nullif(n_current, 0), 1e-6) AS a
    FROM cells LEFT JOIN drift_baseline USING (feature) GROUP BY request_date, feature, bin_no, share
)
SELECT request_date, feature, n_current, if(n_current = 0, 0, coalesce(sum((a - e) * ln(a / e)), 0)) AS psi,
    psi > 0.2 AS alert
FROM shares
GROUP BY request_date, feature, n_current
