-- PSI of every numeric mart feature, unlabelled against labelled rows.
WITH sizes AS (
    SELECT feature, position, count(number) FILTER (is_train) AS n_baseline, count(number) - n_baseline AS n_current
    FROM mart_cells WHERE kind = 'numerical' GROUP BY feature, position
),
shares AS (
    SELECT bins.feature, greatest(share, 1e-6) AS e, greatest(count(number) / n_current, 1e-6) AS a
    FROM drift_baseline AS bins
    JOIN sizes ON sizes.feature = bins.feature AND n_current > 0
    LEFT JOIN mart_cells AS cells ON cells.feature = bins.feature AND NOT is_train
        AND coalesce(number >= low - 1e-9 * abs(low), true) AND coalesce(number < high - 1e-9 * abs(high), true)
    GROUP BY bins.feature, bin_no, share, n_current
)
SELECT feature, position, n_baseline, n_current, count(e)::INT AS n_bins,
    coalesce(sum((a - e) * ln(a / e)), 0) AS psi, psi > 0.2 AS alert,
    row_number() OVER (ORDER BY round(psi, 13) DESC, position)::INT AS drift_rank
FROM sizes LEFT JOIN shares USING (feature)
GROUP BY feature, position, n_baseline, n_current
