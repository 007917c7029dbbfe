WITH sums AS (SELECT feature, count(*)::INT AS n_bins, sum(iv) AS iv FROM woe_table GROUP BY feature)
SELECT feature, kind, n_bins, iv, coalesce(iv >= 0.02, false) AS selected,
    row_number() OVER (ORDER BY round(iv, 13) DESC, position)::INT AS iv_rank
FROM sums JOIN mart_columns USING (feature)
