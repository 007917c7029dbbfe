SELECT sk_id_curr, is_train, cells.feature, bin_no, coalesce(woe, 0) AS woe
FROM mart_cells AS cells
JOIN model_features AS inputs ON inputs.feature = cells.feature AND model_alias = 'challenger'
LEFT JOIN scorecard_bins AS bins ON bins.feature = cells.feature AND CASE
    WHEN bin_no = 0 THEN number IS NULL AND text IS NULL
    WHEN number IS NOT NULL THEN coalesce(number >= low, true) AND coalesce(number < high, true)
    ELSE list_contains(categories, text)
END
