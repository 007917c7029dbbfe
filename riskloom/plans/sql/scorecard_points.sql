WITH inputs AS (SELECT *, count(*) OVER () AS m FROM model_features WHERE model_alias = 'challenger'),
counts AS (SELECT feature, bin_no, count(*) AS n FROM woe_transform GROUP BY ALL)
SELECT feature, bin_no, woe,
    (600 - 50 / ln(2) * ln(20)) / m - 50 / ln(2) * (coef * woe + intercept / m) AS points,
    coalesce(n, 0) AS n
FROM scorecard_bins JOIN inputs USING (feature) LEFT JOIN counts USING (feature, bin_no)
