WITH sums AS (
    SELECT sk_id_curr, is_train, model_version, any_value(intercept) + sum(coef * woe ORDER BY feature_no) AS z
    FROM woe_transform JOIN model_features USING (feature) WHERE model_alias = 'challenger' GROUP BY ALL
)
SELECT sk_id_curr, is_train, 1 / (1 + exp(-z)) AS pd, 600 - 50 / ln(2) * (z + ln(20)) AS points, model_version
FROM sums
