WITH parts AS (
    SELECT sk_id_curr, is_train, feature, feature_no,
        coef * (woe - avg(woe) FILTER (is_train) OVER (PARTITION BY feature)) AS contribution
    FROM woe_transform JOIN model_features USING (feature) WHERE model_alias = 'challenger'
),
strongest AS (
    SELECT * FROM parts WHERE abs(contribution) >= 1e-9
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr, contribution > 0 ORDER BY -abs(contribution), feature_no) <= 3
)
SELECT sk_id_curr, is_train,
    row_number() OVER (PARTITION BY sk_id_curr ORDER BY contribution < 0, -abs(contribution), feature_no)::INT
        AS reason_no,
    feature, contribution, if(contribution > 0, 'increases', 'decreases') AS direction
FROM strongest
