WITH texts AS (
    SELECT sk_id_curr, is_train, feature || '_code' AS feature, coalesce(text, '__NA__') AS text
    FROM mart_cells WHERE kind = 'categorical'
),
dictionary AS (
    SELECT feature, text, row_number() OVER (PARTITION BY feature ORDER BY text) - 1 AS code
    FROM texts WHERE is_train GROUP BY feature, text
),
coded AS (
    SELECT sk_id_curr, is_train, feature,
        coalesce(code, (SELECT count(*) FROM dictionary AS d WHERE d.feature = texts.feature))::INT AS code
    FROM texts LEFT JOIN dictionary USING (feature, text)
)
SELECT * FROM coded PIVOT (any_value(code) FOR feature IN (
    'name_contract_type_code', 'code_gender_code', 'flag_own_car_code', 'flag_own_realty_code',
    'name_income_type_code', 'name_education_type_code', 'name_family_status_code',
    'name_housing_type_code', 'occupation_type_code', 'organization_type_code'))
