-- One row per application and feature, with its value as a number or as text.
WITH spelled AS (
    SELECT sk_id_curr, is_train, target, COLUMNS(* EXCLUDE (sk_id_curr, is_train, target))::VARCHAR
    FROM build_feature_mart
),
cells AS (
    SELECT * FROM spelled
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, is_train, target))))
)
SELECT sk_id_curr, is_train, target, feature, position, kind,
    if(kind = 'numerical', try_cast(cell AS DOUBLE), NULL) AS number,
    if(kind = 'categorical', cell, NULL) AS text
FROM cells JOIN mart_columns USING (feature)
