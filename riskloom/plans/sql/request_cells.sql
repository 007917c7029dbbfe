-- One row per valid request and request feature.
WITH cells AS (
    SELECT * FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id))::VARCHAR FROM request_features)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (request_id))))
)
SELECT request_id, feature, kind,
    if(kind = 'numerical', try_cast(cell AS DOUBLE), NULL) AS number,
    if(kind = 'categorical', cell, NULL) AS text
FROM cells JOIN mart_columns USING (feature)
