-- What the trees are applied to: the mart as it is, with form fields only and under stress, and the requests.
WITH cells AS (SELECT * FROM mart_cells WHERE feature IN (SELECT feature FROM model_features)),
form AS (SELECT first(COLUMNS(*)) AS "\0" FROM request_features)
SELECT 'mart' AS population, sk_id_curr AS id, feature, number, text FROM cells
UNION ALL
SELECT 'form', sk_id_curr, feature, if(on_form, number, NULL), if(on_form, text, NULL)
FROM (SELECT *, list_contains((SELECT json_keys(to_json(form)) FROM form), feature) AS on_form FROM cells)
UNION ALL
SELECT 'stress', sk_id_curr, feature,
    CASE
        WHEN feature IN ('ext_source_2', 'ext_source_3') THEN number - 0.15::DOUBLE
        WHEN feature = 'amt_credit' THEN number * 1.4::DOUBLE
        WHEN feature = 'days_employed' THEN number * 1.3::DOUBLE
        ELSE number
    END,
    text
FROM cells WHERE is_train
UNION ALL
SELECT 'request', request_id, feature, number, text
FROM (SELECT request_id, unnest((SELECT list(DISTINCT feature) FROM model_features)) AS feature FROM request_features)
LEFT JOIN request_cells USING (request_id, feature)
