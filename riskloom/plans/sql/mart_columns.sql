-- Name, position and kind of every mart column.
WITH listing AS (SELECT json_keys(to_json(mart)) AS names FROM build_feature_mart AS mart LIMIT 1),
named AS (SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS position FROM listing)
SELECT *,
    CASE
        WHEN feature IN ('sk_id_curr', 'is_train', 'target') THEN NULL
        WHEN regexp_matches(feature, '^(name_|code_|flag_own_)|_type$') THEN 'categorical'
        ELSE 'numerical'
    END AS kind
FROM named
