-- The inputs of each stored model, numbered in the model's order.
SELECT model_alias, model_version, intercept, generate_subscripts(features, 1) AS feature_no,
    unnest(features).name AS feature, unnest(features).label AS label, unnest(features).coef AS coef
FROM model_registry
