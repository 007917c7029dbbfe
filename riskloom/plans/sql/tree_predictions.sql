-- The uncalibrated PD of each stored tree model, found by walking every tree from its root.
WITH RECURSIVE nodes AS (SELECT model_alias, unnest(nodes, max_depth := 2) FROM model_registry),
walk AS (
    SELECT population, id, root.model_alias, root.tree_no, 0 AS node_no
    FROM (
        SELECT *,
            unnest((SELECT list({model_alias: model_alias, tree_no: tree_no}) FROM nodes WHERE node_no = 0)) AS root
        FROM (SELECT DISTINCT population, id FROM tree_inputs)
    )
    UNION ALL
    SELECT population, id, model_alias, tree_no,
        if(coalesce(number <= threshold, list_contains(categories, text), null_left), left_no, right_no)
    FROM walk JOIN nodes USING (model_alias, tree_no, node_no) JOIN tree_inputs USING (population, id, feature)
),
predicted AS (
    SELECT population, id, model_alias, model_version,
        1 / (1 + exp(-any_value(intercept) - sum(leaf_value ORDER BY tree_no))) AS pd
    FROM walk JOIN nodes USING (model_alias, tree_no, node_no) JOIN model_registry USING (model_alias)
    WHERE feature IS NULL GROUP BY ALL
)
SELECT * EXCLUDE (p), round_even(600 + 50 * log2((1 - p) / (50 * p)), 0)::INT AS score,
    CASE WHEN pd < 0.05 THEN 'low' WHEN pd < 0.15 THEN 'medium' ELSE 'high' END AS segment
FROM (SELECT *, least(greatest(pd, 1e-6), 1 - 1e-6) AS p FROM predicted)
