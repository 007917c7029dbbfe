SELECT sk_id_curr, is_train, feature, contribution,
    (SELECT any_value(intercept) + sum(leaf_value * list_product([1] || [split.share FOR split IN splits]))
        FROM tree_paths JOIN model_registry USING (model_alias) WHERE model_alias = 'champion') AS base_value
FROM shapley_values JOIN application_features ON id = sk_id_curr
WHERE population = 'mart'
