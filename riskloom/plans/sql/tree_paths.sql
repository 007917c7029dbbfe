-- Each leaf of the stored trees, with the splits on the way to it and the share of cover that each passes on.
WITH RECURSIVE nodes AS (SELECT model_alias, unnest(nodes, max_depth := 2) FROM model_registry),
walk AS (
    SELECT *,
        []::STRUCT(feature VARCHAR, threshold DOUBLE, categories VARCHAR[], null_left BOOL,
            went_left BOOL, share DOUBLE)[] AS splits
    FROM nodes WHERE node_no = 0
    UNION ALL
    SELECT child.*, list_append(parent.splits, {
        feature: parent.feature, threshold: parent.threshold, categories: parent.categories,
        null_left: parent.null_left, went_left: child.node_no = parent.left_no, share: child.cover / parent.cover})
    FROM walk AS parent
    JOIN nodes AS child ON child.model_alias = parent.model_alias AND child.tree_no = parent.tree_no
        AND child.node_no IN (parent.left_no, parent.right_no)
)
SELECT model_alias, tree_no, node_no, leaf_value, splits FROM walk WHERE feature IS NULL
