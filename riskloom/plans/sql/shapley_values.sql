-- The champion's Shapley values from their definition, summed over every subset of a leaf's features.
-- Paths have at most four features, and shorter ones are padded with features that change nothing.
WITH splits AS (
    SELECT tree_no, node_no, leaf_value, unnest(splits, max_depth := 2) FROM tree_paths WHERE model_alias = 'champion'
),
players AS (
    SELECT tree_no, node_no, leaf_value, feature, product(share) AS share,
        row_number() OVER (PARTITION BY tree_no, node_no ORDER BY feature) - 1 AS seat
    FROM splits GROUP BY tree_no, node_no, leaf_value, feature
),
games AS (
    SELECT *, list_resize(list(share ORDER BY seat) OVER (PARTITION BY tree_no, node_no), 4, 1) AS shares FROM players
),
by_pattern AS (
    SELECT tree_no, node_no, feature, failed,
        leaf_value * (1 - (failed >> seat & 1) - share) * list_sum([
            [1 / 4, 1 / 12, 1 / 12, 1 / 4][bit_count(subset) + 1] * list_product([
                if(subset >> other & 1 = 1, 1 - (failed >> other & 1), shares[other + 1])
                FOR other IN range(4) IF other <> seat])
            FOR subset IN range(16) IF subset >> seat & 1 = 0]) AS part
    FROM (SELECT *, unnest(range(16)) AS failed FROM games)
),
patterns AS (
    SELECT population, id, tree_no, node_no,
        bit_or((coalesce(number <= threshold, list_contains(categories, text), null_left) <> went_left)::INT << seat)
            AS failed
    FROM tree_inputs JOIN splits USING (feature) JOIN players USING (tree_no, node_no, feature)
    WHERE population IN ('mart', 'request') GROUP BY ALL
),
sums AS (
    SELECT population, id, feature, sum(part) AS total
    FROM patterns JOIN by_pattern USING (tree_no, node_no, failed) GROUP BY ALL
)
SELECT population, id, feature, feature_no, label, number, text,
    if(abs(total) >= 1e-9, total, 0) AS contribution,
    if(contribution > 0, 'increases', 'decreases') AS direction,
    row_number() OVER (PARTITION BY population, id, sign(contribution) ORDER BY -abs(contribution), feature_no)
        AS strength
FROM tree_inputs JOIN model_features USING (feature) LEFT JOIN sums USING (population, id, feature)
WHERE model_alias = 'champion' AND population IN ('mart', 'request')
