WITH latest AS (
    SELECT model_name, sk_id_curr, target, pd FROM labelled_scores WHERE cohort = 'holdout'
    QUALIFY row_number() OVER (PARTITION BY model_name, sk_id_curr ORDER BY scored_at DESC, pd DESC) = 1
),
paired AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, sk_id_curr, target, a.pd AS pd_a, b.pd AS pd_b
    FROM latest AS a JOIN latest AS b USING (sk_id_curr, target) WHERE a.model_name < b.model_name
),
placements AS (
    SELECT model_a, model_b, own.sk_id_curr, own.target,
        avg((1 + sign(own.pd_a - other.pd_a) * nullif(own.target - other.target, 0)) / 2) AS a,
        avg((1 + sign(own.pd_b - other.pd_b) * nullif(own.target - other.target, 0)) / 2) AS b
    FROM paired AS own JOIN paired AS other USING (model_a, model_b) GROUP BY ALL
),
sums AS (
    SELECT model_a, model_b, count(*) AS n, count(*) FILTER (target = 1) AS defaults,
        avg(a) FILTER (target = 1) AS area_a, avg(b) FILTER (target = 1) AS area_b,
        var_samp(a - b) FILTER (target = 1) AS v1, var_samp(a - b) FILTER (target = 0) AS v0
    FROM placements GROUP BY ALL
)
SELECT model_a, model_b, n, defaults,
    if(v1 + v0 IS NULL, NULL, 2 * area_a - 1) AS gini_a, if(v1 + v0 IS NULL, NULL, 2 * area_b - 1) AS gini_b,
    gini_a - gini_b AS gini_gap, 2 * sqrt(v1 / defaults + v0 / (n - defaults)) AS std_error,
    gini_gap - 1.96 * std_error AS ci_low, gini_gap + 1.96 * std_error AS ci_high,
    coalesce(ci_low > 0 OR ci_high < 0, false) AS significant
FROM sums
