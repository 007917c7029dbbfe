WITH ranked AS (
    SELECT model_name, n, roc_auc, gini, ks, pr_auc,
        row_number() OVER (ORDER BY round(gini, 12) DESC, model_name)::INT AS gini_rank,
        gini - max(gini) FILTER (model_name = 'scorecard') OVER () AS gini_gap
    FROM discrimination_report WHERE cohort = 'holdout' AND gini IS NOT NULL
)
SELECT *, if(max(gini_gap) OVER () <= 0.03, model_name = 'scorecard', gini_rank = 1) AS is_champion FROM ranked
