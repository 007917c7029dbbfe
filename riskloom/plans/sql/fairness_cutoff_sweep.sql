WITH overall AS (
    SELECT model_name, cutoff_pct, avg((pd < cutoff_pct / 100)::INT) AS approval_rate
    FROM (SELECT *, unnest(range(1, 51))::INT AS cutoff_pct FROM labelled_scores WHERE cohort = 'holdout')
    GROUP BY ALL
),
rates AS (
    SELECT model_name, attribute, group_name, cutoff_pct,
        avg((pd < cutoff_pct / 100)::INT) AS approved,
        coalesce(avg((pd >= cutoff_pct / 100)::INT) FILTER (target = 1), 0) AS tpr,
        coalesce(avg((pd >= cutoff_pct / 100)::INT) FILTER (target = 0), 0) AS fpr
    FROM (SELECT *, unnest(range(1, 51))::INT AS cutoff_pct FROM audited_scores)
    GROUP BY ALL
)
SELECT model_name, attribute, cutoff_pct, approval_rate, count(*)::INT AS n_groups,
    max(approved) - min(approved) AS parity_gap,
    greatest(max(tpr) - min(tpr), max(fpr) - min(fpr)) AS odds_gap,
    min(approved) / nullif(max(approved), 0) AS disparate_impact,
    coalesce(disparate_impact < 0.8 - 1e-14, false) AS flagged
FROM rates JOIN overall USING (model_name, cutoff_pct)
GROUP BY model_name, attribute, cutoff_pct, approval_rate
