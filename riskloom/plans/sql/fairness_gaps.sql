SELECT model_name, attribute, count(*)::INT AS n_groups,
    max(rejection_rate) - min(rejection_rate) AS parity_gap,
    greatest(max(tpr) - min(tpr), max(fpr) - min(fpr)) AS odds_gap,
    min(approval_rate) / nullif(max(approval_rate), 0) AS disparate_impact,
    coalesce(disparate_impact < 0.8 - 1e-14, false) AS flagged
FROM fairness_group_rates
GROUP BY model_name, attribute
