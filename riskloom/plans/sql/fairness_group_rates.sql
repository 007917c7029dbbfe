SELECT model_name, attribute, group_name, threshold, count(*) AS n,
    avg((pd >= threshold)::INT) AS rejection_rate,
    avg((pd < threshold)::INT) AS approval_rate,
    coalesce(avg((pd >= threshold)::INT) FILTER (target = 1), 0) AS tpr,
    coalesce(avg((pd >= threshold)::INT) FILTER (target = 0), 0) AS fpr
FROM audited_scores JOIN youden_threshold USING (model_name)
GROUP BY ALL
