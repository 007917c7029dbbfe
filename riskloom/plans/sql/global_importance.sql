SELECT feature, avg(abs(contribution)) AS mean_abs_contribution,
    row_number() OVER (ORDER BY mean_abs_contribution DESC, feature_no)::INT AS importance_rank,
    importance_rank <= 15 AS in_report
FROM shapley_values WHERE population = 'mart'
GROUP BY feature, feature_no
