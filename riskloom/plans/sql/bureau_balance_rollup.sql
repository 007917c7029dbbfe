SELECT sk_id_bureau,
    count(*) AS bb_months_count,
    min(months_balance) AS bb_months_balance_min,
    count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS bb_dpd_count
FROM bureau_balance
GROUP BY ALL
