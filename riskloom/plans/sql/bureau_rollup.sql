SELECT sk_id_curr,
    count(*) AS bureau_count,
    avg(days_credit) AS bureau_days_credit_mean,
    min(days_credit) AS bureau_days_credit_min,
    max(days_credit) AS bureau_days_credit_max,
    avg(credit_day_overdue) AS bureau_credit_day_overdue_mean,
    max(credit_day_overdue) AS bureau_credit_day_overdue_max,
    coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum_sum,
    avg(amt_credit_sum) AS bureau_amt_credit_sum_mean,
    max(amt_credit_sum) AS bureau_amt_credit_sum_max,
    coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_credit_sum_debt_sum,
    avg(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_mean,
    coalesce(sum(amt_credit_sum_overdue), 0) AS bureau_amt_credit_sum_overdue_sum,
    avg(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_mean,
    max(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_max,
    coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_cnt_credit_prolong_sum,
    avg(days_credit_update) AS bureau_days_credit_update_mean,
    avg(bb_months_count) AS bureau_bb_months_count_mean,
    coalesce(sum(bb_months_count), 0)::BIGINT AS bureau_bb_months_count_sum,
    coalesce(sum(bb_dpd_count), 0)::BIGINT AS bureau_bb_dpd_count_sum,
    avg(bb_dpd_count) AS bureau_bb_dpd_count_mean,
    count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
    count(*) FILTER (credit_active = 'Closed') AS bureau_closed_count
FROM bureau_with_balance
GROUP BY ALL
