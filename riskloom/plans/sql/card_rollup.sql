SELECT sk_id_curr,
    count(*) AS cc_count,
    avg(amt_balance) AS cc_amt_balance_mean,
    max(amt_balance) AS cc_amt_balance_max,
    avg(amt_credit_limit_actual) AS cc_amt_credit_limit_actual_mean,
    max(amt_credit_limit_actual) AS cc_amt_credit_limit_actual_max,
    avg(utilization) AS cc_utilization_mean,
    max(utilization) AS cc_utilization_max,
    coalesce(sum(amt_drawings_current), 0) AS cc_amt_drawings_current_sum,
    avg(amt_drawings_current) AS cc_amt_drawings_current_mean,
    coalesce(sum(amt_payment_current), 0) AS cc_amt_payment_current_sum,
    avg(amt_payment_current) AS cc_amt_payment_current_mean,
    avg(sk_dpd) AS cc_sk_dpd_mean,
    max(sk_dpd) AS cc_sk_dpd_max,
    avg(sk_dpd_def) AS cc_sk_dpd_def_mean,
    max(sk_dpd_def) AS cc_sk_dpd_def_max,
    coalesce(sum(cnt_drawings_current), 0)::BIGINT AS cc_cnt_drawings_current_sum,
    avg(cnt_drawings_current) AS cc_cnt_drawings_current_mean
FROM (SELECT *, amt_balance / nullif(amt_credit_limit_actual, 0) AS utilization FROM credit_card_balance)
GROUP BY ALL
