SELECT sk_id_curr,
    count(*) AS hist_count,
    avg(amt_credit) AS hist_amt_credit_mean,
    coalesce(sum(amt_credit), 0) AS hist_amt_credit_sum,
    max(amt_credit) AS hist_amt_credit_max,
    min(amt_credit) AS hist_amt_credit_min,
    stddev_samp(amt_credit) AS hist_amt_credit_std,
    stddev_samp(cnt_payment) AS hist_cnt_payment_std,
    count(*) FILTER (name_contract_type = 'Cash credit') AS hist_cash_count
FROM previous_application
GROUP BY ALL
