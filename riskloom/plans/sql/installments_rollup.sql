SELECT sk_id_curr,
    count(*) AS inst_count,
    avg(payment_diff) AS inst_payment_diff_mean,
    coalesce(sum(payment_diff), 0) AS inst_payment_diff_sum,
    max(payment_diff) AS inst_payment_diff_max,
    avg(payment_ratio) AS inst_payment_ratio_mean,
    min(payment_ratio) AS inst_payment_ratio_min,
    avg(dpd) AS inst_dpd_mean,
    max(dpd) AS inst_dpd_max,
    coalesce(sum(dpd), 0) AS inst_dpd_sum,
    avg(dbd) AS inst_dbd_mean,
    coalesce(sum(amt_payment), 0) AS inst_amt_payment_sum,
    avg(amt_payment) AS inst_amt_payment_mean,
    coalesce(sum(amt_instalment), 0) AS inst_amt_instalment_sum,
    avg(amt_instalment) AS inst_amt_instalment_mean
FROM payment_values
GROUP BY ALL
