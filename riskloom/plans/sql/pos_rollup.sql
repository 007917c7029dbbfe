SELECT sk_id_curr,
    count(*) AS pos_count,
    avg(months_balance) AS pos_months_balance_mean,
    min(months_balance) AS pos_months_balance_min,
    avg(sk_dpd) AS pos_sk_dpd_mean,
    max(sk_dpd) AS pos_sk_dpd_max,
    avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
    max(sk_dpd_def) AS pos_sk_dpd_def_max,
    avg(cnt_instalment_future) AS pos_cnt_instalment_future_mean,
    min(cnt_instalment_future) AS pos_cnt_instalment_future_min
FROM pos_cash_balance
GROUP BY ALL
