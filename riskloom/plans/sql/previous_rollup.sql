SELECT sk_id_curr,
    count(*) AS prev_count,
    avg(amt_application) AS prev_amt_application_mean,
    coalesce(sum(amt_application), 0) AS prev_amt_application_sum,
    max(amt_application) AS prev_amt_application_max,
    avg(amt_credit) AS prev_amt_credit_mean,
    coalesce(sum(amt_credit), 0) AS prev_amt_credit_sum,
    max(amt_credit) AS prev_amt_credit_max,
    avg(amt_down_payment) AS prev_amt_down_payment_mean,
    avg(days_decision) AS prev_days_decision_mean,
    min(days_decision) AS prev_days_decision_min,
    max(days_decision) AS prev_days_decision_max,
    avg(cnt_payment) AS prev_cnt_payment_mean,
    coalesce(sum(cnt_payment), 0) AS prev_cnt_payment_sum,
    avg(app_credit_ratio) AS prev_app_credit_ratio_mean,
    max(app_credit_ratio) AS prev_app_credit_ratio_max,
    count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
    count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count
FROM (SELECT *, amt_application / nullif(amt_credit, 0) AS app_credit_ratio FROM previous_application)
GROUP BY ALL
