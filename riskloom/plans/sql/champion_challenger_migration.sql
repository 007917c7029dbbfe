SELECT segment AS champion_segment,
    CASE WHEN card.pd < 0.05 THEN 'low' WHEN card.pd < 0.15 THEN 'medium' ELSE 'high' END AS challenger_segment,
    count(*) AS n, coalesce(sum(amt_credit), 0) AS amt_credit_sum, count(target) AS n_labelled,
    avg(target) AS default_rate
FROM application_features
JOIN scorecard_scoring AS card USING (sk_id_curr)
JOIN champion_predictions ON id = sk_id_curr AND population = 'mart'
GROUP BY ALL
