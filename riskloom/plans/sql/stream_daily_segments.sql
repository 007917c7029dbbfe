SELECT request_date, segment, count(*) AS n, n / sum(n) OVER (PARTITION BY request_date) AS share,
    avg(pd) AS mean_pd, sum(amt_credit) AS amt_credit_sum
FROM request_features
JOIN request_dates USING (request_id)
JOIN champion_predictions ON id = request_id AND population = 'request'
GROUP BY request_date, segment
