SELECT model_name, len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < pd])::INT AS bin_no,
    count(*) AS n, avg(pd) AS mean_pd, avg(target) AS default_rate
FROM labelled_scores WHERE cohort = 'holdout'
GROUP BY ALL
