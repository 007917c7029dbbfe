SELECT age_band, count(*) AS n, sum(target)::BIGINT AS defaults, avg(target) AS default_rate
FROM applicant_groups
GROUP BY ALL
