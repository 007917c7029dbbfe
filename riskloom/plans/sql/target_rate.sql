SELECT count(*) AS n, count(*) FILTER (target = 1) AS positives, coalesce(avg(target), 0) AS rate
FROM application_train
