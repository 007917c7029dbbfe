SELECT count(*) FILTER (days_employed = 365243) AS count, coalesce("count" / nullif(count(*), 0), 0) AS share
FROM application_train
