-- Label, gender and age band of each labelled application.
WITH aged AS (SELECT *, round_even(-days_birth / 365, 0) AS age FROM application_train)
SELECT sk_id_curr, target, code_gender,
    CASE
        WHEN age BETWEEN 1 AND 30 THEN '<30'
        WHEN age BETWEEN 31 AND 40 THEN '30-40'
        WHEN age BETWEEN 41 AND 50 THEN '40-50'
        WHEN age BETWEEN 51 AND 60 THEN '50-60'
        WHEN age BETWEEN 61 AND 200 THEN '60+'
    END AS age_band
FROM aged
