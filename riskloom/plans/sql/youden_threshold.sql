WITH best AS (
    SELECT *, tp * goods - fp * defaults > 0 AS helps FROM cohort_curves WHERE cohort = 'holdout'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp * goods - fp * defaults DESC, threshold DESC) = 1
)
SELECT model_name, if(helps, threshold, 'infinity'::DOUBLE) AS threshold,
    if(helps, tpr, 0) AS tpr, if(helps, fpr, 0) AS fpr, if(helps, tpr - fpr, 0) AS youden_j
FROM best
