-- Holdout scores once per protected attribute, without unknown and small groups.
WITH grouped AS (UNPIVOT (SELECT * FROM labelled_scores) ON code_gender, age_band INTO NAME attribute VALUE group_name)
SELECT * FROM grouped
WHERE cohort = 'holdout' AND lower(group_name) NOT IN ('', 'xna', 'unknown', 'nan', 'none')
QUALIFY count(*) OVER (PARTITION BY model_name, attribute, group_name) >= 50
