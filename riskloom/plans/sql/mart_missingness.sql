WITH counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM build_feature_mart)
    ON COLUMNS(*) INTO NAME feature VALUE null_count
)
SELECT feature AS column_name, null_count,
    null_count / (SELECT count(*) FROM build_feature_mart) AS null_frac,
    row_number() OVER (ORDER BY null_count DESC, position)::INT AS missing_rank
FROM counts JOIN mart_columns USING (feature)
