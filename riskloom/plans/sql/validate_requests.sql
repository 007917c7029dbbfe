WITH tested AS (
    SELECT request_id, field, type = 'NULL' AS is_null, isfinite(number) AS is_number,
        number = floor(number) AND abs(number) < 2 ** 63 AS is_integer,
        CASE
            WHEN field IN ('AMT_INCOME_TOTAL', 'AMT_CREDIT') THEN is_number AND number > 0
            WHEN field = 'DAYS_BIRTH' THEN is_integer AND number < 0
            WHEN field = 'CODE_GENDER' THEN text IN ('M', 'F', 'XNA')
            WHEN field IN ('AMT_ANNUITY', 'AMT_GOODS_PRICE') THEN is_null OR is_number AND number > 0
            WHEN field IN ('EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3') THEN is_null OR number BETWEEN 0 AND 1
            WHEN field = 'CNT_FAM_MEMBERS' THEN is_null OR is_number AND number >= 1
            WHEN field = 'DAYS_EMPLOYED' THEN is_null OR is_integer
            WHEN field = 'CNT_CHILDREN' THEN is_null OR is_integer AND number >= 0
            WHEN field = 'REGION_RATING_CLIENT' THEN is_null OR number IN (1, 2, 3)
            WHEN field IN ('FLAG_OWN_CAR', 'FLAG_OWN_REALTY') THEN is_null OR text IN ('Y', 'N')
            WHEN field IN ('NAME_CONTRACT_TYPE', 'NAME_EDUCATION_TYPE', 'NAME_FAMILY_STATUS', 'NAME_INCOME_TYPE',
                'NAME_HOUSING_TYPE', 'OCCUPATION_TYPE', 'ORGANIZATION_TYPE') THEN is_null OR type = 'VARCHAR'
        END AS passes
    FROM request_members
),
sent AS (
    SELECT request_id, list(field) AS fields, list(field) FILTER (passes IS NOT TRUE) AS wrong FROM tested GROUP BY ALL
),
verdicts AS (
    SELECT request_id,
        [name FOR name IN ['AMT_INCOME_TOTAL', 'AMT_CREDIT', 'DAYS_BIRTH', 'CODE_GENDER']
            IF list_contains(fields, name) IS NOT TRUE] AS absent,
        if(if(json_valid(body), json_type(body) = 'OBJECT', false), list_sort(list_concat(wrong, absent)), ['body'])
            AS offending
    FROM (SELECT DISTINCT request_id, body FROM score_requests) LEFT JOIN sent USING (request_id)
)
SELECT request_id, len(offending) = 0 AS accepted, coalesce(array_to_string(offending, ','), '') AS violations
FROM verdicts
