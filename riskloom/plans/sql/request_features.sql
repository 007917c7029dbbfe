WITH sent AS (
    SELECT request_id, map(list(field), list(number)) AS numbers,
        map(list(field), list(nullif(nullif(text, ''), 'XNA'))) AS texts
    FROM request_members JOIN validate_requests USING (request_id) WHERE accepted GROUP BY ALL
)
SELECT request_id,
    texts['NAME_CONTRACT_TYPE'] AS name_contract_type,
    texts['CODE_GENDER'] AS code_gender,
    texts['FLAG_OWN_CAR'] AS flag_own_car,
    texts['FLAG_OWN_REALTY'] AS flag_own_realty,
    numbers['CNT_CHILDREN']::BIGINT AS cnt_children,
    numbers['AMT_INCOME_TOTAL'] AS amt_income_total,
    numbers['AMT_CREDIT'] AS amt_credit,
    numbers['AMT_ANNUITY'] AS amt_annuity,
    numbers['AMT_GOODS_PRICE'] AS amt_goods_price,
    texts['NAME_INCOME_TYPE'] AS name_income_type,
    texts['NAME_EDUCATION_TYPE'] AS name_education_type,
    texts['NAME_FAMILY_STATUS'] AS name_family_status,
    texts['NAME_HOUSING_TYPE'] AS name_housing_type,
    numbers['DAYS_BIRTH']::BIGINT AS days_birth,
    nullif(numbers['DAYS_EMPLOYED'], 365243)::BIGINT AS days_employed,
    texts['OCCUPATION_TYPE'] AS occupation_type,
    numbers['CNT_FAM_MEMBERS'] AS cnt_fam_members,
    numbers['REGION_RATING_CLIENT']::BIGINT AS region_rating_client,
    numbers['EXT_SOURCE_1'] AS ext_source_1,
    numbers['EXT_SOURCE_2'] AS ext_source_2,
    numbers['EXT_SOURCE_3'] AS ext_source_3,
    texts['ORGANIZATION_TYPE'] AS organization_type,
    coalesce(numbers['DAYS_EMPLOYED'] = 365243, false)::TINYINT AS days_employed_anom,
    amt_credit / amt_income_total AS credit_income_ratio,
    amt_annuity / amt_income_total AS annuity_income_ratio,
    amt_credit / amt_annuity AS credit_annuity_ratio,
    amt_goods_price / amt_credit AS goods_credit_ratio,
    days_employed / days_birth AS employed_birth_ratio,
    amt_income_total / cnt_fam_members AS income_per_person
FROM sent
