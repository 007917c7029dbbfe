-- Cleaned form fields, the no-job flag and the affordability ratios of all applications.
WITH forms AS (
    SELECT *, true AS is_train FROM application_train
    UNION ALL BY NAME
    SELECT *, false AS is_train FROM application_test
)
SELECT * EXCLUDE (target, is_train, branch_code, clerk_note) REPLACE (
        nullif(nullif(name_contract_type, ''), 'XNA') AS name_contract_type,
        nullif(nullif(code_gender, ''), 'XNA') AS code_gender,
        nullif(nullif(flag_own_car, ''), 'XNA') AS flag_own_car,
        nullif(nullif(flag_own_realty, ''), 'XNA') AS flag_own_realty,
        nullif(nullif(name_income_type, ''), 'XNA') AS name_income_type,
        nullif(nullif(name_education_type, ''), 'XNA') AS name_education_type,
        nullif(nullif(name_family_status, ''), 'XNA') AS name_family_status,
        nullif(nullif(name_housing_type, ''), 'XNA') AS name_housing_type,
        nullif(nullif(occupation_type, ''), 'XNA') AS occupation_type,
        nullif(nullif(organization_type, ''), 'XNA') AS organization_type,
        nullif(days_employed, 365243) AS days_employed),
    (days_employed = 365243)::TINYINT AS days_employed_anom,
    amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio,
    amt_credit / nullif(amt_annuity, 0) AS credit_annuity_ratio,
    amt_goods_price / nullif(amt_credit, 0) AS goods_credit_ratio,
    nullif(days_employed, 365243) / nullif(days_birth, 0) AS employed_birth_ratio,
    amt_income_total / nullif(cnt_fam_members, 0) AS income_per_person,
    is_train,
    target::TINYINT AS target
FROM forms
