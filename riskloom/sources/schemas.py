"""Schemas of the source tables, with columns in stored order."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def _parse_schema(ddl: str) -> StructType:
    pairs = (column.split() for column in ddl.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in pairs]
    )


_APPLICATION_COLUMNS = """
    name_contract_type string, code_gender string, flag_own_car string, flag_own_realty string,
    cnt_children bigint, amt_income_total double, amt_credit double, amt_annuity double,
    amt_goods_price double, name_income_type string, name_education_type string,
    name_family_status string, name_housing_type string, region_population_relative double,
    days_birth bigint, days_employed bigint, days_registration double, days_id_publish bigint,
    own_car_age double, flag_emp_phone bigint, flag_work_phone bigint, flag_phone bigint,
    flag_email bigint, occupation_type string, cnt_fam_members double, region_rating_client bigint,
    region_rating_client_w_city bigint, ext_source_1 double, ext_source_2 double, ext_source_3 double,
    days_last_phone_change double, amt_req_credit_bureau_qrt double, amt_req_credit_bureau_year double,
    organization_type string, branch_code string, clerk_note string
"""

# The eight source tables of the feature mart.
RAW_SCHEMAS = {
    "application_train": _parse_schema(
        f"sk_id_curr bigint, target bigint, {_APPLICATION_COLUMNS}"
    ),
    "application_test": _parse_schema(f"sk_id_curr bigint, {_APPLICATION_COLUMNS}"),
    "bureau": _parse_schema("""
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string,
        days_credit bigint, credit_day_overdue bigint, amt_credit_sum double, amt_credit_sum_debt double,
        amt_credit_sum_overdue double, amt_credit_max_overdue double, cnt_credit_prolong bigint,
        days_credit_update bigint"""),
    "bureau_balance": _parse_schema(
        "sk_id_bureau bigint, months_balance bigint, status string"
    ),
    "previous_application": _parse_schema("""
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_contract_status string,
        amt_application double, amt_credit double, amt_down_payment double, days_decision bigint,
        cnt_payment double"""),
    "installments_payments": _parse_schema("""
        sk_id_curr bigint, sk_id_prev bigint, num_instalment_number bigint, days_instalment double,
        days_entry_payment double, amt_instalment double, amt_payment double"""),
    "pos_cash_balance": _parse_schema("""
        sk_id_curr bigint, sk_id_prev bigint, months_balance bigint, cnt_instalment_future double,
        sk_dpd bigint, sk_dpd_def bigint"""),
    "credit_card_balance": _parse_schema("""
        sk_id_curr bigint, sk_id_prev bigint, months_balance bigint, amt_balance double,
        amt_credit_limit_actual bigint, amt_drawings_current double, amt_payment_current double,
        cnt_drawings_current bigint, sk_dpd bigint, sk_dpd_def bigint"""),
}

SCHEMAS = {
    **RAW_SCHEMAS,
    "application_csv": _parse_schema(
        "line_id bigint, file_name string, line_no bigint, line_text string"
    ),
    "score_requests": _parse_schema(
        "request_id bigint, submitted_at timestamp, received_at timestamp, channel string, body string"
    ),
    "candidate_scores": _parse_schema(
        "sk_id_curr bigint, model_name string, cohort string, scored_at timestamp, pd double"
    ),
}
