"""Application form features, derived by the same code for training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.columns import IS_TRAIN, KEY, LABEL
from riskloom.functions.numeric import safe_divide
from riskloom.functions.text import unknown_to_null
from riskloom.operators.catalog import with_feature_metadata

SOURCE = "application"

# Sentinel value that the source system writes to days_employed for unemployed applicants.
DAYS_EMPLOYED_SENTINEL = 365243
DAYS_EMPLOYED_ANOMALY_FLAG = "days_employed_anom"

# Form fields used as features and their descriptions, in feature mart column order.
FORM_FEATURES = {
    "name_contract_type": "product applied for",
    "code_gender": "gender on the form",
    "flag_own_car": "car ownership",
    "flag_own_realty": "home ownership",
    "cnt_children": "children in the household",
    "amt_income_total": "declared income",
    "amt_credit": "loan amount",
    "amt_annuity": "regular repayment",
    "amt_goods_price": "value of the purchase",
    "name_income_type": "kind of income",
    "name_education_type": "highest education",
    "name_family_status": "marital status",
    "name_housing_type": "living arrangement",
    "region_population_relative": "population density of the home region",
    "days_birth": "date of birth, in days from the application",
    "days_employed": "start of the current job, in days from the application",
    "days_registration": "last change of address, in days from the application",
    "days_id_publish": "issue of the identity document, in days from the application",
    "own_car_age": "age of the applicant's car",
    "flag_emp_phone": "employer's phone on file",
    "flag_work_phone": "office phone on file",
    "flag_phone": "landline on file",
    "flag_email": "email address on file",
    "occupation_type": "line of work",
    "cnt_fam_members": "household size",
    "region_rating_client": "grade of the home region",
    "region_rating_client_w_city": "grade of the home region and town",
    "ext_source_1": "first outside rating",
    "ext_source_2": "second outside rating",
    "ext_source_3": "third outside rating",
    "days_last_phone_change": "last new phone number, in days from the application",
    "amt_req_credit_bureau_qrt": "credit enquiries in the past quarter",
    "amt_req_credit_bureau_year": "credit enquiries in the past year",
    "organization_type": "kind of employer",
}

# Affordability ratios as (numerator, denominator, description).
RATIOS = {
    "credit_income_ratio": (
        "amt_credit",
        "amt_income_total",
        "loan as a multiple of income",
    ),
    "annuity_income_ratio": (
        "amt_annuity",
        "amt_income_total",
        "repayment as a share of income",
    ),
    "credit_annuity_ratio": (
        "amt_credit",
        "amt_annuity",
        "repayments needed to cover the loan",
    ),
    "goods_credit_ratio": (
        "amt_goods_price",
        "amt_credit",
        "purchase value as a share of the loan",
    ),
    "employed_birth_ratio": (
        "days_employed",
        "days_birth",
        "share of life spent in the current job",
    ),
    "income_per_person": (
        "amt_income_total",
        "cnt_fam_members",
        "income per head of the household",
    ),
}


def build_form_features(
    df: DataFrame, *, flag_if_unknown: int | None = None
) -> list[Column]:
    """Return the cleaned form fields in ``df``, followed by the employment anomaly flag and affordability ratios.

    The days_employed sentinel is replaced with null before ratios are computed. ``flag_if_unknown`` is the
    flag value for rows where days_employed is already null in the input.
    """
    cleaned = {
        name: (
            unknown_to_null(F.col(name))
            if df.schema[name].dataType == StringType()
            else F.col(name)
        )
        for name in FORM_FEATURES
        if name in df.columns
    }
    is_unemployed = F.col("days_employed") == DAYS_EMPLOYED_SENTINEL
    cleaned["days_employed"] = F.when(~is_unemployed, F.col("days_employed"))
    anomaly_flag = F.coalesce(is_unemployed.cast("int"), F.lit(flag_if_unknown)).cast(
        "tinyint"
    )

    features = [
        with_feature_metadata(column, name, SOURCE, FORM_FEATURES[name])
        for name, column in cleaned.items()
    ]
    features.append(
        with_feature_metadata(
            anomaly_flag, DAYS_EMPLOYED_ANOMALY_FLAG, SOURCE, "no job start on file"
        )
    )
    for name, (*operands, description) in RATIOS.items():
        ratio = safe_divide(*[cleaned.get(column, column) for column in operands])
        features.append(with_feature_metadata(ratio, name, SOURCE, description))
    return features


def prepare_applications(
    labelled: DataFrame, unlabelled: DataFrame | None = None
) -> DataFrame:
    """Return one row per application with its form features, ``is_train`` and its label, if known.

    A form field present in only one of the two inputs is null for rows from the other.
    """
    forms_df = labelled.withColumn(IS_TRAIN, F.lit(True))
    if unlabelled is not None:
        scoring_df = unlabelled.drop(LABEL).withColumn(IS_TRAIN, F.lit(False))
        forms_df = forms_df.unionByName(scoring_df, allowMissingColumns=True)
    return forms_df.select(
        KEY,
        *build_form_features(forms_df),
        IS_TRAIN,
        F.col(LABEL).cast("tinyint").alias(LABEL)
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the applications with a non-null label."""
    return df.filter(F.col(LABEL).isNotNull())


def filter_unlabelled(df: DataFrame) -> DataFrame:
    """Return the applications with a null label."""
    return df.filter(F.col(LABEL).isNull())
