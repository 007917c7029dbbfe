"""Queries that load applications and build features from credit histories."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import IS_TRAIN, KEY, text_features
from riskloom.jobs.client_buckets import ClientBuckets
from riskloom.jobs.ingest import audit_sources, load_application_lines
from riskloom.jobs.mart import publish_mart, read_mart, store_catalog, store_mart
from riskloom.operators import history
from riskloom.operators.encoding import learn_dictionary, with_codes
from riskloom.operators.rollups import Measure, RollupSpec, ConditionalCount, roll_up
from riskloom.plans import inputs
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import read_raw_tables, read_table

# Example of a user-defined specification. The penalty measure is skipped for feeds without that column.
OFFER_HISTORY = RollupSpec(
    source="previous_application",
    prefix="hist",
    rows="earlier applications",
    measures=(
        Measure("amt_credit", ("mean", "sum", "max", "min", "std"), "amount offered"),
        Measure("cnt_payment", ("std",), "term"),
        Measure("amt_penalty", ("sum",), "penalties"),
    ),
    tallies=(
        ConditionalCount("cash", "name_contract_type", ("Cash credit",), "cash credit"),
    ),
)


def application_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into typed applications, quarantining invalid lines with their file, line and error."""
    return load_application_lines(
        read_table(spark, data_dir, "application_csv"),
        resolve_output_folder(spark, out_dir),
    )


def audit_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the source tables for orphaned history, duplicate rows and post-application dates, and write a report."""
    return audit_sources(spark, data_dir, resolve_output_folder(spark, out_dir))


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all applications with cleaned form fields, the employment anomaly flag and six affordability ratios."""
    return inputs.load_applications(spark, data_dir)


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortfall, payment ratio, days past due and days before due of each instalment payment."""
    payments_df = history.with_payment_features(
        read_table(spark, data_dir, "installments_payments")
    )
    return payments_df.select(
        KEY,
        "sk_id_prev",
        "num_instalment_number",
        "payment_diff",
        "payment_ratio",
        "dpd",
        "dbd",
    )


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months reported, earliest month and months in arrears per bureau credit."""
    return history.roll_up_bureau_months(read_table(spark, data_dir, "bureau_balance"))


def bureau_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bureau credit to its monthly status summary, for credit-level analysis."""
    return history.with_bureau_months(
        *(read_table(spark, data_dir, name) for name in ("bureau", "bureau_balance"))
    )


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits with other lenders into 22 features per client."""
    return history.roll_up_bureau(
        *(read_table(spark, data_dir, name) for name in ("bureau", "bureau_balance"))
    )


def previous_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications into 17 features per client."""
    return history.roll_up_previous(read_table(spark, data_dir, "previous_application"))


def installments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instalments into 14 late-payment and underpayment features per client."""
    return history.roll_up_installments(
        read_table(spark, data_dir, "installments_payments")
    )


def pos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate point-of-sale and cash loan balances into nine features per client."""
    return history.roll_up_pos(read_table(spark, data_dir, "pos_cash_balance"))


def card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card usage and arrears into 17 features per client."""
    return history.roll_up_cards(read_table(spark, data_dir, "credit_card_balance"))


def rollup_by_spec(
    spark: SparkSession, data_dir: str, spec: RollupSpec = OFFER_HISTORY
) -> DataFrame:
    """Roll up the table named in ``spec``. ``build_feature_catalog`` lists the result's sources and descriptions."""
    return roll_up(read_table(spark, data_dir, spec.source), spec)


def build_feature_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of 120 features per application and publish it with its catalog and split."""
    return publish_mart(spark, data_dir, resolve_output_folder(spark, out_dir))


def bucketed_feature_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the source tables bucketed by client, then build the feature mart from them without a shuffle."""
    return ClientBuckets.stage(
        read_raw_tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    ).mart()


def feature_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each stored mart feature's type, source and description, also written as JSON and a data dictionary."""
    out_dir = resolve_output_folder(spark, out_dir)
    store_mart(spark, data_dir, out_dir)
    return store_catalog(read_mart(spark, out_dir), out_dir)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical features of all applications as integers, with codes fitted on the labelled ones."""
    applications_df = inputs.load_applications(spark, data_dir)
    features = text_features(applications_df)
    dictionary = learn_dictionary(applications_df.filter(IS_TRAIN), features)
    return with_codes(
        applications_df.select(KEY, IS_TRAIN, *features), dictionary, features
    ).drop(*features)
