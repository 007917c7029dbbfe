"""Credit history features: five rollups, each aggregated to one row per client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import floor_at_zero, safe_divide
from riskloom.operators.rollups import Measure, RollupSpec, ConditionalCount, roll_up

# Monthly credit bureau status codes that indicate arrears.
ARREARS_STATUSES = ("1", "2", "3", "4", "5")

BUREAU_MONTHS = RollupSpec(
    source="bureau_balance",
    prefix="bb",
    key="sk_id_bureau",
    rows="reported months",
    measures=(Measure("months_balance", ("min",), "month offset"),),
    tallies=(ConditionalCount("dpd", "status", ARREARS_STATUSES, "overdue"),),
)

# The columns and statistics below define the mart's history features and their order.
BUREAU = RollupSpec(
    source="bureau",
    prefix="bureau",
    rows="credits with other lenders",
    measures=(
        Measure("days_credit", ("mean", "min", "max"), "opening day"),
        Measure("credit_day_overdue", ("mean", "max"), "days now overdue"),
        Measure("amt_credit_sum", ("sum", "mean", "max"), "amount borrowed"),
        Measure("amt_credit_sum_debt", ("sum", "mean"), "amount still owed"),
        Measure("amt_credit_sum_overdue", ("sum",), "amount now overdue"),
        Measure("amt_credit_max_overdue", ("mean", "max"), "peak overdue amount"),
        Measure("cnt_credit_prolong", ("sum",), "term extensions"),
        Measure("days_credit_update", ("mean",), "day of the last report"),
        Measure("bb_months_count", ("mean", "sum"), "months on record"),
        Measure("bb_dpd_count", ("sum", "mean"), "months in arrears"),
    ),
    tallies=(
        ConditionalCount("active", "credit_active", ("Active",), "open"),
        ConditionalCount("closed", "credit_active", ("Closed",), "settled"),
    ),
)

PREVIOUS = RollupSpec(
    source="previous_application",
    prefix="prev",
    rows="earlier applications",
    measures=(
        Measure("amt_application", ("mean", "sum", "max"), "amount asked for"),
        Measure("amt_credit", ("mean", "sum", "max"), "amount offered"),
        Measure("amt_down_payment", ("mean",), "deposit"),
        Measure("days_decision", ("mean", "min", "max"), "decision day"),
        Measure("cnt_payment", ("mean", "sum"), "term"),
        Measure(
            "app_credit_ratio", ("mean", "max"), "ratio of asked to offered amount"
        ),
    ),
    tallies=(
        ConditionalCount("approved", "name_contract_status", ("Approved",)),
        ConditionalCount("refused", "name_contract_status", ("Refused",)),
    ),
)

INSTALLMENTS = RollupSpec(
    source="installments_payments",
    prefix="inst",
    rows="instalment payments",
    measures=(
        Measure("payment_diff", ("mean", "sum", "max"), "shortfall"),
        Measure("payment_ratio", ("mean", "min"), "share paid"),
        Measure("dpd", ("mean", "max", "sum"), "days late"),
        Measure("dbd", ("mean",), "days early"),
        Measure("amt_payment", ("sum", "mean"), "amount paid"),
        Measure("amt_instalment", ("sum", "mean"), "amount due"),
    ),
)

POS = RollupSpec(
    source="pos_cash_balance",
    prefix="pos",
    rows="monthly shop and cash loan balances",
    measures=(
        Measure("months_balance", ("mean", "min"), "month offset"),
        Measure("sk_dpd", ("mean", "max"), "days in arrears"),
        Measure("sk_dpd_def", ("mean", "max"), "days in material arrears"),
        Measure("cnt_instalment_future", ("mean", "min"), "instalments left"),
    ),
)

CARDS = RollupSpec(
    source="credit_card_balance",
    prefix="cc",
    rows="monthly card statements",
    measures=(
        Measure("amt_balance", ("mean", "max"), "balance"),
        Measure("amt_credit_limit_actual", ("mean", "max"), "limit"),
        Measure("utilization", ("mean", "max"), "share of the limit used"),
        Measure("amt_drawings_current", ("sum", "mean"), "amount drawn"),
        Measure("amt_payment_current", ("sum", "mean"), "amount repaid"),
        Measure("sk_dpd", ("mean", "max"), "days in arrears"),
        Measure("sk_dpd_def", ("mean", "max"), "days in material arrears"),
        Measure("cnt_drawings_current", ("sum", "mean"), "drawings"),
    ),
)


def roll_up_bureau_months(balances: DataFrame) -> DataFrame:
    """Aggregate monthly balances per bureau credit: months reported, earliest month and months in arrears."""
    return roll_up(balances, BUREAU_MONTHS).withColumnRenamed(
        "bb_count", "bb_months_count"
    )


def with_bureau_months(credits: DataFrame, balances: DataFrame) -> DataFrame:
    """Left join bureau credits to their monthly balance aggregates, which are null for credits without balances.

    Balances are aggregated before the join to avoid fan-out, so each credit counts once regardless of history length.
    """
    return credits.join(roll_up_bureau_months(balances), BUREAU_MONTHS.key, "left")


def roll_up_bureau(credits: DataFrame, balances: DataFrame | None = None) -> DataFrame:
    """Aggregate credits with other lenders per client. Without ``balances``, the four monthly features are omitted."""
    return roll_up(
        credits if balances is None else with_bureau_months(credits, balances), BUREAU
    )


def roll_up_previous(applications: DataFrame) -> DataFrame:
    """Aggregate previous applications to this lender per client: amounts, terms and decisions."""
    ratio = safe_divide("amt_application", "amt_credit")
    return roll_up(applications.withColumn("app_credit_ratio", ratio), PREVIOUS)


def with_payment_features(payments: DataFrame) -> DataFrame:
    """Add each payment's shortfall, payment ratio, days past due (``dpd``) and days before due (``dbd``).

    A missing payment date yields nulls, so an unpaid instalment is never counted as paid on time.
    """
    due_day = F.col("days_instalment")
    payment_day = F.col("days_entry_payment")
    return payments.withColumns(
        {
            "payment_diff": F.col("amt_instalment") - F.col("amt_payment"),
            "payment_ratio": safe_divide("amt_payment", "amt_instalment"),
            "dpd": floor_at_zero(payment_day - due_day),
            "dbd": floor_at_zero(due_day - payment_day),
        }
    )


def roll_up_installments(payments: DataFrame) -> DataFrame:
    """Aggregate instalment payments on previous loans per client: lateness and underpayment."""
    return roll_up(with_payment_features(payments), INSTALLMENTS)


def roll_up_pos(balances: DataFrame) -> DataFrame:
    """Aggregate monthly point-of-sale (POS) and cash loan balances per client: history length and arrears."""
    return roll_up(balances, POS)


def roll_up_cards(statements: DataFrame) -> DataFrame:
    """Aggregate monthly credit card statements per client: utilization, drawings, payments and arrears."""
    utilization = safe_divide("amt_balance", "amt_credit_limit_actual")
    return roll_up(statements.withColumn("utilization", utilization), CARDS)
