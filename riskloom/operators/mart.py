"""Build the feature mart: one row per application, with 41 application form features and 79 history features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import IS_TRAIN, KEY, LABEL, feature_columns
from riskloom.operators import history
from riskloom.operators.applications import prepare_applications
from riskloom.sources.small_tables import materialize_lookup_table


def _pack_features(df: DataFrame, struct_col: str) -> DataFrame:
    """Pack the feature columns into one struct, which joins copy as a block instead of field by field."""
    features = feature_columns(df)
    return df.withColumn(struct_col, F.struct(*features)).drop(*features)


def assemble_mart(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the applications to the five history rollups.

    A client with no rows in a history table gets nulls for its features, including counts. No point-in-time
    filter is applied, so the history must not contain records after the application date.

    Each history table is aggregated to one row per client before the join, which removes hot keys and leaves
    it partitioned by client. The applications are shuffled once, and all five joins share one stage.
    """
    rollups = {
        "bureau": history.roll_up_bureau(tables["bureau"], tables["bureau_balance"]),
        "previous": history.roll_up_previous(tables["previous_application"]),
        "installments": history.roll_up_installments(tables["installments_payments"]),
        "pos": history.roll_up_pos(tables["pos_cash_balance"]),
        "cards": history.roll_up_cards(tables["credit_card_balance"]),
    }
    return join_rollups(
        prepare_applications(tables["application_train"], tables["application_test"]),
        rollups,
    )


def join_rollups(
    applications_df: DataFrame,
    rollups: Mapping[str, DataFrame],
    isolated_rollups: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Left join prepared applications to the named ``rollups``, appending their features in order.

    ``isolated_rollups`` may hold, under the same names, the rows of a few clients that were aggregated separately.
    """
    mart_df = _pack_features(applications_df, "form")
    for name, rollup_df in rollups.items():
        mart_df = mart_df.join(
            _pack_features(rollup_df, name).hint("merge"), KEY, "left"
        )
    for name, rollup_df in (isolated_rollups or {}).items():
        joined_df = mart_df.join(
            materialize_lookup_table(_pack_features(rollup_df, "apart")), KEY, "left"
        )
        mart_df = joined_df.withColumn(name, F.coalesce(name, "apart")).drop("apart")
    return mart_df.select(
        KEY, "form.*", IS_TRAIN, LABEL, *[f"{name}.*" for name in rollups]
    )
