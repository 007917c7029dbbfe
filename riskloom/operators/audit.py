"""Data quality checks for source table issues that would distort a mart: orphan keys, duplicates and future dates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import KEY, numeric_features
from riskloom.functions.text import quoted
from riskloom.operators.applications import DAYS_EMPLOYED_SENTINEL

# Parent tables of each key column. In any other table, the column is a foreign key that must match a parent row.
PARENT_TABLES = {
    KEY: ("application_train", "application_test"),
    "sk_id_bureau": ("bureau",),
    "sk_id_prev": ("previous_application",),
}


def _summarize_violations(
    counts_df: DataFrame, check_name: str, violations: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the total row count and the violation count per column for one check.

    Each input row represents ``count`` source rows, of which ``violations[column_name]`` fail the check.
    """
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(violation_count), F.lit(0)).alias("n_found"),
        )
        for name, violation_count in violations.items()
    ]
    totals = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.array(*entries).alias("entries"),
    )
    return totals.select(
        F.lit(check_name).alias("check_name"), "n_rows", F.inline("entries")
    )


def _check_future_dates(df: DataFrame) -> list[DataFrame]:
    def is_future(name: str) -> Column:
        value = F.col(quoted(name))
        return (value > 0) & (
            value != DAYS_EMPLOYED_SENTINEL if name == "days_employed" else F.lit(True)
        )

    offset_cols = [
        name
        for name in numeric_features(df)
        if name.startswith("days_") or name == "months_balance"
    ]
    violations = {name: is_future(name).cast("int") for name in offset_cols}
    return (
        [_summarize_violations(df.withColumn("count", F.lit(1)), "future", violations)]
        if violations
        else []
    )


def _check_orphan_keys(
    df: DataFrame, key_col: str, parent_dfs: list[DataFrame]
) -> DataFrame:
    """Count rows with no matching parent key. Keys are aggregated before the join to avoid skew from hot keys."""
    parent_keys = reduce(
        DataFrame.union, [parent.select(key_col) for parent in parent_dfs]
    ).distinct()
    key_counts = (
        df.groupBy(key_col)
        .count()
        .join(parent_keys.withColumn("known", F.lit(True)), key_col, "left")
    )
    return _summarize_violations(
        key_counts, "orphan", {key_col: F.when(F.col("known").isNull(), F.col("count"))}
    )


def _check_duplicate_rows(df: DataFrame) -> DataFrame:
    renamed_df = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])
    return _summarize_violations(
        renamed_df.groupBy(renamed_df.columns).count(),
        "repeated",
        {"*": F.col("count") - 1},
    )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` and ``n_found`` per ``table_name``, ``check_name`` and ``column_name``, even if a check passes.

    ``future`` counts day and month offsets after the application date, which would cause target leakage. ``orphan``
    counts rows whose key has no parent, and ``repeated`` counts exact duplicate rows beyond the first occurrence.
    """
    reports = []
    for table_name, df in tables.items():
        checks = [*_check_future_dates(df), _check_duplicate_rows(df)]
        for key_col, parent_names in PARENT_TABLES.items():
            if key_col in df.columns and table_name not in parent_names:
                checks.append(
                    _check_orphan_keys(
                        df, key_col, [tables[parent] for parent in parent_names]
                    )
                )
        reports += [
            check.withColumn("table_name", F.lit(table_name)) for check in checks
        ]
    return reduce(DataFrame.union, reports).select(
        "table_name", "check_name", "column_name", "n_rows", "n_found"
    )
