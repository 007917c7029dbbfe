"""Stage raw CSV data as Parquet, so that downstream jobs get typed columns and column pruning."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.columns import KEY, LABEL
from riskloom.functions.text import quoted, string_array
from riskloom.operators.audit import audit_tables
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import parse_lines, read_csv
from riskloom.sources.reports import write_report
from riskloom.sources.schemas import RAW_SCHEMAS
from riskloom.sources.scratch import materialize
from riskloom.sources.storage import exists, has_success_marker, join_path
from riskloom.sources.tables import read_raw_tables, table_path, write_table

# Alternative file names for tables whose raw file may not match the table name.
FILE_NAMES = {"pos_cash_balance": "POS_CASH_balance"}

# A raw file must include these columns if its schema declares them; all others are optional.
REQUIRED_COLUMNS = frozenset({KEY, LABEL, "sk_id_bureau"})

log = logging.getLogger(__name__)


def _find_raw_file(spark: SparkSession, raw_dir: str, table: str) -> str | None:
    paths = (
        join_path(raw_dir, f"{name}.csv")
        for name in (table, FILE_NAMES.get(table, table))
    )
    return next((path for path in paths if exists(spark, path)), None)


def stage_raw_tables(
    spark: SparkSession, raw_dir: str, staging_dir: str
) -> dict[str, DataFrame]:
    """Convert each ``<table>.csv`` in ``raw_dir`` to Parquet, skipping tables that are already staged.

    Each table keeps its file's columns, including those not in the schema. A table counts as staged only once
    its write has completed, so an interrupted job is safe to rerun.
    """
    pending = [
        table
        for table in RAW_SCHEMAS
        if not has_success_marker(spark, table_path(staging_dir, table))
    ]
    raw_paths = {table: _find_raw_file(spark, raw_dir, table) for table in pending}
    if missing_tables := [table for table, path in raw_paths.items() if path is None]:
        raise FileNotFoundError(
            f"Neither staged in {staging_dir} nor delivered to {raw_dir}: {', '.join(missing_tables)}."
        )

    def stage_table(table: str) -> None:
        df = read_csv(spark, raw_paths[table], RAW_SCHEMAS[table])
        missing_columns = [
            name for name in RAW_SCHEMAS[table].names if name not in df.columns
        ]
        if REQUIRED_COLUMNS.intersection(missing_columns):
            raise ValueError(
                f"{raw_paths[table]} lacks the columns {', '.join(missing_columns)}."
            )
        if missing_columns:
            log.warning(
                "%s lacks the columns %s.", raw_paths[table], ", ".join(missing_columns)
            )
        write_table(df, staging_dir, table)

    run_concurrently(spark, [partial(stage_table, table) for table in pending])
    return read_raw_tables(spark, staging_dir)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-column reconciliation totals: row count, null count, and sum of absolute values or string lengths."""

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        null_count_exprs = [
            f"count(*) - count({quoted(column)})" for column in df.columns
        ]
        magnitude_exprs = [
            (
                f"length({quoted(f.name)})"
                if f.dataType == StringType()
                else f"abs(double({quoted(f.name)}))"
            )
            for f in df.schema
        ]
        agg_df = df.selectExpr(
            "count(*) as row_count",
            f"array({', '.join(null_count_exprs)}) as null_count",
            f"array({', '.join(f'coalesce(sum({expr}), 0D)' for expr in magnitude_exprs)}) as total",
        )
        per_column = F.arrays_zip(
            string_array(df.columns).alias("column_name"), "null_count", "total"
        )
        return agg_df.select(
            F.lit(name).alias("table_name"), "row_count", F.inline(per_column)
        )

    totals = reduce(
        DataFrame.union, [compute_table_totals(name, df) for name, df in tables.items()]
    )
    return totals.select(
        "table_name", "column_name", "row_count", "null_count", "total"
    )


def audit_sources(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Audit the eight source tables without modifying them, and write ``source_audit`` and ``source_audit.md``."""
    audit = write_table(
        audit_tables(read_raw_tables(spark, data_dir)).repartition(1),
        out_dir,
        "source_audit",
    )
    sorted_df = audit.orderBy("table_name", "check_name", "column_name")
    sections = {
        "Findings": sorted_df.filter("n_found > 0"),
        "Checks that found nothing": sorted_df.filter("n_found = 0"),
    }
    write_report(
        spark,
        join_path(out_dir, "source_audit.md"),
        "Audit of the source tables",
        sections,
    )
    return audit


def load_application_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse raw CSV lines, writing valid records to ``applications`` and quarantining the rest in ``bad_lines``."""
    schema = RAW_SCHEMAS["application_test"]
    parsed = parse_lines(lines.filter(F.col("line_no") > 1), schema, required=KEY)
    is_invalid = F.col("problem").isNotNull()
    parsed = materialize(
        parsed.withColumn("line_text", F.when(is_invalid, F.col("line_text")))
    )
    write_table(
        parsed.filter(is_invalid).select(*lines.columns, "problem"),
        out_dir,
        "bad_lines",
    )
    return write_table(
        parsed.filter(~is_invalid).select("line_id", *schema.names),
        out_dir,
        "applications",
    )
