"""Bucket the source tables by client so the mart can be built without a shuffle.

Staging shuffles every row once. This pays off when the mart is rebuilt from the same data, as in feature development,
or when more roll-ups by client follow. Each task reads one bucket of every table and processes its clients locally.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEY
from riskloom.operators import history
from riskloom.operators.applications import prepare_applications
from riskloom.operators.mart import join_rollups
from riskloom.session import run_concurrently
from riskloom.sources.buckets import Bucketing
from riskloom.sources.small_tables import collect_small
from riskloom.sources.snapshots import Snapshot, SnapshotLog
from riskloom.sources.tables import read_table, write_table

ROWS_PER_BUCKET = 20_000_000
APPLICATIONS = "applications"

# Roll-up for each staged history table, in mart column order. Bureau credits are staged with their monthly aggregates.
ROLLUPS = {
    "bureau": history.roll_up_bureau,
    "previous_application": history.roll_up_previous,
    "installments_payments": history.roll_up_installments,
    "pos_cash_balance": history.roll_up_pos,
    "credit_card_balance": history.roll_up_cards,
}


@dataclass(frozen=True)
class ClientBuckets:
    """A committed snapshot of all source tables, bucketed by client.

    Buckets are not splittable, so skewed keys (clients that would fill over half a bucket, such as pooled accounts)
    are excluded. Their rows go to a separate, unbucketed ``<name>_crowded`` table that can be read in parallel.
    """

    spark: SparkSession
    snapshot: Snapshot

    @classmethod
    def stage(
        cls, tables: Mapping[str, DataFrame], folder: str, n_buckets: int | None = None
    ) -> "ClientBuckets":
        """Stage the eight source tables as a new snapshot in ``folder``. ``n_buckets`` is auto-sized by default."""
        spark = tables["bureau"].sparkSession
        row_counts = dict(
            zip(
                ROLLUPS,
                run_concurrently(spark, [tables[name].count for name in ROLLUPS]),
                strict=True,
            )
        )
        auto_buckets = max(
            math.ceil(max(row_counts.values()) / ROWS_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
        bucketing = Bucketing(KEY, n_buckets or auto_buckets)
        snapshot_log = SnapshotLog(spark, folder)
        draft = snapshot_log.draft(snapshot_log.latest(), {})
        skewed_keys = {}

        def stage_history(name: str) -> None:
            df = tables[name]
            skew_threshold = row_counts[name] / (2 * bucketing.n_buckets)
            skewed_df = (
                df.groupBy(KEY).count().filter(F.col("count") > skew_threshold).dropna()
            )
            skewed_keys[name] = sorted(
                row[KEY]
                for row in collect_small(
                    skewed_df, "large clients", 2 * bucketing.n_buckets
                )
            )
            df = (
                history.with_bureau_months(df, tables["bureau_balance"])
                if name == "bureau"
                else df
            )
            if skewed_keys[name]:
                is_skewed = F.col(KEY).isin(skewed_keys[name]).eqNullSafe(True)
                write_table(df.filter(is_skewed), draft.folder, f"{name}_crowded")
                df = df.filter(~is_skewed)
            bucketing.write(df, draft.folder, name)

        applications = prepare_applications(
            tables["application_train"], tables["application_test"]
        )
        tasks = [partial(stage_history, name) for name in ROLLUPS]
        run_concurrently(
            spark,
            [
                *tasks,
                partial(bucketing.write, applications, draft.folder, APPLICATIONS),
            ],
        )
        return cls(
            spark,
            snapshot_log.commit(
                draft._replace(
                    details={"bucketing": asdict(bucketing), "crowded": skewed_keys}
                )
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ClientBuckets":
        """Open the latest committed snapshot in ``folder``."""
        if snapshot := SnapshotLog(spark, folder).latest():
            return cls(spark, snapshot)
        raise FileNotFoundError(f"No tables have been staged in buckets in {folder}.")

    def table(self, name: str) -> DataFrame:
        """Read the bucketed rows of ``applications`` or a history table."""
        return Bucketing(**self.snapshot.details["bucketing"]).read(
            self.spark, self.snapshot.folder, name
        )

    def crowded_tables(self) -> dict[str, DataFrame]:
        """Read the skewed-key rows of each history table that has any."""
        names = [
            name
            for name, skewed_keys in self.snapshot.details["crowded"].items()
            if skewed_keys
        ]
        return {
            name: read_table(self.spark, self.snapshot.folder, f"{name}_crowded")
            for name in names
        }

    def mart(self) -> DataFrame:
        """Build the same rows and columns as ``assemble_mart``, using a single-stage plan."""
        rollups = {name: roll_up(self.table(name)) for name, roll_up in ROLLUPS.items()}
        skewed_rollups = {
            name: ROLLUPS[name](df) for name, df in self.crowded_tables().items()
        }
        return join_rollups(self.table(APPLICATIONS), rollups, skewed_rollups)
