"""Publish a complete, numbered mart version for each delivery of source rows, retaining earlier versions.

A version is a snapshot containing the mart, its catalog and its split. Its commit also lists the deliveries it was
built from, so a delivery is marked as applied and its version becomes visible in one atomic step. Every job accepts a
store in place of a mart folder and resolves it to the latest version.

The delivery list is append-only, with one entry per version: a faulty delivery is reverted by a later withdrawal entry.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEY, feature_columns
from riskloom.functions.text import quoted
from riskloom.jobs.ingest import control_totals
from riskloom.jobs.mart import MART_TABLE, read_mart, store_catalog, store_split
from riskloom.operators.changes import count_changes
from riskloom.operators.mart import assemble_mart
from riskloom.operators.sampling import SEED, TEST_SHARE
from riskloom.session import run_concurrently
from riskloom.sources.schemas import RAW_SCHEMAS
from riskloom.sources.small_tables import collect_small, create_local_df
from riskloom.sources.snapshots import Snapshot, SnapshotLog
from riskloom.sources.storage import exists, has_success_marker, join_path
from riskloom.sources.tables import read_table, table_path, write_table

CHANGE_REPORT = "feature_changes"
APPLICATION_TABLES = ("application_train", "application_test")

_DELIVERY_NO = "_delivery_no"
_WITHDRAWS = "withdraws"


def read_delivery(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read whichever of the eight source tables exist in ``folder``."""
    names = [name for name in RAW_SCHEMAS if exists(spark, table_path(folder, name))]
    if not names:
        raise FileNotFoundError(f"There is no source table in {folder}.")
    return {name: read_table(spark, folder, name) for name in names}


def content_digest(tables: Mapping[str, DataFrame]) -> str:
    """Compute a digest of all rows, including duplicates, that is independent of row, column and file order."""

    def hash_rows(name: str) -> DataFrame:
        hash_args = [
            f"{column} is null, {column}"
            for column in map(quoted, sorted(tables[name].columns))
        ]
        return tables[name].select(
            F.lit(name).alias("table"),
            F.expr(f"xxhash64({', '.join(hash_args)})").alias("hash"),
        )

    hashes = reduce(DataFrame.union, map(hash_rows, tables))
    # Summing decimals is slow. Split each hash into three bit ranges, which sum exactly as longs for trillions of rows.
    sum_exprs = [
        F.expr(f"sum({bits})")
        for bits in ("hash >> 42", "(hash >> 21) & 2097151", "hash & 2097151")
    ]
    stats = collect_small(
        hashes.groupBy("table").agg(F.count("*"), F.array(*sum_exprs)), "tables"
    )
    checksums = [
        (name, n_rows, str((high << 42) + (middle << 21) + low))
        for name, n_rows, (high, middle, low) in stats
    ]
    return hashlib.sha256(json.dumps(sorted(checksums)).encode()).hexdigest()[:24]


class MartStore:
    """Versioned store of deliveries and marts in ``folder``. Data is immutable once a version references it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = SnapshotLog(spark, folder)

    def publish(
        self,
        delivery: Mapping[str, DataFrame],
        name: str | None = None,
        *,
        test_share: float = TEST_SHARE,
        seed: int = SEED,
    ) -> Snapshot:
        """Apply a delivery of some or all source tables and return the first version that includes it.

        History rows are appended. Applications are upserted: one that is redelivered, e.g. with its outcome, replaces
        the earlier record. Publishing is idempotent, with deliveries identified by ``name`` or else by content digest.
        The call can therefore be retried after a failure at any point, while readers see the last complete version.
        """
        if not delivery or not delivery.keys() <= RAW_SCHEMAS.keys():
            raise ValueError(
                f"A delivery holds some of {', '.join(RAW_SCHEMAS)}, not {sorted(delivery)}."
            )
        latest = self.log.latest()
        digest = content_digest(delivery)
        applied = latest.details["deliveries"] if latest else []
        entry = {"name": name or digest, "digest": digest, "tables": sorted(delivery)}
        for number, existing in enumerate(applied, start=1):
            if existing["name"] == entry["name"] and existing["digest"] != digest:
                raise ValueError(
                    f"The delivery {name!r} went into version {number} with other rows."
                )
            if existing["name"] == entry["name"]:
                return self.log.get(number)

        self._keep(delivery, self._delivery_folder(entry))
        return self._build(latest, [*applied, entry], test_share, seed)

    def withdraw(
        self, version_no: int, *, test_share: float = TEST_SHARE, seed: int = SEED
    ) -> Snapshot:
        """Revert the delivery added in version ``version_no`` and return the first version without it.

        Later deliveries are retained, and applications it had replaced are restored. Earlier versions are unchanged,
        so models fitted on them can still be audited. Repeating the call or replaying the withdrawn delivery is a
        no-op; corrected rows must be published as a new delivery.
        """
        if _WITHDRAWS in self.log.get(version_no).details["deliveries"][-1]:
            raise ValueError(
                f"Version {version_no} added no delivery; it withdrew one."
            )
        latest = self.log.latest()
        applied = latest.details["deliveries"]
        entry = {"name": None, "tables": [], _WITHDRAWS: version_no}
        if entry in applied:
            return self.log.get(applied.index(entry) + 1)
        return self._build(latest, [*applied, entry], test_share, seed)

    def _build(
        self,
        latest: Snapshot | None,
        entries: list[Mapping],
        test_share: float,
        seed: int,
    ) -> Snapshot:
        draft = self.log.draft(latest, {"deliveries": entries})
        mart = write_table(
            assemble_mart(self.source_tables(draft)), draft.folder, MART_TABLE
        )
        report = _build_change_report(
            draft.number, mart, latest and read_mart(self.spark, latest.folder)
        )
        write_tasks = [
            partial(store_catalog, mart, draft.folder),
            partial(store_split, mart, draft.folder, test_share, seed),
            partial(write_table, report, draft.folder, CHANGE_REPORT),
        ]
        run_concurrently(self.spark, write_tasks)
        return self.log.commit(draft)

    def _delivery_folder(self, entry: Mapping) -> str:
        return join_path(self.folder, "deliveries", entry["digest"])

    def _keep(self, delivery: Mapping[str, DataFrame], folder: str) -> None:
        pending = [
            name
            for name in delivery
            if not has_success_marker(self.spark, table_path(folder, name))
        ]
        run_concurrently(
            self.spark,
            [partial(write_table, delivery[name], folder, name) for name in pending],
        )

    def source_tables(self, version: Snapshot) -> dict[str, DataFrame]:
        """Return the eight source tables as of ``version``."""
        entries = version.details["deliveries"]
        withdrawn = {entry.get(_WITHDRAWS) for entry in entries}

        def union_deliveries(name: str) -> DataFrame:
            dfs = [
                read_table(self.spark, self._delivery_folder(entry), name).withColumn(
                    _DELIVERY_NO, F.lit(number)
                )
                for number, entry in enumerate(entries, start=1)
                if name in entry["tables"] and number not in withdrawn
            ]
            empty_df = create_local_df(self.spark, [], RAW_SCHEMAS[name]).withColumn(
                _DELIVERY_NO, F.lit(0)
            )
            return reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                dfs or [empty_df],
            )

        tables = {name: union_deliveries(name) for name in RAW_SCHEMAS}
        all_keys = reduce(
            DataFrame.union,
            [tables[name].select(KEY, _DELIVERY_NO) for name in APPLICATION_TABLES],
        )
        latest_keys = all_keys.groupBy(KEY).agg(F.max(_DELIVERY_NO).alias(_DELIVERY_NO))
        tables |= {
            name: tables[name].join(latest_keys, [KEY, _DELIVERY_NO], "left_semi")
            for name in APPLICATION_TABLES
        }
        return {name: table.drop(_DELIVERY_NO) for name, table in tables.items()}

    def mart(self, number: int) -> DataFrame:
        """Read the mart of one version. ``log.get(number).folder`` also contains its catalog and split."""
        return read_mart(self.spark, self.log.get(number).folder)

    def feature_changes(self, version_nos: Sequence[int] | None = None) -> DataFrame:
        """Return statistics per ``version`` and ``feature``, computed from the stored marts at publish time.

        ``n_rows``, ``null_count`` and ``total`` (the sum of absolute values or string lengths) describe the version
        itself. ``n_changed`` counts the applications whose value differs from the previous version.
        """
        folders = [
            self.log.get(number).folder for number in version_nos or self.log.numbers()
        ]
        if not folders:
            raise FileNotFoundError(f"No version has been published in {self.folder}.")
        return self.spark.read.parquet(
            *[table_path(folder, CHANGE_REPORT) for folder in folders]
        )


def _build_change_report(
    number: int, mart: DataFrame, previous: DataFrame | None
) -> DataFrame:
    totals = control_totals(
        {MART_TABLE: mart.select(*map(quoted, feature_columns(mart)))}
    ).selectExpr(
        f"{number} as version",
        "column_name as feature",
        "row_count as n_rows",
        "null_count",
        "total",
    )
    if previous is None:
        return totals.withColumn("n_changed", F.lit(0).cast("bigint"))
    return totals.join(count_changes(previous, mart), "feature").select(
        *totals.columns, "n_changed"
    )
