"""Running totals stored in Parquet, so that a stream can aggregate without streaming state.

A streaming aggregation that ignores redeliveries would have to keep every id in state indefinitely. Instead, an
``IdLedger`` selects each batch's new rows, a batch aggregation sums them, and the sums are added to the stored totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from riskloom.sources.storage import FolderTracker
from riskloom.streaming.sinks import read_upserted, upsert

_GROUP_COL = "_group"


class RunningTotals:
    """Maintains sums grouped by ``keys`` across all batches of one stream. Null is a valid key value.

    Each batch reads only the output of earlier batches and writes its own part, so a batch replayed after a restart is
    counted once. ``section`` optionally names a non-null key column, such as the date, that logically partitions the
    totals. A batch then rewrites only the partitions it affects.
    """

    def __init__(self, folder: str, keys: Sequence[str], section: str | None = None):
        self.folder = folder
        self.keys = list(keys)
        self.section = section
        self._own = FolderTracker()

    def add(self, batch_sums: DataFrame, batch_id: int) -> DataFrame:
        """Add ``batch_sums`` (one row per key) to the stored totals and return the updated totals.

        If ``section`` is set, only the affected partitions are returned. Non-key columns must be numbers or numeric
        arrays. Arrays are summed element-wise, and nulls are ignored.
        """
        keyed_df = batch_sums.withColumn(_GROUP_COL, F.struct(*self.keys)).persist()
        try:
            previous_df = read_upserted(
                batch_sums.sparkSession,
                self.folder,
                _GROUP_COL,
                keyed_df.schema,
                before_batch=batch_id,
            )
            if self.section:
                previous_df = previous_df.join(
                    keyed_df.select(self.section), self.section, "left_semi"
                )
            agg_exprs = [
                _sum_field(field).alias(field.name)
                for field in batch_sums.schema
                if field.name not in self.keys
            ]
            totals = (
                keyed_df.unionByName(previous_df)
                .groupBy(_GROUP_COL, *self.keys)
                .agg(*agg_exprs)
            )
            return upsert(totals, batch_id, self.folder, _GROUP_COL, self._own).select(
                batch_sums.columns
            )
        finally:
            keyed_df.unpersist()


def _sum_field(field: StructField) -> Column:
    if not isinstance(field.dataType, ArrayType):
        return F.sum(field.name).cast(field.dataType)

    def add_elementwise(totals: Column, values: Column) -> Column:
        return F.zip_with(totals, values, lambda acc, x: F.coalesce(acc + x, acc, x))

    return F.aggregate(
        F.collect_list(field.name),
        F.array().cast(field.dataType.simpleString()),
        add_elementwise,
    )
