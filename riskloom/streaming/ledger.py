"""A persistent ledger of processed ids, used to deduplicate a stream no matter how late a duplicate arrives.

Built-in streaming deduplication would keep every id in executor state indefinitely. Storing the ids in Parquet keeps
the stream stateless. Each batch is checked against every ledger part in three steps of increasing cost: the part's
min/max id range, its Bloom filter, and finally the sorted ids, only for candidates that pass both. The Bloom filter
can return false positives but never false negatives, so the result is exact.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import run_concurrently
from riskloom.sources.storage import (
    FolderTracker,
    exists,
    join_path,
    list_folder,
    read_json,
    write_json,
)
from riskloom.sources.tables import table_path, write_table

# Each id sets bits within a single 64-bit word. These values give a false positive rate of about 1 in 250.
IDS_PER_WORD, BITS_PER_ID = 4, 6
# Up to this many values are looked up via Parquet's page index. Larger sets use a range scan and a join.
MAX_POINT_LOOKUPS = 1_000

IDS = "ids"
FILTER = "filter"
SUMMARY = "part.json"

BatchHandler = Callable[[DataFrame, int], None]


class LedgerPart(NamedTuple):
    """Metadata for the ``n_ids`` ids, from ``low`` to ``high``, first seen in batches (``previous``, ``batch_id``]."""

    batch_id: int
    previous: int | None
    n_ids: int
    low: int | str
    high: int | str

    def probe(self, key: str) -> list[Column]:
        """Return an id's word index (``word_no``) and bit ``mask`` in this part's Bloom filter."""
        bit_exprs = [
            f"shiftleft(1L, int(shiftright(xxhash64({key}, 1), {6 * i}) & 63))"
            for i in range(BITS_PER_ID)
        ]
        word_index = F.pmod(
            F.xxhash64(key), F.lit(math.ceil(self.n_ids / IDS_PER_WORD))
        )
        return [
            word_index.alias("word_no"),
            F.expr(" | ".join(bit_exprs)).alias("mask"),
        ]


class IdLedger:
    """Tracks the ids that one stream has processed. Column ``key`` must hold non-null integers or strings.

    Each batch reads only the parts of earlier batches and writes its own. A batch replayed after a restart therefore
    identifies the same ids as new, and a partially written part is never read.
    """

    def __init__(self, folder: str, key: str):
        self.folder = folder
        self.key = key
        self._own = FolderTracker()

    def _part_folder(self, batch_id: int) -> str:
        return join_path(self.folder, f"{batch_id:012d}")

    def _read(self, part: LedgerPart, name: str, template_df: DataFrame) -> DataFrame:
        return template_df.sparkSession.read.schema(template_df.schema).parquet(
            table_path(self._part_folder(part.batch_id), name)
        )

    def parts(
        self, spark: SparkSession, before_batch: float = math.inf
    ) -> Iterator[LedgerPart]:
        """Yield the parts that cover all batches before ``before_batch``, newest (and smallest) first."""

        def summary_path(batch_id: int) -> str:
            return join_path(self._part_folder(batch_id), SUMMARY)

        batch_ids = sorted(map(int, list_folder(spark, self.folder)), reverse=True)
        batch_id = next(
            (
                i
                for i in batch_ids
                if i < before_batch and exists(spark, summary_path(i))
            ),
            None,
        )
        while batch_id is not None:
            yield (part := LedgerPart(**read_json(spark, summary_path(batch_id))))
            batch_id = part.previous

    def suspects(self, ids: DataFrame, part: LedgerPart) -> DataFrame:
        """Return the candidate duplicates: the ``ids`` that pass the part's range check and Bloom filter."""
        probes = ids.filter(F.col(self.key).between(part.low, part.high)).select(
            self.key, *part.probe(self.key)
        )
        bloom_df = self._read(
            part, FILTER, probes.selectExpr("word_no", "mask as bits")
        )
        return (
            probes.join(_apply_pushdown_filter(bloom_df, probes, "word_no"), "word_no")
            .filter("bits & mask = mask")
            .select(self.key)
        )

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the ``rows`` whose id was not recorded by an earlier batch."""
        seen_dfs = []
        for part in self.parts(rows.sparkSession, batch_id):
            candidates = self.suspects(rows, part)
            stored_ids = _apply_pushdown_filter(
                self._read(part, IDS, candidates), candidates, self.key
            )
            seen_dfs.append(stored_ids.join(candidates, self.key, "left_semi"))
        return (
            rows.join(reduce(DataFrame.union, seen_dfs), self.key, "left_anti").select(
                rows.columns
            )
            if seen_dfs
            else rows
        )

    def record(self, new_df: DataFrame, batch_id: int) -> None:
        """Record the distinct ids that ``unseen`` returned for a batch.

        The ids are compacted with the most recent parts until the next part is more than twice as large. This keeps
        both the number of parts and the rewrites per id logarithmic. Compacted parts are deleted one batch later,
        provided this run created them.
        """
        spark = new_df.sparkSession
        ids = new_df.select(self.key)
        previous_parts = list(self.parts(spark, batch_id))
        n_ids, low, high = ids.agg(
            F.count("*"), F.min(self.key), F.max(self.key)
        ).first()
        if not n_ids:
            return
        remaining_parts = list(previous_parts)
        while remaining_parts and remaining_parts[0].n_ids <= 2 * n_ids:
            merged_part = remaining_parts.pop(0)
            ids = ids.union(self._read(merged_part, IDS, ids))
            n_ids = n_ids + merged_part.n_ids
            low = min(low, merged_part.low)
            high = max(high, merged_part.high)

        part = LedgerPart(
            batch_id,
            remaining_parts[0].batch_id if remaining_parts else None,
            n_ids,
            low,
            high,
        )
        folder = self._part_folder(batch_id)
        bloom_df = (
            ids.select(part.probe(self.key))
            .groupBy("word_no")
            .agg(F.bit_or("mask").alias("bits"))
        )
        tables = {
            IDS: ids.sort(self.key),
            FILTER: bloom_df.sortWithinPartitions("word_no"),
        }
        self._own.make(spark, folder)
        run_concurrently(
            spark,
            [
                partial(write_table, table, folder, name)
                for name, table in tables.items()
            ],
        )
        write_json(spark, join_path(folder, SUMMARY), part._asdict())
        self._own.release(
            spark, keep=[self._part_folder(p.batch_id) for p in (part, *previous_parts)]
        )

    def once_each(self, handler: BatchHandler) -> BatchHandler:
        """Wrap a micro-batch ``handler``, which must be idempotent, so that it receives one row per new id."""

        def deduplicate_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            new_df = deduped_df = batch_df.dropDuplicates([self.key]).persist()
            try:
                new_df = self.unseen(deduped_df, batch_id)
                if new_df is not deduped_df:
                    new_df.persist()
                tasks = [partial(fn, new_df, batch_id) for fn in (handler, self.record)]
                run_concurrently(batch_df.sparkSession, tasks)
            finally:
                new_df.unpersist()
                deduped_df.unpersist()

        return deduplicate_and_handle


def _apply_pushdown_filter(
    sorted_df: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``sorted_df`` so that Parquet can skip pages containing none of the ``column`` values in ``lookup_df``."""
    values = (
        lookup_df.select(column)
        .limit(MAX_POINT_LOOKUPS + 1)
        .toArrow()[column]
        .to_pylist()
    )
    if len(values) <= MAX_POINT_LOOKUPS:
        return sorted_df.filter(F.col(column).isin(values))
    return sorted_df.filter(
        F.col(column).between(*lookup_df.agg(F.min(column), F.max(column)).first())
    )
