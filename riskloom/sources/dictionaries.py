"""Category lookups against dictionaries of any size, using broadcast or salted joins."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import NULL_CATEGORY, quoted
from riskloom.sources.scratch import materialize, new_scratch_path
from riskloom.sources.small_tables import (
    MAX_BROADCAST_BYTES,
    collect_small,
    materialize_lookup_table,
)
from riskloom.sources.storage import has_success_marker
from riskloom.sources.tables import table_path, write_table

# Approximate maximum rows per salted join key when the dictionary is too large to broadcast.
ROWS_PER_SALT = 1_000_000
# A feature's categories are stored inline in the model up to this size. Larger ones are joined from a table.
MAX_INLINE_BYTES = 16 << 10

_BYTES_PER_ENTRY = 64


def estimate_dictionary_sizes(entries: DataFrame) -> dict[str, int]:
    """Estimate the in-memory size, in bytes, of each feature's ``feature, category`` entries."""
    sizes = entries.groupBy("feature").agg(
        F.sum(F.octet_length("category") + _BYTES_PER_ENTRY)
    )
    return dict(collect_small(sizes, "dictionary sizes"))


def add_lookup_column(
    df: DataFrame, feature: str, dictionary: DataFrame, n_bytes: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` by looking up each row's ``feature`` in ``dictionary``, a table of category and value.

    Nulls, and a feature column missing from ``df``, are looked up as a dedicated null category. The dictionary is
    broadcast if its size, ``n_bytes``, is small enough. Otherwise, batch joins salt each category based on its row
    count.
    """
    category = F.col(quoted(feature)) if feature in df.columns else F.lit(None)
    keyed = df.withColumn(
        "_text", F.coalesce(category.cast("string"), F.lit(NULL_CATEGORY))
    )
    dictionary = dictionary.toDF("_text", output_col)
    if n_bytes <= MAX_BROADCAST_BYTES:
        joined = keyed.join(F.broadcast(dictionary), "_text", "left")
    elif df.isStreaming:
        joined = keyed.join(dictionary, "_text", "left")
    else:
        joined = _salted_join(
            materialize(keyed.withColumn("_row", F.monotonically_increasing_id())),
            dictionary,
        )
    return joined.selectExpr(*map(quoted, [*df.columns, output_col]))


def _salted_join(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    salt_count = F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    hot_keys = materialize_lookup_table(
        df.groupBy("_text").agg(salt_count).filter(F.col("_salts") > 1)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, "_text", "left").withColumn(
        "_salt", F.pmod(F.xxhash64("_row"), n_salts)
    )
    replicated = dictionary.join(hot_keys, "_text", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, ["_text", "_salt"], "left")


@dataclass(frozen=True)
class CategoryTable:
    """A persisted ``feature, category, value`` lookup table for a model's high-cardinality features.

    The table name is derived from a content hash. ``sizes`` holds the ``estimate_dictionary_sizes`` of its features.
    """

    name: str
    sizes: Mapping[str, int]
    folder: str = field(compare=False)

    @classmethod
    def of_long_lists(
        cls, entries: DataFrame, sizes: Mapping[str, int]
    ) -> "CategoryTable | None":
        """Persist the entries of features that exceed ``MAX_INLINE_BYTES``. Return ``None`` if there are none."""
        oversized = {
            feature: size
            for feature, size in sorted(sizes.items())
            if size > MAX_INLINE_BYTES
        }
        if not oversized:
            return None
        df = entries.filter(F.col("feature").isin(*oversized)).select(
            "feature", "category", F.col("value").cast("double")
        )
        digest = df.agg(F.hex(F.bit_xor(F.xxhash64(*df.columns)))).first()[0]
        table = cls(
            f"categories_{digest.lower()}",
            oversized,
            new_scratch_path(entries.sparkSession),
        )
        write_table(df, table.folder, table.name)
        return table

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all entries of the table."""
        reader = spark.read.schema("feature string, category string, value double")
        return reader.parquet(table_path(self.folder, self.name))

    def copy_to(self, spark: SparkSession, folder: str) -> "CategoryTable":
        """Copy the table to ``folder``, unless a complete copy already exists there, and return the copy."""
        if not has_success_marker(spark, table_path(folder, self.name)):
            write_table(self.read(spark), folder, self.name)
        return replace(self, folder=folder)

    @property
    def columns(self) -> dict[str, str]:
        """The name of the column that ``attach`` adds for each feature."""
        return {
            feature: f"_{self.name}_{index}"
            for index, feature in enumerate(sorted(self.sizes))
        }

    def attach(self, df: DataFrame) -> DataFrame:
        """Add a lookup column for each feature. Categories missing from the table get null."""
        entries = self.read(df.sparkSession)
        for feature, column in self.columns.items():
            df = add_lookup_column(
                df,
                feature,
                entries.filter(F.col("feature") == feature).drop("feature"),
                self.sizes[feature],
                column,
            )
        return df
