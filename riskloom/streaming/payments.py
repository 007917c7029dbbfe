"""Incrementally update payment features from a stream of payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import KEY
from riskloom.operators.history import INSTALLMENTS, roll_up_installments
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.small_tables import create_local_df
from riskloom.sources.storage import FolderTracker, join_path
from riskloom.streaming.feeds import start
from riskloom.streaming.sinks import read_upserted, upsert

PAYMENT_FEATURES = "payment_features"


def start_payment_features(
    payments: DataFrame, out_dir: str, *, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps ``payment_features`` equal to the batch roll-up of all payments received.

    The batch aggregation is reused with running sums, counts and min/max values as streaming state, so each
    payment is read only once. After each micro-batch, the changed clients are upserted.
    """
    write_batch = partial(
        upsert,
        folder=join_path(out_dir, PAYMENT_FEATURES),
        key=KEY,
        own=FolderTracker(),
    )
    return start(
        roll_up_installments(payments),
        "update",
        write_batch,
        out_dir,
        PAYMENT_FEATURES,
        interval,
    )


def read_payment_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the payment features, one row per client, as of the last completed batch."""
    schema = roll_up_installments(
        create_local_df(spark, [], SCHEMAS[INSTALLMENTS.source])
    ).schema
    return read_upserted(spark, join_path(out_dir, PAYMENT_FEATURES), KEY, schema)
