"""Deterministic, exact-size splits, folds and samples that do not depend on row order or file layout.

A seeded hash of the key orders the rows of each class pseudo-randomly, and each split is a contiguous range of
that order. Two passes over the key and label find the boundary rows. Membership is then a comparison with a few
literals, so the table itself is neither sorted nor shuffled. Keys must be unique.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import FOLD, KEY, LABEL, SPLIT, SPLIT_ROLE
from riskloom.operators.applications import filter_labelled
from riskloom.sources.small_tables import collect_small, create_local_df

SEED = 42
TEST_SHARE = 0.2
CALIBRATION_SHARE = 0.2
EARLY_STOP_SHARE = 0.15
MIN_HOLDOUT_SAMPLE = 500

# The leading bits of the hash distribute the rows uniformly over 1,024 buckets.
BUCKET_BITS = 10

# Maps the row count of each class to the sizes of its splits.
PartSizes = Callable[[Mapping[int, int]], Mapping[int, list[int]]]


def allocate_proportionally(total: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    population = sum(sizes.values())
    if total >= population:
        return dict(sizes)
    quotas = {label: total * size // population for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(total * sizes[label] % population), label)
    )
    for label in by_remainder[: total - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def seeded_hash(seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit hash of the key. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), KEY)


def assign_splits(
    df: DataFrame, split_sizes_fn: PartSizes, key_hash: Column, stratum: Column
) -> Column:
    """Return each row's zero-based split index in ``key_hash`` order per stratum, or null past the last split."""
    hashed_df = df.select(
        stratum.cast("int").alias("stratum"), key_hash.alias("draw"), KEY
    )
    hashed_df = hashed_df.withColumn("bucket", F.shiftright("draw", 64 - BUCKET_BITS))

    buckets = defaultdict(list)
    for label, bucket, size in sorted(
        collect_small(hashed_df.groupBy("stratum", "bucket").count(), "buckets")
    ):
        buckets[label].append((bucket, size))
    offsets = {
        label: [0, *accumulate(size for _, size in rows)]
        for label, rows in buckets.items()
    }

    boundary_ranks = []
    for label, sizes in split_sizes_fn(
        {label: totals[-1] for label, totals in offsets.items()}
    ).items():
        for split_index, end in enumerate(accumulate(sizes)):
            if sizes[split_index]:
                index = bisect_left(offsets[label], end) - 1
                boundary_ranks.append(
                    (
                        label,
                        buckets[label][index][0],
                        end - offsets[label][index],
                        split_index,
                    )
                )

    ranks_df = create_local_df(
        df.sparkSession,
        boundary_ranks,
        "stratum int, bucket bigint, place bigint, part int",
    )
    boundaries_df = (
        hashed_df.filter(
            F.col("bucket").isin([bucket for _, bucket, _, _ in boundary_ranks])
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("stratum", "bucket").orderBy("draw", KEY)
            ),
        )
        .join(F.broadcast(ranks_df), ["stratum", "bucket", "place"])
        .select("stratum", "part", "draw", KEY)
    )
    assignment = F.when(F.lit(False), 0)
    for label, split_index, last_hash, last_key in sorted(
        collect_small(boundaries_df, "part boundaries")
    ):
        within_boundary = (key_hash < last_hash) | (
            (key_hash == last_hash) & (F.col(KEY) <= last_key)
        )
        assignment = assignment.when((stratum == label) & within_boundary, split_index)
    return assignment


def _in_sample(
    df: DataFrame,
    sample_size_fn: Callable[[int], int],
    key_hash: Column,
    stratum: Column,
) -> Column:
    def allocate_sample(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            label: [quota]
            for label, quota in allocate_proportionally(
                sample_size_fn(sum(sizes.values())), sizes
            ).items()
        }

    return assign_splits(df, allocate_sample, key_hash, stratum).isNotNull()


def in_stratified_share(df: DataFrame, fraction: float, seed: int, salt: str) -> Column:
    """Return a predicate selecting exactly ``ceil(fraction * n)`` rows of the labelled ``df``, stratified by label."""
    return _in_sample(
        df,
        lambda n: math.ceil(n * Fraction(str(fraction))),
        seeded_hash(seed, salt),
        F.col(LABEL),
    )


def in_stratified_sample(df: DataFrame, size: int, seed: int = SEED) -> Column:
    """Return a predicate selecting exactly ``size`` rows of the labelled ``df`` (all if fewer), stratified by label."""
    return _in_sample(df, lambda _: size, seeded_hash(seed, "subsample"), F.col(LABEL))


def in_uniform_sample(df: DataFrame, size: int, seed: int = SEED) -> Column:
    """Return a predicate selecting a uniform sample of exactly ``size`` rows of ``df`` (all if fewer)."""
    return _in_sample(df, lambda _: size, seeded_hash(seed, "sample"), F.lit(0))


def in_train() -> Column:
    """Return a predicate selecting the rows of the train split."""
    return F.col(SPLIT) == "train"


def with_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows of ``df`` with ``split``: ``test`` for a stratified holdout, otherwise ``train``."""
    labelled_df = filter_labelled(df)
    is_holdout = in_stratified_share(labelled_df, test_fraction, seed, "holdout")
    return labelled_df.withColumn(SPLIT, F.when(is_holdout, "test").otherwise("train"))


def attach_split(mart_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """Inner join the mart to a stored split assignment, adding the ``split`` column."""
    return mart_df.join(split_df.select(KEY, SPLIT), KEY)


def with_roles(
    split_df: DataFrame,
    calibration_fraction: float = CALIBRATION_SHARE,
    early_stop_fraction: float = EARLY_STOP_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_role``: train is divided into ``calib``, then ``early_stop`` and ``fit``; ``test`` is unchanged."""
    train_df = split_df.filter(in_train())
    is_calibration = in_stratified_share(
        train_df, calibration_fraction, seed, "calibration"
    )
    is_early_stop = in_stratified_share(
        train_df.filter(~is_calibration), early_stop_fraction, seed, "early_stop"
    )
    role = (
        F.when(~in_train(), "test")
        .when(is_calibration, "calib")
        .when(is_early_stop, "early_stop")
        .otherwise("fit")
    )
    return split_df.withColumn(SPLIT_ROLE, role)


def with_folds(
    split_df: DataFrame, num_folds: int, fold_col: str = FOLD, seed: int = SEED
) -> DataFrame:
    """Add a fold number to the train rows. Fold sizes differ by at most one, within a class and overall."""

    def allocate_folds(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        fold_sizes, offset = {}, 0
        for label, size in sorted(sizes.items()):
            fold_sizes[label] = [
                size // num_folds + ((fold - offset) % num_folds < size % num_folds)
                for fold in range(num_folds)
            ]
            offset += size
        return fold_sizes

    fold = assign_splits(
        split_df.filter(in_train()),
        allocate_folds,
        seeded_hash(seed, f"{num_folds} folds"),
        F.col(LABEL),
    )
    return split_df.withColumn(fold_col, F.when(in_train(), fold))


def in_subsample(split_df: DataFrame, train_size: int, seed: int = SEED) -> Column:
    """Return a predicate selecting ``train_size`` train rows and a quarter as many holdout rows (at least 500)."""
    test_size = max(train_size // 4, MIN_HOLDOUT_SAMPLE)
    in_train_sample = in_stratified_sample(
        split_df.filter(in_train()), train_size, seed
    )
    in_test_sample = in_stratified_sample(split_df.filter(~in_train()), test_size, seed)
    return F.when(in_train(), in_train_sample).otherwise(in_test_sample)
