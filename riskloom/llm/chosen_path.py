"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` MinHash functions on average and, for
each function, assigns every set to the child bucket keyed by its MinHash value. Two sets with similarity ``s``
therefore collide in ``s / threshold`` children on average: similar pairs survive, while dissimilar pairs separate
after a few levels. Once a bucket is small enough, it is searched by brute force.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    split_batches_by_bytes,
    with_memory_release,
    splitmix64,
    rebatch_by_group,
)
from riskloom.llm.components import find_local_roots
from riskloom.llm.frames import colocate_groups, column_type_ddl
from riskloom.llm.shingles import ShingleSets, build_shingle_sets
from riskloom.sources.scratch import Workspace

SKETCH_LENGTH = 128
PLANNED_DEPTH = 6
DENSITY_SAMPLES = 4
# A bucket is dense if its mean similarity reaches this fraction of the threshold. Splitting would not shrink it.
DENSE_SHARE = 0.9


@dataclass(frozen=True)
class JoinParams:
    """Similarity and search settings for the join.

    ``recall`` is the minimum probability of finding a worst-case pair: one that is exactly at ``threshold`` and is
    split to the maximum depth reached. All other pairs are more likely to be found. ``bucket_size`` and
    ``tile_shingles`` bound per-task memory and never cause data to be dropped.
    """

    threshold: float = 0.8
    n_words: int = 5
    recall: float = 0.999
    bucket_size: int = 1024
    tile_shingles: int = 1 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.n_words >= 1
            and self.bucket_size >= 2
        ):
            raise ValueError(f"Impossible parameters: {self}")

    @property
    def sketch_loss(self) -> float:
        """The portion of the false-negative budget reserved for comparing sketches instead of full sets."""
        return (1 - self.recall) / 1000

    def survival(self, depth: int) -> float:
        """Return the probability that a pair at the threshold still shares a bucket in a run after ``depth`` splits."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(depth):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return survival_prob

    def runs_needed(self, miss_prob: float, depth: int) -> int:
        """Return how many more runs of this depth meet the recall target, given ``miss_prob`` after earlier runs."""
        max_miss_prob = 1 - self.recall - self.sketch_loss
        return next(
            runs
            for runs in count()
            if miss_prob * (1 - self.survival(depth)) ** runs <= max_miss_prob
        )

    def least_agreement(self) -> int:
        """Return the number of matching sketch entries reached by all but ``sketch_loss`` of pairs at the threshold."""
        n, p = SKETCH_LENGTH, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(k for k, prob in enumerate(binomial_cdf) if prob > self.sketch_loss)


def _minhash_tokens(sets: ShingleSets, multipliers: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash for each odd multiplier, using ``token * multiplier`` as the hash function."""
    tokens = sets.tokens.astype(multipliers.dtype)
    return np.column_stack(
        [
            np.minimum.reduceat(tokens * multiplier, sets.offsets[:-1])
            for multiplier in multipliers
        ]
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class RunBatch:
    """A batch of independent runs executed in the same passes over the data."""

    params: JoinParams
    number: int
    runs: int

    def _draw(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample the hash functions, returning each root branch's run index and the root and sketch multipliers."""
        rng = np.random.default_rng([self.params.seed, self.number])
        branch_counts = np.floor(
            1 / self.params.threshold + rng.random(self.runs)
        ).astype(int)
        root_multipliers = (
            rng.integers(1 << 64, size=branch_counts.sum(), dtype=np.uint64) | 1
        )
        sketch_multipliers = (
            rng.integers(1 << 32, size=SKETCH_LENGTH, dtype=np.uint32) | 1
        )
        return (
            np.repeat(np.arange(self.runs), branch_counts),
            root_multipliers,
            sketch_multipliers,
        )

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Map ``key, text`` rows to each shingle set's ``fingerprint``, ``size``, first-level ``paths`` and ``sketch``.

        The sketch stores one byte per MinHash value. Deeper levels sample from these bytes.
        """
        (_, root_multipliers, sketch_multipliers), n_words = (
            self._draw(),
            self.params.n_words,
        )

        def sketch_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", 1 << 19):
                sets = build_shingle_sets(batch["text"], n_words)
                sketches = splitmix64(
                    _minhash_tokens(sets, sketch_multipliers).astype(np.uint64)
                ).astype(np.int8)
                columns = {
                    "key": batch["key"],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(tokens)
                        for tokens in np.split(sets.tokens, sets.offsets[1:-1])
                    ],
                    "size": np.diff(sets.offsets),
                    "paths": _matrix_to_list_array(
                        _minhash_tokens(sets, root_multipliers).view(np.int64)
                    ),
                    "sketch": _matrix_to_list_array(sketches),
                }
                yield pa.record_batch(columns)

        sketch_ddl = (
            "fingerprint binary, size long, paths array<long>, sketch array<byte>"
        )
        return texts.mapInArrow(
            with_memory_release(sketch_sets),
            f"key {column_type_ddl(texts, 'key')}, {sketch_ddl}",
        )

    def search(
        self, sets: DataFrame, scratch: Workspace
    ) -> tuple[DataFrame, list[int]]:
        """Find candidate groups in ``node, paths, sketch`` rows and return them with the depth each run reached.

        Groups are returned as ``node, root`` rows, where ``root`` is a member of the group.
        """
        run_by_branch = F.lit(self._draw()[0].tolist())
        assignments = sets.select(
            "node", F.posexplode("paths").alias("branch", "token")
        ).select(
            "node",
            run_by_branch[F.col("branch")].alias("run"),
            F.xxhash64("branch", "token").alias("path"),
        )
        # Most sets land in singleton buckets after the first split, so drop them before shuffling their sketches.
        shared_buckets = scratch.store(
            assignments.groupBy("path").count().filter("count > 1")
        )
        first_level = scratch.store(
            assignments.join(shared_buckets, "path").join(
                sets.select("node", "sketch"), "node"
            )
        )
        frontier = first_level.filter(F.col("count") > self.params.bucket_size).drop(
            "count"
        )

        levels, large_buckets, depths = [first_level.drop("count")], [], [1] * self.runs
        while True:
            large_buckets.append(scratch.store(self._large_buckets(frontier)))
            buckets_to_split = large_buckets[-1].filter("not dense")
            active_runs = buckets_to_split.agg(F.collect_set("run")).first()[0]
            if not active_runs:
                break
            depths = [depth + (run in active_runs) for run, depth in enumerate(depths)]
            frontier = scratch.store(
                self._split(frontier.join(buckets_to_split, "path", "left_semi"))
            )
            levels.append(frontier)

        # Paths are unique across levels, so a single join covers the buckets of every level.
        members = reduce(DataFrame.unionByName, levels)
        large_buckets = reduce(DataFrame.union, large_buckets)
        dense_groups = members.join(large_buckets.filter("dense"), "path").select(
            "node", "root"
        )
        return (
            self._brute_force(
                members.join(large_buckets, "path", "left_anti"), scratch
            ).union(dense_groups),
            depths,
        )

    def _large_buckets(self, frontier: DataFrame) -> DataFrame:
        """Return the buckets larger than ``bucket_size``, with a ``dense`` flag estimated from sampled members."""
        samples = {
            f"sample_{k}": F.min_by("sketch", F.xxhash64("path", F.lit(k), "node"))
            for k in range(DENSITY_SAMPLES)
        }
        buckets = frontier.groupBy("path", "run").agg(
            F.count("*").alias("n"),
            F.min("node").alias("root"),
            *[sample.alias(name) for name, sample in samples.items()],
        )
        match_counts = [
            _count_sketch_matches(*pair) for pair in combinations(samples, 2)
        ]
        is_dense = (
            sum(match_counts) / len(match_counts)
            >= DENSE_SHARE * self.params.threshold * SKETCH_LENGTH
        )
        return buckets.filter(F.col("n") > self.params.bucket_size).select(
            "path", "run", "root", is_dense.alias("dense")
        )

    def _split(self, frontier: DataFrame) -> DataFrame:
        """Assign each set to its child buckets. Sampling is a deterministic function of the path."""
        uniform_draw = F.pmod(F.xxhash64("path"), 1 << 20) / (1 << 20)
        branches = F.sequence(
            F.lit(1), F.floor(uniform_draw + 1 / self.params.threshold).cast("int")
        )
        token = F.get(
            "sketch", F.pmod(F.xxhash64("path", "branch"), SKETCH_LENGTH).cast("int")
        )
        exploded_df = frontier.withColumn("branch", F.explode(branches))
        return exploded_df.withColumn("path", F.xxhash64("path", "branch", token)).drop(
            "branch"
        )

    def _brute_force(self, members: DataFrame, scratch: Workspace) -> DataFrame:
        """Compare sketches pairwise within each small bucket and return the connected components of similar pairs."""
        min_matches = self.params.least_agreement()

        def compare_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, bounds in rebatch_by_group(batches, "path"):
                sketches = (
                    batch["sketch"].flatten().to_numpy().reshape(-1, SKETCH_LENGTH)
                )
                roots = _cluster_by_sketch(
                    sketches, np.repeat(bounds[1:], np.diff(bounds)), min_matches
                )
                nodes = batch["node"].to_numpy()
                is_grouped = np.bincount(roots)[roots] > 1
                yield pa.record_batch(
                    {"node": nodes[is_grouped], "root": nodes[roots[is_grouped]]}
                )

        colocated_df = scratch.coalesced(
            colocate_groups(members.select("path", "node", "sketch"), "path", "node")
        )
        return colocated_df.mapInArrow(
            with_memory_release(compare_sketches), "node long, root long"
        )


def _count_sketch_matches(left: str, right: str) -> Column:
    return F.size(F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False))


def _cluster_by_sketch(
    sketches: np.ndarray, bucket_ends: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return the first row of each row's cluster, linking same-bucket rows with ``min_matches`` or more equal entries."""
    rows = roots = np.arange(len(sketches))
    for offset in count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not len(rows):
            return roots
        unmerged_rows = rows[roots[rows] != roots[rows + offset]]
        match_mask = sketches.take(unmerged_rows, 0) == sketches.take(
            unmerged_rows + offset, 0
        )
        similar_rows = unmerged_rows[
            np.bitwise_count(match_mask.view(np.uint64)).sum(1, np.uint8) >= min_matches
        ]
        if len(similar_rows):
            roots = find_local_roots(
                len(roots), roots[similar_rows], roots[similar_rows + offset]
            )[roots]
