"""Count similarity links exactly in large near-duplicate clusters while comparing only a few pairs.

Each set in a cluster (a *crowd*) is encoded as its symmetric difference from a pivot, the tokens that most of the
cluster contains. Two properties then resolve most pairs without a comparison:

* For tokens in which only one set differs from the pivot, only the count matters. Sets that are identical apart from
  such tokens form an equivalence class (a *kind*): they have the same links, so one representative is enough.
* A set that lacks ``m`` of the pivot's ``p`` tokens and has ``e`` extra tokens has radius ``m + threshold * e``. Two
  sets are guaranteed to be similar if their radii sum to at most ``(1 - threshold) * p``. Radii are rounded up into
  bins (*rings*), and these links are counted from per-ring totals.

Only kinds whose rings are inconclusive need to be compared, and only their differences are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import split_batches_by_bytes, with_memory_release
from riskloom.llm.chosen_path import JoinParams
from riskloom.llm.shingles import build_shingle_sets
from riskloom.sources.scratch import Workspace

# Number of members sampled to build a pivot. Any pivot gives the same links; a central one needs fewer comparisons.
PIVOT_SAMPLE_SIZE = 9
N_RINGS = 16
OUTER_RING = N_RINGS + 1


def is_guaranteed_similar(ring: Column, other_ring: Column) -> Column:
    """Return whether every set in ``ring`` is guaranteed to be similar to every set in ``other_ring``."""
    return ring + other_ring <= N_RINGS


@dataclass(frozen=True)
class Crowds:
    """Near-duplicate clusters grouped into equivalence classes (kinds).

    ``members`` maps each set to its ``kind``, and ``kinds`` has one row per kind, keyed by its smallest ``node``. A kind
    has ``size`` tokens and differs from its pivot in ``distance`` tokens. ``tokens`` lists the differing tokens that
    also appear in another set's difference.
    """

    members: DataFrame
    kinds: DataFrame

    @classmethod
    def around_pivots(
        cls, texts: DataFrame, params: JoinParams, scratch: Workspace
    ) -> "Crowds":
        """Group distinct ``component, node, copies, text`` sets into kinds and rings, using one pivot per component."""
        sets = scratch.store(_shingle_texts(texts, params.n_words))
        differences = scratch.store(
            _diff_against_pivots(
                sets, scratch.store(_compute_pivots(sets)), params.threshold
            )
        )
        reduced_df = scratch.store(_drop_singleton_tokens(differences))
        first_aggs = [
            F.first(name).alias(name)
            for name in ("component", "ring", "size", "distance", "tokens")
        ]
        summary_aggs = F.min("node").alias("node"), F.sum("copies").alias("copies")
        kinds = scratch.store(
            reduced_df.groupBy("shape").agg(*summary_aggs, *first_aggs)
        )

        n_singletons = F.col("distance") - F.size("tokens")
        is_similar_within_kind = (F.col("size") - n_singletons) / (
            F.col("size") + n_singletons
        ) >= params.threshold
        peer_counts = kinds.select(
            "shape",
            F.col("node").alias("kind"),
            F.when(is_similar_within_kind, F.col("copies")).alias("peers"),
        )
        members = reduced_df.join(peer_counts, "shape").selectExpr(
            "node", "kind", "zeroifnull(peers - copies) as peers"
        )
        return cls(scratch.store(members), kinds.drop("shape"))

    def regrouped(self, groups: DataFrame) -> DataFrame:
        """Replace each set in the ``node, root`` candidate groups with its kind, and deduplicate."""
        return (
            groups.join(self.members, "node")
            .select(F.col("kind").alias("node"), "root")
            .distinct()
        )

    def links(self, compared_links: DataFrame, scratch: Workspace) -> DataFrame:
        """Return ``node, root, partners`` for every linked set, given those rows for the explicitly compared kinds."""
        kind_links = scratch.store(
            compared_links.unionByName(self._sure_links(scratch))
        )
        partner_totals = scratch.store(
            kind_links.groupBy(F.col("node").alias("kind")).agg(
                F.sum("partners").alias("partners")
            )
        )
        member_links = self.members.join(partner_totals, "kind", "left")
        member_links = member_links.selectExpr(
            "node", "kind as root", "peers + zeroifnull(partners) as partners"
        ).filter("partners > 0")
        return member_links.union(kind_links.selectExpr("node", "root", "0L"))

    def _sure_links(self, scratch: Workspace) -> DataFrame:
        """Count each kind's partners from rings alone. A kind with any is also linked to the entire innermost ring."""
        inner_kinds = self.kinds.filter(F.col("ring") < OUTER_RING)
        ring = F.col("ring")
        ring_totals = inner_kinds.groupBy("component", "ring").agg(
            F.sum("copies").alias("copies"), F.min("node").alias("node")
        )
        component_rings = ring_totals.groupBy("component").agg(
            F.collect_list(F.struct("ring", "copies")).alias("rings"),
            F.min_by("node", "ring").alias("root"),
        )
        similar_rings = F.filter(
            "rings", lambda x: is_guaranteed_similar(ring, x["ring"])
        )
        similar_copies = F.aggregate(
            similar_rings, F.lit(0).cast("long"), lambda acc, x: acc + x["copies"]
        )
        partner_count = similar_copies - F.when(
            is_guaranteed_similar(ring, ring), F.col("copies")
        ).otherwise(0)
        links_df = inner_kinds.join(scratch.store(component_rings), "component").select(
            "node", "root", partner_count.alias("partners")
        )
        return links_df.filter("partners > 0")


def _shingle_texts(texts: DataFrame, n_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 1 << 19):
            tokens, offsets = build_shingle_sets(batch["text"], n_words)
            token_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), tokens.view(np.int64)
            )
            yield batch.drop_columns("text").append_column("tokens", token_lists)

    input_df = texts.select("component", "node", "copies", "text")
    return input_df.mapInArrow(
        with_memory_release(shingle_batches),
        "component long, node long, copies long, tokens array<long>",
    )


def _compute_pivots(sets: DataFrame) -> DataFrame:
    """Build each component's pivot from the tokens found in a majority of its sampled sets.

    A pivot has fewer than twice as many tokens as the component's largest set.
    """
    samples = F.array(
        *[
            F.min_by("node", F.xxhash64("node", F.lit(seed)))
            for seed in range(PIVOT_SAMPLE_SIZE)
        ]
    )
    sampled_nodes = (
        sets.groupBy("component")
        .agg(samples.alias("nodes"))
        .select(F.explode("nodes").alias("node"))
    )
    sampled_tokens = sets.join(sampled_nodes, "node").select(
        "component", F.explode("tokens").alias("token")
    )
    majority_tokens = (
        sampled_tokens.groupBy("component", "token")
        .count()
        .filter(F.col("count") > PIVOT_SAMPLE_SIZE // 2)
    )
    return majority_tokens.groupBy("component").agg(
        F.collect_list("token").alias("pivot")
    )


def _diff_against_pivots(
    sets: DataFrame, pivots: DataFrame, threshold: float
) -> DataFrame:
    """Compute each set's ``size``, ``ring`` and symmetric difference from its pivot (``tokens``)."""
    pivot = F.coalesce("pivot", F.array().cast("array<long>"))
    missing_tokens = F.array_except(pivot, "tokens")
    extra_tokens = F.array_except("tokens", pivot)
    # The epsilon prevents floating-point error from wrongly marking a link as guaranteed.
    radius_budget = (1 - threshold - 1e-9) * F.size(pivot)
    ring = F.when(
        radius_budget > 0,
        F.ceil(
            N_RINGS
            * (F.size(missing_tokens) + threshold * F.size(extra_tokens))
            / radius_budget
        ),
    )
    return sets.join(pivots, "component", "left").select(
        "component",
        "node",
        "copies",
        F.size("tokens").cast("long").alias("size"),
        F.least(ring, F.lit(OUTER_RING)).alias("ring"),
        F.sort_array(F.concat(missing_tokens, extra_tokens)).alias("tokens"),
    )


def _drop_singleton_tokens(differences: DataFrame) -> DataFrame:
    """Drop tokens that appear in only one difference, and hash what remains of each set into its ``shape`` key."""
    node_tokens = differences.select(
        "component", "node", F.explode("tokens").alias("token")
    )
    token_counts = node_tokens.groupBy("component", "token").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    singletons_df = (
        token_counts.filter("n = 1")
        .groupBy("node")
        .agg(F.collect_list("token").alias("private"))
    )
    shared_tokens = F.coalesce(F.array_except("tokens", "private"), "tokens")
    reduced_df = differences.join(singletons_df, "node", "left").withColumns(
        {"distance": F.size("tokens"), "tokens": shared_tokens}
    )
    shape_hash = F.sha2(
        F.to_json(F.struct("component", "size", "distance", "tokens")), 256
    )
    return reduced_df.drop("private").withColumn("shape", F.unhex(shape_hash))
