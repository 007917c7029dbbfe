"""Self-join documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first, so exact duplicates add no comparisons. Chosen Path
search then generates candidate groups, and pairs within those groups are verified exactly. Verification runs on tiles
of bounded size and emits counts and spanning trees, so a large cluster of near-duplicates neither overloads one task
nor is materialized as all of its pairs. Most links in such a cluster are counted without comparison; see ``crowds``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    byte_view,
    lengths_to_offsets,
    iter_chunk_ranges,
    with_memory_release,
    run_bounds,
    rebatch_by_group,
)
from riskloom.llm.chosen_path import PLANNED_DEPTH, SKETCH_LENGTH, JoinParams, RunBatch
from riskloom.llm.components import connected_components, find_local_roots
from riskloom.llm.crowds import OUTER_RING, Crowds, is_guaranteed_similar
from riskloom.llm.frames import (
    prepare_for_python_tasks,
    colocate_groups,
    row_key,
    clean_text_column,
    column_type_ddl,
    unique_column_name,
)
from riskloom.llm.shingles import build_shingle_sets
from riskloom.sources.scratch import Workspace, materialize_to_parquet, workspace
from riskloom.sources.small_tables import materialize_lookup_table

MAX_MATRIX_CELLS = 1 << 22
SHINGLES_PER_TASK = 1 << 21


@dataclass(frozen=True)
class SimilarPairs:
    """Similarity join result with exact duplicates collapsed.

    ``members`` maps each document to its ``representative``: the lowest id with the same shingle set. ``pairs`` has
    one ``left_id, right_id, similarity`` row per pair of similar representatives.
    """

    members: DataFrame
    pairs: DataFrame


class _TileBatch(NamedTuple):
    """A batch of complete tiles, with ``edges`` holding the row offsets of the tile boundaries in ``batch``.

    Set ``i`` has ``sizes[i]`` tokens and differs by ``distances[i]`` tokens from its tile's pivot set, which may be
    empty. ``tokens[offsets[i]:offsets[i + 1]]`` holds the differing tokens that another set may share.
    """

    batch: pa.RecordBatch
    edges: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    distances: np.ndarray


_TileReader = Callable[[Iterator[pa.RecordBatch]], Iterator[_TileBatch]]


def assign_similarity_classes(
    docs: DataFrame,
    params: JoinParams = JoinParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if their similarity is at least the threshold. ``n_links`` counts a row's neighbors, including
    exact duplicates. ``class_id`` is the lowest id in the row's connected component.

    Words are compared without normalization, using 64-bit shingle hashes. A text shorter than one shingle counts as a
    single shingle, so all null and blank texts are duplicates of each other. Repeated rows are also duplicates, while
    rows that share only an id are evaluated separately. A null id is never the ``class_id`` of a class that has a
    non-null id. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as work:
        classes = _compute_classes(_texts(docs, id_col, text_col), params, work)
        return materialize_to_parquet(
            classes.select(
                F.col("key.id").alias(id_col),
                F.col("head.id").alias("class_id"),
                "n_links",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    params: JoinParams = JoinParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest id in each similarity class and all of its columns.

    Edge cases are handled as in ``assign_similarity_classes``, and ties on id are broken by a hash of the text. Empty
    input yields no rows.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    with workspace(docs.sparkSession) as work:
        linked = _compute_classes(_texts(docs, id_col, text_col), params, work).filter(
            "n_links > 0"
        )
        keep_flags = linked.select(
            F.col("key").alias(key_col), (F.col("key") == F.col("head")).alias(keep_col)
        )
        keep_flags = materialize_to_parquet(keep_flags.distinct())
    flagged = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        materialize_lookup_table(keep_flags), key_col, "left"
    )
    representatives = flagged.filter(F.col(keep_col)).dropDuplicates([key_col])
    return (
        flagged.filter(F.col(keep_col).isNull())
        .union(representatives)
        .drop(key_col, keep_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    params: JoinParams = JoinParams(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return the pairs underlying ``assign_similarity_classes``, with their similarities. The output can be large."""
    texts = _texts(docs, id_col, text_col)

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left, right, similarity in _iter_links(
            _read_text_tiles(batches, params.n_words), params.threshold
        ):
            ids = batch["id"]
            yield pa.record_batch(
                {
                    "one": ids.take(left),
                    "other": ids.take(right),
                    "similarity": similarity,
                }
            )

    with workspace(docs.sparkSession) as work:
        rows, sets, groups, work = _generate_candidates(texts, params, work)
        candidates = _build_candidate_members(groups, sets, params, work).withColumns(
            {"ring": F.lit(OUTER_RING), "load": F.col("size")}
        )
        tiles = _partition_by_tile(
            _join_texts(_assign_blocks(candidates, groups, params, work), texts),
            work,
            "key.id",
            "text",
        )
        representatives = sets.select(
            "fingerprint", F.col("key.id").alias("representative")
        )
        members = rows.join(representatives, "fingerprint").select(
            F.col("key.id").alias(id_col), "representative"
        )
        id_type = column_type_ddl(docs, id_col)
        links = tiles.mapInArrow(
            with_memory_release(emit_pairs),
            f"one {id_type}, other {id_type}, similarity double",
        )
        sorted_ids = F.array_sort(F.array("one", "other"))
        pairs = links.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )
        return SimilarPairs(
            materialize_to_parquet(members), materialize_to_parquet(pairs)
        )


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        row_key(id_col, text_col).alias("key"),
        clean_text_column(text_col).alias("text"),
    )


def _min_key() -> Column:
    return F.min_by("key", F.struct(F.col("key.id").isNull(), "key"))


def _compute_classes(
    texts: DataFrame, params: JoinParams, work: Workspace
) -> DataFrame:
    """Return ``key, head, n_links`` for each row, where ``head`` is the lowest key in the row's class."""
    rows, sets, groups, work = _generate_candidates(texts, params, work)
    link_summary = work.store(
        _summarize_links(
            texts,
            _build_candidate_members(groups, sets, params, work),
            groups,
            params,
            work,
        )
    )
    nodes = work.store(
        link_summary.groupBy("node")
        .agg(F.sum("partners").alias("partners"))
        .join(connected_components(link_summary, work), "node", "left")
        .join(sets.select("node", "fingerprint", "key", "copies"), "node", "right")
        .filter("partners > 0 or copies > 1")
        .withColumns(
            {
                "root": F.coalesce("root", "node"),
                "n_links": F.zeroifnull("partners") + F.col("copies") - 1,
            }
        )
    )
    representatives = nodes.groupBy("root").agg(_min_key().alias("head"))
    assignments = nodes.join(work.store(representatives), "root").select(
        "fingerprint", "head", "n_links"
    )
    return work.coalesced(rows.join(assignments, "fingerprint", "left")).select(
        "key",
        F.coalesce("head", "key").alias("head"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _resize_workspace(rows: DataFrame, work: Workspace) -> Workspace:
    """Return ``work`` with its task limit scaled to the size of the sketched ``rows``, and at least one task per core.

    The join materializes dozens of narrow tables. Writing a file or calling Python for every shuffle partition of each
    table would take far longer than processing the rows.
    """
    total_load = rows.agg(F.sum(F.col("size") + SKETCH_LENGTH)).first()[0] or 0
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return replace(
        work, max_tasks=max(math.ceil(total_load / SHINGLES_PER_TASK), n_cores)
    )


def _generate_candidates(
    texts: DataFrame, params: JoinParams, work: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame, Workspace]:
    """Return row fingerprints, distinct shingle sets, candidate groups (``node, root``) and a resized workspace.

    Runs are added until the probability of missing a similar pair, computed from the depths actually reached, is
    within the allowed limit. The returned workspace is sized for this corpus.
    """
    run_batch = RunBatch(params, 0, params.runs_needed(1.0, PLANNED_DEPTH))
    rows = work.store(run_batch.sketch(prepare_for_python_tasks(texts)))
    work = _resize_workspace(rows, work)
    distinct_sets = rows.groupBy("fingerprint").agg(
        _min_key().alias("key"),
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in ("size", "paths", "sketch")],
    )
    sets = sketches = work.store(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    groups, miss_probability = [], 1.0
    while True:
        new_groups, depths = run_batch.search(sketches, work)
        groups.append(new_groups)
        miss_probability *= math.prod(1 - params.survival(depth) for depth in depths)
        run_batch = RunBatch(
            params,
            run_batch.number + 1,
            params.runs_needed(miss_probability, max(depths)),
        )
        if not run_batch.runs:
            break
        new_sketches = run_batch.sketch(prepare_for_python_tasks(texts)).dropDuplicates(
            ["fingerprint"]
        )
        sketches = work.store(
            new_sketches.join(sets.select("fingerprint", "node"), "fingerprint")
        )

    return (
        rows.select("key", "fingerprint"),
        sets,
        work.store(reduce(DataFrame.union, groups).distinct()),
        work,
    )


def _required_block_count(load: str, params: JoinParams) -> Column:
    """Return an aggregate for the number of blocks needed so that any two blocks fit in one tile."""
    return F.ceil(
        2
        * F.greatest(
            F.count("*") / params.bucket_size, F.sum(load) / params.tile_shingles
        )
    )


def _build_candidate_members(
    groups: DataFrame, sets: DataFrame, params: JoinParams, work: Workspace
) -> DataFrame:
    """Return the candidate sets. Overlapping groups form a ``component``, flagged ``crowded`` if it exceeds a block."""
    components = connected_components(groups, work).withColumnRenamed(
        "root", "component"
    )
    members = sets.select("node", "key", "copies", "size").join(
        groups, "node", "left_semi"
    )
    members = work.store(
        members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    large_components = (
        members.groupBy("component")
        .agg((_required_block_count("size", params) > 1).alias("crowded"))
        .filter("crowded")
    )
    return members.join(
        materialize_lookup_table(large_components), "component", "left"
    ).fillna({"crowded": False})


def _summarize_links(
    texts: DataFrame,
    members: DataFrame,
    groups: DataFrame,
    params: JoinParams,
    work: Workspace,
) -> DataFrame:
    """Return ``node, root, partners`` edges connecting all linked sets; ``partners`` sums to a set's neighbor count."""
    single_block_id = F.lit(0).cast("long")
    small_component_members = members.filter("not crowded").withColumns(
        {"block": single_block_id, "others": F.array(single_block_id)}
    )
    read_texts = partial(_read_text_tiles, n_words=params.n_words)
    small_component_links = _summarise(
        _partition_by_tile(_join_texts(small_component_members, texts), work, "text"),
        read_texts,
        params.threshold,
    )
    if (large_component_members := members.filter("crowded")).isEmpty():
        return small_component_links
    clusters = Crowds.around_pivots(
        work.coalesced(_join_texts(large_component_members, texts)), params, work
    )
    variants = clusters.kinds.withColumn("load", F.size("tokens"))
    block_assignments = _assign_blocks(
        variants, work.store(clusters.regrouped(groups)), params, work
    )
    verified_links = _summarise(
        _partition_by_tile(block_assignments, work, "size", "distance", "tokens"),
        _read_difference_tiles,
        params.threshold,
    )
    return small_component_links.union(clusters.links(verified_links, work))


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(materialize_lookup_table(members), "key").dropDuplicates(["key"])


def _assign_blocks(
    members: DataFrame, groups: DataFrame, params: JoinParams, work: Workspace
) -> DataFrame:
    """Return the members that need verification, each with its ``block`` and the blocks to compare with (``others``).

    Each ``ring`` of a component is split into blocks of bounded ``load``. A member is compared only with blocks that
    contain a member of one of its candidate groups, skipping blocks that are guaranteed to be similar to it.
    """

    def get_ring(block: Column) -> Column:
        return block % (OUTER_RING + 1)

    block_counts = members.groupBy("component", "ring").agg(
        _required_block_count("load", params).alias("n_blocks")
    )
    block = F.zeroifnull(F.pmod(F.xxhash64("node"), "n_blocks")) * (
        OUTER_RING + 1
    ) + F.col("ring")
    assigned = members.join(
        work.store(block_counts.filter("n_blocks > 1")), ["component", "ring"], "left"
    )
    assigned = assigned.withColumn("block", block).drop("ring", "load", "n_blocks")

    group_members = work.store(groups.join(assigned.select("node", "block"), "node"))
    group_blocks = group_members.groupBy("root").agg(
        F.collect_set("block").alias("blocks")
    )
    blocks_to_verify = F.filter(
        "blocks",
        lambda other: ~is_guaranteed_similar(get_ring(F.col("block")), get_ring(other)),
    )
    block_targets = group_blocks.withColumn("block", F.explode("blocks")).select(
        "root", "block", blocks_to_verify.alias("others")
    )
    node_targets = group_members.join(
        work.store(block_targets), ["root", "block"]
    ).select("node", F.explode("others").alias("other"))
    return work.store(
        assigned.join(
            node_targets.groupBy("node").agg(F.collect_set("other").alias("others")),
            "node",
        )
    )


def _partition_by_tile(
    block_assignments: DataFrame, work: Workspace, *payload_cols: str
) -> DataFrame:
    """Colocate the members of each tile. A tile is a pair of blocks, so two sets are compared in at most one tile."""
    block_pair = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    exploded = block_assignments.withColumn("other", F.explode("others"))
    tiles = exploded.select(
        F.struct("component", *block_pair).alias("tile"),
        "block",
        "node",
        "copies",
        *payload_cols,
    )
    return work.coalesced(colocate_groups(tiles, "tile", "block"))


def _summarise(tiles: DataFrame, read: _TileReader, threshold: float) -> DataFrame:
    """Return each linked ``node`` per tile, with its tile-local neighbor count (``partners``) and component ``root``."""

    def summarize_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left, right, _ in _iter_links(read(batches), threshold):
            nodes = batch["node"].to_numpy()
            duplicate_counts = batch["copies"].to_numpy()
            neighbor_counts = np.zeros(len(batch), np.int64)
            np.add.at(
                neighbor_counts,
                np.append(left, right),
                duplicate_counts[np.append(right, left)],
            )
            summary = {
                "node": nodes,
                "root": nodes[find_local_roots(len(batch), left, right)],
                "partners": neighbor_counts,
            }
            yield pa.record_batch(summary).filter(pa.array(neighbor_counts > 0))

    return tiles.mapInArrow(
        with_memory_release(summarize_tiles), "node long, root long, partners long"
    )


def _read_text_tiles(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[_TileBatch]:
    for tiles, bounds in rebatch_by_group(batches, "tile"):
        for start, end in iter_chunk_ranges(
            byte_view(tiles["text"])[1][bounds], 1 << 19
        ):
            batch = tiles[bounds[start] : bounds[end]]
            tokens, offsets = build_shingle_sets(batch["text"], n_words)
            sizes = np.diff(offsets)
            yield _TileBatch(
                batch,
                bounds[start : end + 1] - bounds[start],
                tokens,
                offsets,
                sizes,
                sizes,
            )


def _read_difference_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileBatch]:
    for tiles, bounds in rebatch_by_group(batches, "tile"):
        for start, end in iter_chunk_ranges(bounds, 1 << 11):
            batch = tiles[bounds[start] : bounds[end]]
            tile_bounds = bounds[start : end + 1] - bounds[start]
            tokens = batch["tokens"].flatten().to_numpy()
            token_counts = batch["tokens"].value_lengths().to_numpy()
            sizes = batch["size"].to_numpy()
            distances = batch["distance"].to_numpy()
            yield _TileBatch(
                batch,
                tile_bounds,
                tokens,
                lengths_to_offsets(token_counts),
                sizes,
                distances,
            )


def _count_overlaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between distinct sets by multiplying the incidence matrix of their shared tokens."""
    order = np.argsort(tokens, kind="stable")
    token_freqs = np.diff(run_bounds(tokens[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(token_freqs > 1, token_freqs)
    ]
    token_freqs = token_freqs[token_freqs > 1]
    columns = np.repeat(np.arange(len(token_freqs)), token_freqs)

    overlaps = np.zeros((len(sizes), len(sizes)))
    chunk_width = MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, len(token_freqs), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros(
            (len(sizes), min(chunk_width, len(token_freqs) - start)), np.float32
        )
        matrix[rows[chunk], columns[chunk] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps


def _iter_links(
    tiles: Iterator[_TileBatch], threshold: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch of tiles with the left and right row indices and exact Jaccard similarity of its links."""
    for batch, tile_bounds, tokens, offsets, all_sizes, all_distances in tiles:
        in_low_block, in_high_block = (
            batch["block"].to_numpy() == batch["tile"].field(side).to_numpy()
            for side in ("low", "high")
        )
        links = []
        for start, end in zip(tile_bounds[:-1], tile_bounds[1:], strict=True):
            sizes = all_sizes[start:end]
            distances = all_distances[start:end]
            shared_counts = _count_overlaps(
                tokens[offsets[start] : offsets[end]], np.diff(offsets[start : end + 1])
            )
            overlaps = np.triu(
                ((sizes - distances)[:, None] + sizes - distances) / 2 + shared_counts,
                1,
            )
            similarity = overlaps / (sizes[:, None] + sizes - overlaps)
            left, right = np.nonzero(
                (similarity >= threshold)
                & in_low_block[start:end, None]
                & in_high_block[start:end]
            )
            links.append((start + left, start + right, similarity[left, right]))
        yield batch, *map(np.concatenate, zip(*links, strict=True))
