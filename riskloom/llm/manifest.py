"""Build a Merkle manifest for a dataset: a root hash that commits to every row, plus an inclusion proof per row.

Each group of rows (for example, a source) forms a tree ordered by id. The root of that tree is the group's subroot, and
the subroots form a top-level tree ordered by group. Each parent is the SHA-256 of its children's hex digests.

Trees are split into blocks of a few levels. Blocks are hashed in parallel, and their roots become the inputs to the
next level of blocks. A top-down pass then attaches a proof to each block, so tasks only hold blocks and their proofs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.frames import (
    broadcast_if_small,
    prepare_for_python_tasks,
    spread,
    column_type_ddl,
)
from riskloom.llm.midstates import Subtree
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.scratch import Workspace, materialize_to_parquet, workspace
from riskloom.sources.storage import join_path, read_json, write_json
from riskloom.sources.tables import read_table, write_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
INTACT = "intact"
ALTERED = "altered"
MISSING = "missing"
UNKNOWN = "unknown"
PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"
ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree configuration: the ``fields`` hashed into each leaf, the id and group columns, and the arity.

    ``block_levels`` only controls how much of a tree a task holds at a time. It does not affect any digest.
    """

    fields: Sequence[str] = DOCUMENT_FIELDS
    id_col: str = "doc_id"
    group_col: str = "source"
    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if not self.fields or self.arity < 2 or self.block_levels < 1:
            raise ValueError(f"Impossible layout: {self}")

    @property
    def block_size(self) -> int:
        """The number of bottom-level nodes in a full block."""
        return self.arity**self.block_levels

    def leaf(self) -> Column:
        """Return the row digest. Null fields are encoded as ``-`` and others as ``<UTF-8 byte length>:<value>``."""
        values = [F.col(name).cast("string") for name in self.fields]
        length_prefixed = [
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        ]
        return F.sha2(
            F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
        )

    def subtree(self, block: dict) -> Subtree:
        """Build the subtree for a block. All blocks at a level have the same height, even if the last is partial."""
        height = next(
            (h for h in range(self.block_levels) if self.arity**h >= block["n_nodes"]),
            self.block_levels,
        )
        proof = [(step["slot"], step["siblings"]) for step in block.get("proof", ())]
        return Subtree(
            [node["digest"] for node in block["nodes"]], self.arity, height, proof
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None if it is empty) and two materialized tables for deriving any row's proof.

    ``leaves`` holds each row's ``digest``, ``tree`` and ``position``; ``blocks`` holds each block's ``proof``.
    """

    layout: TreeLayout
    root: str | None
    leaves: DataFrame
    blocks: DataFrame

    def save(self, folder: str) -> None:
        """Write both tables, then write the root and layout to ``manifest.json``."""
        write_table(self.leaves, folder, "manifest_leaves")
        write_table(self.blocks, folder, "manifest_blocks")
        metadata = {"root": self.root, "layout": asdict(self.layout)}
        write_json(
            self.leaves.sparkSession, join_path(folder, "manifest.json"), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest written by ``save``."""
        metadata = read_json(spark, join_path(folder, "manifest.json"))
        layout = TreeLayout(
            **metadata["layout"] | {"fields": tuple(metadata["layout"]["fields"])}
        )
        leaves, blocks = (
            read_table(spark, folder, f"manifest_{name}")
            for name in ("leaves", "blocks")
        )
        return cls(layout, metadata["root"], leaves, blocks)

    def subroots(self) -> DataFrame:
        """Return ``n_rows`` and ``subroot`` per group. Compare two results to find which groups changed."""
        group = F.col("tree.name").alias(self.layout.group_col)
        n_rows = F.col("n_nodes").alias("n_rows")
        return self.blocks.where("block = 0").select(group, n_rows, "subroot")


def build_manifest(df: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Build the Merkle manifest for ``df``. The input is scanned once, and only row digests are shuffled.

    Each run of ``arity`` consecutive nodes, including a shorter final run, is hashed into a parent until one node
    remains. A single-row group uses its leaf as the subroot. Null groups and ids sort first, and string groups sort in
    UTF-8 byte order. Rows with the same id are ordered by digest, and duplicate rows each get their own leaf. Null and
    empty fields hash differently, and fields are never truncated. Other columns are ignored. Empty input has no root.
    """
    with workspace(df.sparkSession) as work:
        leaves = _with_row_number(
            _build_leaves(df, layout, work),
            "tree",
            ["key", "digest", "row"],
            "position",
        )
        leaves = materialize_to_parquet(leaves.drop("row"))
        blocks = _build_block_proofs(leaves.drop("key", "copy_no"), layout, work)

        subroots = blocks.where("block = 0").selectExpr(
            "tree as group", "top as digest", "0 as tree"
        )
        subroots = work.store(_with_row_number(subroots, "tree", ["group"], "position"))
        subroot_proofs = _build_node_proofs(subroots.drop("group"), layout, work).join(
            subroots, ["tree", "position"]
        )
        subroot_proofs = work.store(
            subroot_proofs.selectExpr(
                "group as tree", "proof as upper_proof", "top as root"
            )
        )

        full_proofs = blocks.join(broadcast_if_small(subroot_proofs), "tree")
        full_proofs = full_proofs.selectExpr(
            "tree",
            "block",
            "n_nodes",
            "concat(proof, upper_proof) as proof",
            "top as subroot",
        )
        return Manifest(
            layout,
            subroot_proofs.agg(F.max("root")).first()[0],
            leaves,
            materialize_to_parquet(full_proofs),
        )


def verify_rows(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Verify ``df`` against the manifest by recomputing the root from each row at the position recorded for its id.

    Returns one row per manifest leaf with its id, ``leaf``, ``subroot``, ``root`` and ``proof``; ``folded_root``, the
    root recomputed from the input row; ``verified``, whether the two roots match; and a ``status`` of ``intact``,
    ``altered`` or ``missing``. Input rows with no matching leaf are returned as ``unknown``, with all digests null
    except the root. Rows with duplicate or null ids are matched in digest order. Either side may be empty, and other
    columns are ignored.
    """
    layout = manifest.layout
    root = F.lit(manifest.root).cast("string")

    def recompute_roots(block: dict) -> Iterator[tuple]:
        subtree = layout.subtree(block)
        for index, node in enumerate(block["nodes"]):
            recomputed_root = node["presented"] and subtree.fold(
                index, node["presented"]
            )
            yield node["key"], node["digest"], block["subroot"], subtree.proof(
                index
            ), recomputed_root

    with workspace(df.sparkSession) as work:
        input_leaves = work.store(
            _build_leaves(df, layout, work).selectExpr(
                "key", "copy_no", "digest as presented"
            )
        )
        joined = materialize_to_parquet(
            manifest.leaves.join(input_leaves, ["key", "copy_no"], "full")
        )
    blocks = _group_into_blocks(
        joined.where("digest is not null"), layout, "key", "presented"
    )
    schema = f"key {column_type_ddl(joined, 'key')}, leaf string, subroot string, proof {PROOF_SCHEMA}, folded_root string"
    recomputed = _flat_map_blocks(
        blocks.join(manifest.blocks, ["tree", "n_nodes", "block"]),
        recompute_roots,
        schema,
    )

    verified = F.coalesce(F.col("folded_root") == root, F.lit(False))
    status = F.when(F.col("leaf").isNull(), UNKNOWN).when(
        F.col("folded_root").isNull(), MISSING
    )
    return recomputed.unionByName(
        joined.where("digest is null").select("key"), allowMissingColumns=True
    ).select(
        F.col("key.id").alias(layout.id_col),
        "leaf",
        "subroot",
        root.alias("root"),
        "proof",
        "folded_root",
        verified.alias("verified"),
        status.when(verified, INTACT).otherwise(ALTERED).alias("status"),
    )


def _build_leaves(df: DataFrame, layout: TreeLayout, work: Workspace) -> DataFrame:
    """Return ``tree, key, digest, row`` per row, with ``copy_no`` numbering duplicate ids. Join keys are never null."""
    hashed = spread(df).select(
        F.struct(F.col(layout.group_col).alias("name")).alias("tree"),
        F.struct(F.col(layout.id_col).alias("id")).alias("key"),
        layout.leaf().alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    return work.store(
        _with_row_number(work.store(hashed), "key", ["digest", "row"], "copy_no").drop(
            "n_nodes"
        )
    )


def _with_row_number(
    nodes: DataFrame, partition_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each ``partition_col`` group, and the group size as ``n_nodes``."""
    with_totals = with_running_totals(
        nodes.withColumn("one", F.lit(1)),
        [partition_col],
        [F.col(column) for column in order_cols],
        ["one"],
    )
    return with_totals.selectExpr(
        *nodes.columns, f"one_so_far - 1 as {output_col}", "one_total as n_nodes"
    )


def _group_into_blocks(
    nodes: DataFrame, layout: TreeLayout, *extra_cols: str
) -> DataFrame:
    """Return one row per ``tree`` and ``block``, with its ``nodes`` sorted by position."""
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("position", "digest", *extra_cols))
    ).alias("nodes")
    return nodes.groupBy(
        "tree", "n_nodes", F.expr(f"position div {layout.block_size}").alias("block")
    ).agg(sorted_nodes)


def _flat_map_blocks(
    blocks: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and flatten the results into a DataFrame with the given schema."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in batch.to_struct_array()
            for row in func(block.as_py())
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return prepare_for_python_tasks(blocks).mapInArrow(map_batches, schema)


def _build_block_proofs(
    nodes: DataFrame, layout: TreeLayout, work: Workspace
) -> DataFrame:
    """Hash ``tree, position, n_nodes, digest`` rows into blocks, each with its tree's root (``top``) and ``proof``."""

    def hash_block(block: dict) -> list[tuple]:
        return [
            (
                block["tree"],
                block["block"],
                block["n_nodes"],
                layout.subtree(block).digest,
            )
        ]

    schema = f"tree {column_type_ddl(nodes, 'tree')}, block long, n_nodes long, digest string"
    block_roots = work.store(
        _flat_map_blocks(_group_into_blocks(nodes, layout), hash_block, schema)
    )
    block_size = layout.block_size
    single_block = block_roots.where(f"n_nodes <= {block_size}").selectExpr(
        "*", f"cast(array() as {PROOF_SCHEMA}) as proof", "digest as top"
    )
    multi_block = block_roots.where(f"n_nodes > {block_size}")
    if multi_block.isEmpty():
        return single_block
    next_level = multi_block.selectExpr(
        "tree",
        "block as position",
        f"(n_nodes - 1) div {block_size} + 1 as n_nodes",
        "digest",
    )
    proofs = _build_node_proofs(next_level, layout, work).withColumnRenamed(
        "position", "block"
    )
    return work.store(
        single_block.unionByName(multi_block.join(proofs, ["tree", "block"]))
    )


def _build_node_proofs(
    nodes: DataFrame, layout: TreeLayout, work: Workspace
) -> DataFrame:
    """Return ``tree, position, proof, top`` for each node."""

    def generate_proofs(block: dict) -> Iterator[tuple]:
        subtree = layout.subtree(block)
        for index, node in enumerate(block["nodes"]):
            yield block["tree"], node["position"], subtree.proof(index), subtree.root

    blocks = _group_into_blocks(nodes, layout).join(
        _build_block_proofs(nodes, layout, work), ["tree", "n_nodes", "block"]
    )
    return _flat_map_blocks(
        blocks,
        generate_proofs,
        f"tree {column_type_ddl(nodes, 'tree')}, position long, proof {PROOF_SCHEMA}, top string",
    )
