"""Extract the main text of web pages using wrappers (page templates) inferred per host.

Pages that differ only in the length of their lists have the same shape, and a site has few distinct shapes. Pages are
therefore aggregated by shape on the map side, and only the shapes are aligned. Every page contributes to its host's
wrapper, but inference never shuffles the pages themselves, however large the host is.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.article_slots import SlotFacts, select_article_slots
from riskloom.llm.batches import split_batches_by_bytes, rebatch_by_group
from riskloom.llm.frames import (
    prepare_for_python_tasks,
    colocate_groups,
    clean_text_column,
    column_type_ddl,
)
from riskloom.llm.html_tokens import TEXT, Block, tokenize
from riskloom.llm.url_filter import url_host
from riskloom.llm.wrappers import collapse_repeated_groups, generalise, parse
from riskloom.sources.scratch import Workspace, materialize_to_parquet, workspace
from riskloom.sources.small_tables import materialize_lookup_table

BATCH_BYTES = 1 << 23

_SLOTS_SCHEMA = (
    "slots array<struct<blocks: long, chars: long, link_chars: long, digest: long>>"
)
_BLOCKS_SCHEMA = "blocks array<struct<slot: int, text: string>>"
_FACTS_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in SlotFacts._fields)}>"
_ALIGNED_SCHEMA = (
    "site struct<host: string, part: long>, n_parts long, shape_id long, shape string, places array<int>, "
    f"known array<struct<repeated: boolean, facts: {_FACTS_SCHEMA}>>, wrapper string, totals array<{_FACTS_SCHEMA}>"
)


def _parse_pages(pages: pa.Array) -> Iterator[tuple[str, list[list[int]], list[Block]]]:
    """Yield each page's shape (one token per line), the block indices in each slot, and its text blocks."""
    shape_cache = {}
    for html in pages.to_pylist():
        tokens, blocks = tokenize(html)
        if tokens not in shape_cache:
            shape = collapse_repeated_groups(parse(tokens))
            shape_cache[tokens] = "\n".join(shape.tokens()), [
                slot.members for slot in shape.slots()
            ]
        yield *shape_cache[tokens], blocks


def _describe_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_slot_stats(blocks: list[Block]) -> tuple[int, int, int, int]:
        texts, link_chars = zip(*blocks, strict=True)
        digest = xxhash.xxh3_64_intdigest("\n".join(texts).encode()) >> 1
        return len(blocks), sum(map(len, texts)), sum(link_chars), digest

    slots_type = pa.list_(
        pa.struct(
            dict.fromkeys(["blocks", "chars", "link_chars", "digest"], pa.int64())
        )
    )
    for batch in split_batches_by_bytes(batches, "html", BATCH_BYTES):
        pages = [
            (
                shape,
                [
                    compute_slot_stats([blocks[block_idx] for block_idx in slot])
                    for slot in slots
                ],
            )
            for shape, slots, blocks in _parse_pages(batch["html"])
        ]
        shapes, slots = zip(*pages, strict=True)
        yield pa.record_batch(
            {
                "host": batch["host"],
                "shape": shapes,
                "slots": pa.array(slots, slots_type),
            }
        )


def _align_shapes(shapes: list[dict]) -> Iterator[dict]:
    """Merge shapes in order into one wrapper, and yield each shape with its per-term statistics in ``known``.

    ``places`` maps each term of a shape to its index in the wrapper. The first row also carries the wrapper and its
    slot totals.
    """
    wrapper, index_maps, slot_stats = None, [], {}
    for shape_idx, shape in enumerate(shapes):
        tree = parse(shape["shape"].split("\n"))
        index_maps.append([])
        for term_idx, term in enumerate(tree.walk()):
            term.members = [(shape_idx, term_idx)]
            index_maps[shape_idx].append(None)
        for slot, totals in zip(tree.slots(), shape["slots"], strict=True):
            slot_stats[slot.members[0]] = SlotFacts(
                *(totals[name] for name in SlotFacts._fields)
            )
        wrapper = generalise(wrapper, tree) if wrapper else tree

    term_stats = []
    for wrapper_idx, term in enumerate(wrapper.walk()):
        term_stats.append(
            (
                term.repeated,
                (
                    SlotFacts.pooled(map(slot_stats.get, term.members))
                    if term.label == TEXT
                    else None
                ),
            )
        )
        for shape_idx, term_idx in term.members:
            index_maps[shape_idx][term_idx] = wrapper_idx
    summary = {
        "wrapper": "\n".join(wrapper.tokens()),
        "totals": [pooled for _, pooled in term_stats if pooled],
    }
    for shape_idx, (shape, index_map) in enumerate(
        zip(shapes, index_maps, strict=True)
    ):
        yield shape | {
            "places": index_map,
            "known": [term_stats[i] for i in index_map],
        } | ({} if shape_idx else summary)


def _align_shapes_by_host(
    shapes: DataFrame, shapes_per_task: int, work: Workspace
) -> DataFrame:
    """Return ``host, shape_id, shape``, host-wide term statistics (``known``), and ``wrapper`` on one row per host.

    Each task aligns about ``shapes_per_task`` shapes. Larger hosts are partitioned, their partial wrappers are aligned
    recursively, and the final wrapper's statistics are propagated back to the original shapes.
    """
    part_counts = shapes.groupBy("host").agg(
        F.ceil(F.count("*") / shapes_per_task).alias("n_parts")
    )
    site_key = F.struct("host", F.pmod("shape_id", "n_parts").alias("part"))
    keyed_shapes = shapes.join(work.store(part_counts), "host").withColumns(
        {"site": site_key, "rarity": -F.col("slots")[0]["pages"]}
    )
    schema = StructType.fromDDL(_ALIGNED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def align_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, "site"):
            rows = [
                row
                for start, end in pairwise(bounds)
                for row in _align_shapes(batch[start:end].to_pylist())
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    aligned = work.store(
        colocate_groups(keyed_shapes, "site", "rarity", "shape_id").mapInArrow(
            align_sites, schema
        )
    )
    output_cols = ["site.host", "shape_id", "shape"]
    single_part = aligned.where("n_parts = 1").select(*output_cols, "known", "wrapper")
    multi_part = aligned.where("n_parts > 1")
    if multi_part.isEmpty():
        return single_part
    partial_wrappers = multi_part.dropna(subset="wrapper").select(
        "site.*", "wrapper", "totals"
    )
    merged = _align_shapes_by_host(
        partial_wrappers.toDF("host", "shape_id", "shape", "slots"),
        shapes_per_task,
        work,
    )
    merged = merged.selectExpr(
        "struct(host, shape_id as part) as site", "known as pooled", "wrapper as final"
    )
    term_stats = F.transform("places", lambda wrapper_idx: F.get("pooled", wrapper_idx))
    final_wrapper = F.when(F.col("wrapper").isNotNull(), F.col("final"))
    return single_part.union(
        multi_part.join(merged, "site").select(*output_cols, term_stats, final_wrapper)
    )


def _choose_slots(shapes: pa.Array, knowledge: pa.Array) -> pa.Array:
    def select_slots(shape: str, term_stats: list[dict]) -> list[int]:
        tree = parse(shape.split("\n"))
        for term, stats in zip(tree.walk(), term_stats, strict=True):
            term.repeated = stats["repeated"]
        return select_article_slots(
            tree,
            [SlotFacts(**stats["facts"]) for stats in term_stats if stats["facts"]],
        )

    selected = [
        select_slots(shape.as_py(), term_stats.as_py())
        for shape, term_stats in zip(shapes, knowledge, strict=True)
    ]
    return pa.array(selected, pa.list_(pa.int32()))


def _with_host(pages: DataFrame, url_col: str, html_col: str, *extra_cols) -> DataFrame:
    return prepare_for_python_tasks(
        pages.select(
            *extra_cols,
            url_host(clean_text_column(url_col)).alias("host"),
            clean_text_column(html_col).alias("html"),
        )
    )


def infer_wrappers(
    pages: DataFrame,
    *,
    url_col: str = "url",
    html_col: str = "html",
    shapes_at_once: int = 256,
) -> DataFrame:
    """Return one row per ``host`` and ``shape_id``, with the indices of the main-text slots in ``article``.

    One row per host also carries the host's ``wrapper``, one token per line. ``shapes_at_once`` only limits the work
    per task: each host still gets a single wrapper, inferred from all of its pages.
    """
    if shapes_at_once < 2:
        raise ValueError("It takes at least two shapes to align any.")
    page_stats = _with_host(pages, url_col, html_col).mapInArrow(
        _describe_slots, f"host string, shape string, {_SLOTS_SCHEMA}"
    )
    slots = page_stats.select(
        "host",
        "shape",
        F.xxhash64("shape").alias("shape_id"),
        F.posexplode("slots").alias("slot", "held"),
    )
    slots = slots.withColumn("shape", F.when(F.col("slot") == 0, F.col("shape")))
    totals = slots.groupBy("host", "shape_id", "slot", "shape").agg(
        F.count("*").alias("pages"),
        *[
            F.sum(f"held.{name}").alias(name)
            for name in ("blocks", "chars", "link_chars")
        ],
        F.min("held.digest").alias("low_digest"),
        F.max("held.digest").alias("high_digest"),
    )
    sorted_slots = F.array_sort(
        F.collect_list(F.struct("slot", *SlotFacts._fields))
    ).alias("slots")
    with workspace(pages.sparkSession) as work:
        shapes = work.store(
            totals.groupBy("host", "shape_id").agg(
                F.max("shape").alias("shape"), sorted_slots
            )
        )
        article_slots = F.arrow_udf(_choose_slots, "array<int>")(
            "shape", "known"
        ).alias("article")
        aligned = _align_shapes_by_host(shapes, shapes_at_once, work)
        return materialize_to_parquet(
            aligned.select("host", "shape_id", article_slots, "wrapper")
        )


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks_type = pa.list_(pa.struct({"slot": pa.int32(), "text": pa.string()}))
    for batch in split_batches_by_bytes(batches, "html", BATCH_BYTES):
        shapes, page_blocks = [], []
        for shape, slots, blocks in _parse_pages(batch["html"]):
            slot_by_block = {
                block_idx: slot
                for slot, block_indices in enumerate(slots)
                for block_idx in block_indices
            }
            shapes.append(shape)
            page_blocks.append(
                [
                    (slot_by_block[block_idx], block.text)
                    for block_idx, block in enumerate(blocks)
                ]
            )
        yield batch.drop_columns("html").append_column(
            "shape", pa.array(shapes)
        ).append_column("blocks", pa.array(page_blocks, blocks_type))


def extract_main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    shapes_at_once: int = 256,
) -> DataFrame:
    """Return the id, URL and article ``text`` (one block per line) for each row of ``pages``.

    Character references are decoded and whitespace is collapsed to single spaces; the text is never truncated. Null
    HTML or a page without an article yields an empty string. Pages without a host are treated as one site. A host with
    a single page uses that page as its wrapper. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input yields no rows. If two containers are equally likely to be the article, the first is selected.
    """
    wrappers = infer_wrappers(
        pages, url_col=url_col, html_col=html_col, shapes_at_once=shapes_at_once
    )
    host_pages = _with_host(
        pages, url_col, html_col, F.col(id_col).alias("id"), F.col(url_col).alias("url")
    )
    schema = f"id {column_type_ddl(host_pages, 'id')}, url string, host string, shape string, {_BLOCKS_SCHEMA}"
    parsed = (
        host_pages.mapInArrow(_list_blocks, schema)
        .withColumn("shape_id", F.xxhash64("shape"))
        .drop("shape")
    )
    joined = parsed.join(
        materialize_lookup_table(wrappers.drop("wrapper")), ["host", "shape_id"], "left"
    )
    article_blocks = F.filter(
        "blocks", lambda block: F.array_contains("article", block["slot"])
    )
    return joined.select(
        F.col("id").alias(id_col),
        F.col("url").alias(url_col),
        F.array_join(article_blocks["text"], "\n").alias("text"),
    )
