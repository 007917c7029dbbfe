"""Build a training mix from raw documents: filter toxic text, deduplicate, decontaminate, then balance by source.

Run it with ``spark-submit corpus_pipeline.py TABLES OUT``. ``TABLES`` contains ``documents``, ``labels`` and
``benchmark``. Each stage writes its output to ``OUT`` under the stage name, and the next stage reads that table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.frames import WORD_PATTERN
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.mixing import mix_documents
from riskloom.llm.queries import (
    TOXICITY_THRESHOLD,
    assign_cyclic_weights,
    train_toxicity_model,
)
from riskloom.llm.remnants import drop_residual_contamination
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.toxicity import drop_toxic
from riskloom.session import build_session
from riskloom.sources.scratch import resolve_output_folder
from riskloom.sources.tables import read_table, write_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled ``docs`` and drop documents that score at or above the threshold.

    Texts are scored without truncation; null and empty texts count as non-toxic. Duplicate rows are kept or dropped
    together, extra columns pass through, and empty input returns empty output.
    """
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on the full text, keeping the lowest id in each cluster of exact and near duplicates.

    Ties on id are broken by text hash. Identical rows count as duplicates, as do all null and blank texts. Extra
    columns pass through, and empty input returns empty output.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of repeated substrings of 200 bytes or more, and recompute ``n_chars``.

    Texts may be of any length. Documents with no words left are dropped, as are null and empty ones. Duplicate rows
    count as repeats of each other. Extra columns pass through, and empty input returns empty output.
    """
    return (
        remove_repeats(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
        .filter(F.col("text").rlike(WORD_PATTERN))
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or lightly edited benchmark item, or a fragment left by passage removal.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, extra columns pass through, and empty
    input returns empty output.
    """
    original_docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return drop_residual_contamination(
        drop_contaminated(docs, benchmark), original_docs, benchmark
    )


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source, returning one row per full copy, numbered in ``copy_no``.

    A null source is its own group, and null and empty texts are excluded. Duplicate rows count separately, and the
    result is deterministic. An existing ``copy_no`` is overwritten, other extra columns pass through, and empty input
    returns empty output.
    """
    return mix_documents(docs, assign_cyclic_weights(docs))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("source_mix", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the training mix.

    Extra columns pass through, and empty input returns empty output. Without ``out_dir``, stage outputs are written
    to a new directory under the session's shared folder.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("out")
    arguments = parser.parse_args()
    print(
        f"{run(build_session('corpus-pipeline'), arguments.tables, arguments.out).count():,} documents in the mix"
    )
