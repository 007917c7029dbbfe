"""Predefined corpus queries. Each takes a SparkSession and the table directory, and processes every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.collocations import score_collocations, top_collocations
from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.frames import clean_text_column, split_words
from riskloom.llm.html_text import extract_main_text
from riskloom.llm.jaccard_join import assign_similarity_classes
from riskloom.llm.mixing import plan_mix
from riskloom.llm.phrase_counts import count_phrases
from riskloom.llm.quality import evaluate_quality
from riskloom.llm.repeats import find_repeated_spans
from riskloom.llm.substrings import dedup_substrings
from riskloom.llm.token_counts import count_tokens, tokenizer_path
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from riskloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    site_rule,
    suspect_host_rules,
)
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.small_tables import materialize_lookup_table
from riskloom.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
PHRASES_PER_LANGUAGE = 2_000
SITE_RULES = (
    site_rule(ALLOW, "com", "/"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return assign_similarity_classes(read_table(spark, sf_dir, "documents"))


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources of ``docs`` in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"mix": F.lit(0), "sources": F.lit(1)})
    )
    ranked = with_running_totals(
        sources, ["mix"], [F.asc_nulls_last("source")], ["sources"]
    )
    return ranked.select(
        "source", ((F.col("sources_so_far") - 1) % 3 + 1).alias("weight")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix weighted by ``assign_cyclic_weights``."""
    docs = read_table(spark, sf_dir, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from its language reference, and ``kept`` flag."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def held_out() -> Column:
    """Return a predicate for the third of the documents that are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on the labels that are not held out. A document is toxic if any of its labels is toxic."""
    train_labels = (
        labels.filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return fit_toxicity(
        docs.select("doc_id", "text").join(
            materialize_lookup_table(train_labels), "doc_id"
        )
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at ``TOXICITY_THRESHOLD``."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``CONTEXT_TOKENS``."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte count in repeats of at least 200 bytes, and a hash of the remaining bytes."""
    return find_repeated_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing at most one edit per ten characters."""
    return flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by its longest matching site ``rule``; otherwise block on a ``host_pattern`` match, or allow."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"),
        [*SITE_RULES, *suspect_host_rules()],
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return classified.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("host_pattern"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's extracted article text and its length."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in 50+ word repeats of an earlier document, and a hash of the remaining words."""
    kept_hash = F.sha2(F.array_join(split_words(clean_text_column("text")), " "), 256)
    deduped = dedup_substrings(read_table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", kept_hash.alias("kept_sha256")
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top collocations per language, with phrase (``a``), left (``l``), right (``r``) and word (``n``) counts."""
    scored = score_collocations(count_phrases(read_table(spark, sf_dir, "documents")))
    count_exprs = ["count as a", "left_count as l", "right_count as r", "total as n"]
    return top_collocations(scored, PHRASES_PER_LANGUAGE).selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score"
    )
