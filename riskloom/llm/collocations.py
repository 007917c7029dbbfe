"""Score and rank collocations: frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import broadcast_if_small, task_count
from riskloom.llm.phrase_counts import PhraseCounts
from riskloom.session import session_setting
from riskloom.sources.scratch import materialize_to_parquet, workspace

SCORE_SCALE = 1000
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _slice_phrase(n_words: Column) -> Column:
    """Return the first ``n_words`` words of ``phrase``, counting from the end if ``n_words`` is negative."""
    return F.call_function("substring_index", "phrase", F.lit(" "), n_words.cast("int"))


def score_collocations(counts: PhraseCounts, absorbed_percent: int = 100) -> DataFrame:
    """Return ``lang, phrase, count, cut, left_count, right_count, total, score`` for frequent multi-word phrases.

    Splitting a phrase after ``cut`` words gives a left and a right part. ``score`` is the lift: the ratio of the
    observed count to the count expected if the parts were independent, in thousandths, rounded down using exact
    arithmetic. Each phrase gets the minimum score over its split points, and ties go to the earliest split.

    A phrase is excluded as a fragment if it is contained in a longer frequent phrase with at least
    ``absorbed_percent`` percent of its count. Returns no rows if there are no frequent multi-word phrases.
    """
    n_words = F.col("n_words")
    cut = F.col("cut")
    key_cols = ["lang", "phrase"]
    with workspace(counts.phrases.sparkSession) as scratch:
        # Counts never increase as a phrase grows, so it is enough to check phrases that are one word longer.
        subphrases = F.explode(
            F.array(_slice_phrase(n_words - 1), _slice_phrase(1 - n_words))
        ).alias("phrase")
        longer_counts = counts.phrases.filter(n_words > 2).select(
            "lang", subphrases, "count"
        )
        longer_counts = scratch.store(
            longer_counts.groupBy(key_cols).agg(F.max("count").alias("longer_count"))
        )
        is_standalone = F.col("longer_count").isNull() | (
            100 * F.col("longer_count") < absorbed_percent * F.col("count")
        )
        splits_df = (
            counts.phrases.filter(n_words > 1)
            .join(longer_counts, key_cols, "left")
            .filter(is_standalone)
        )
        splits_df = splits_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), n_words - 1))
        )

        for side, part in ("left", _slice_phrase(cut)), (
            "right",
            _slice_phrase(cut - n_words),
        ):
            part_counts = counts.phrases.select(
                "lang",
                F.col("phrase").alias("part"),
                F.col("count").alias(f"{side}_count"),
            )
            splits_df = scratch.store(splits_df.withColumn("part", part)).join(
                part_counts, ["lang", "part"]
            )

        score = F.expr(
            f"({SCORE_SCALE} * cast(count as decimal(17)) * cast(total as decimal(17))) "
            "div (cast(left_count as decimal(17)) * cast(right_count as decimal(17)))"
        )
        min_score_split = F.min(
            F.struct(score.alias("score"), "cut", "left_count", "right_count")
        ).alias("weakest")
        scored_df = (
            splits_df.join(broadcast_if_small(counts.totals), "lang")
            .groupBy(*key_cols, "count", "total")
            .agg(min_score_split)
        )
        output_cols = [
            "count",
            "weakest.cut",
            "weakest.left_count",
            "weakest.right_count",
            "total",
            "weakest.score",
        ]
        return materialize_to_parquet(scored_df.select(*key_cols, *output_cols))


def top_collocations(scored_df: DataFrame, per_language: int) -> DataFrame:
    """Return the top ``per_language`` rows of ``score_collocations`` for each language, with a 1-based ``rank``.

    Ties are broken by descending count and then by phrase in UTF-8 byte order. Each language is first ranked within
    hash buckets, so only the top rows of each bucket are shuffled to a single task.
    """
    spark = scored_df.sparkSession
    sort_order = [F.desc("score"), F.desc("count"), "phrase"]
    ranked_df = scored_df.withColumn(
        "share", F.pmod(F.xxhash64("phrase"), task_count(scored_df))
    )
    for partition_cols in ["lang", "share"], ["lang"]:
        rank = F.row_number().over(
            Window.partitionBy(partition_cols).orderBy(*sort_order)
        )
        ranked_df = ranked_df.withColumn("rank", rank).filter(
            F.col("rank") <= per_language
        )
    with session_setting(spark, WINDOW_GROUP_LIMIT_SETTING, str(per_language)):
        return materialize_to_parquet(
            ranked_df.select(
                "lang", F.col("rank").cast("long"), *scored_df.drop("lang").columns
            )
        )
