"""Resample sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark expressions.

Each document gets a sampling rate, its expected number of copies. The rates minimize relative entropy to sampling every
document once, subject to each source's token target and the repeat limit. The solution has the form
``min(limit, exp(multiplier * size))``, with one Lagrange multiplier per source. The multipliers are found by Newton's
method on the convex dual, whose gradient and diagonal Hessian are sums over the documents.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    spread,
    clean_text_column,
    unique_column_name,
    with_column_no_inline,
)
from riskloom.sources.scratch import Workspace, materialize_to_parquet, workspace

MAX_NEWTON_STEPS = 100
# Documents are ranked for an extra copy by a 60-bit priority (``ticket``). Its high bits are its bucket (``section``).
TICKET_BITS, SECTION_BITS = 60, 12


@dataclass(frozen=True)
class MixParams:
    """Mixing parameters. ``budget`` is the output size relative to the corpus; ``max_copies`` caps copies per document.

    With ``length_tilt=1``, documents are weighted equally in the entropy, so long documents are upsampled or
    downsampled the most. With ``length_tilt=0``, tokens are weighted equally, and all documents in a source get the
    same rate. ``tolerance`` is the solver's convergence threshold, as a relative error in expected tokens.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_tilt: float = 1.0
    tolerance: float = 1e-4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or self.max_copies < 1
            or not 0 <= self.length_tilt <= 1
            or self.tolerance <= 0
        ):
            raise ValueError(f"Impossible parameters: {self}")


def word_count(text_col: str = "text") -> Column:
    """Count the words in ``text_col``, returning 0 for null. This is the default document size."""
    return F.regexp_count(clean_text_column(text_col), F.lit(WORD_PATTERN))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    params: MixParams = MixParams(),
    *,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return a sampling plan: id, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` per row.

    ``weights`` has ``source`` and ``weight`` columns. ``size`` is an expression for a document's token count and
    defaults to ``word_count()``. The budget is allocated to sources by weight. Each target is capped at ``max_copies``
    times the source size, and any excess is redistributed to the other sources. ``copies`` is ``rate`` rounded up or
    down so that each source is within half a document of its target. The result depends only on the rows and the seed.

    Null is treated as a regular source. Sources without a positive weight and documents without a positive size get
    no copies. Rows with the same id, source and size are rounded the same way. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as work:
        doc_sizes = work.store(
            spread(docs)
            .select(_build_doc_struct(size, id_col, source_col).alias("doc"))
            .select("doc.*")
        )
        plan = _with_copies(
            doc_sizes, _solve_sampling_params(doc_sizes, weights, params, work), params
        )
        output_cols = [
            "group.source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        ]
        return materialize_to_parquet(
            plan.select(F.col("id").alias(id_col), *output_cols)
        )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    params: MixParams = MixParams(),
    *,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    copy_col: str = "copy_no",
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, numbering the copies from 1 in ``copy_col``.

    An existing column with that name is overwritten.
    """
    doc_col = unique_column_name(docs, "doc")
    plan_col = unique_column_name(docs, "plan")
    annotated_docs = with_column_no_inline(
        spread(docs), doc_col, _build_doc_struct(size, id_col, source_col)
    )
    with workspace(docs.sparkSession) as work:
        sources = materialize_to_parquet(
            _solve_sampling_params(
                work.store(annotated_docs.select(f"{doc_col}.*")), weights, params, work
            )
        )
    source_plans = broadcast_if_small(sources.select(F.struct("*").alias(plan_col)))
    joined = annotated_docs.join(
        source_plans, F.col(doc_col)["group"] == F.col(plan_col)["group"]
    )
    copies = _copy_count(F.col(doc_col), F.col(plan_col), params)
    return joined.withColumn(
        copy_col, F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    ).drop(doc_col, plan_col)


def _build_doc_struct(size: Column | None, id_col: str, source_col: str) -> Column:
    """Build a struct of a document's id, source and size. The source is wrapped in a struct for null-safe joins."""
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    return F.struct(
        F.col(id_col).alias("id"),
        F.struct(F.col(source_col).alias("source")).alias("group"),
        size.alias("size"),
    )


def _solve_sampling_params(
    doc_sizes: DataFrame, weights: DataFrame, params: MixParams, work: Workspace
) -> DataFrame:
    """Return ``source_size``, ``target``, ``multiplier`` and the round-up cutoff ``last_ticket`` for each source."""
    # Documents with the same source and size have the same rate, so the solver only needs their counts.
    size_counts = work.store(doc_sizes.groupBy("group", "size").count())
    sources = _solve_multipliers(
        size_counts, _compute_targets(size_counts, weights, params, work), params, work
    )
    return work.store(
        sources.join(
            _compute_priority_cutoffs(doc_sizes, sources, params), "group", "left"
        )
    )


def _compute_targets(
    size_counts: DataFrame, weights: DataFrame, params: MixParams, work: Workspace
) -> DataFrame:
    """Compute each source's token ``target`` and its minimum, token-weighted mean and maximum ``tilt``."""
    tokens = F.col("count") * F.col("size")
    tilt = F.when(F.col("size") > 0, F.pow("size", params.length_tilt))
    source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = size_counts.groupBy("group").agg(
        F.sum(tokens).alias("source_size"),
        F.min(tilt).alias("least_tilt"),
        F.try_divide(F.sum(tokens * tilt), F.sum(tokens)).alias("mean_tilt"),
        F.max(tilt).alias("greatest_tilt"),
    )
    sources = work.store(
        sources.join(source_weights, "group", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )

    # Water-filling: raise the level (tokens per unit of weight) until no additional source reaches its limit.
    weight = F.col("weight")
    limit = (params.max_copies * F.col("source_size")).cast("double")
    level, next_level = -1.0, 0.0
    while next_level is not None and next_level > level * (1 + 1e-12):
        level = next_level
        is_capped = next_level * weight >= limit
        remaining_budget = params.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
    return sources.withColumn("target", F.least(level * weight, limit))


def _sampling_rate(size: Column, source: Column, params: MixParams) -> Column:
    tilted_rate = F.least(
        F.exp(source["multiplier"] * F.pow(size, params.length_tilt)),
        F.lit(float(params.max_copies)),
    )
    is_capped = source["target"] >= params.max_copies * source["source_size"]
    return (
        F.when((size == 0) | (source["target"] == 0), 0.0)
        .when(is_capped, float(params.max_copies))
        .otherwise(tilted_rate)
    )


def _solve_multipliers(
    size_counts: DataFrame, targets: DataFrame, params: MixParams, work: Workspace
) -> DataFrame:
    """Run Newton's method for all sources at once, falling back to bisection when a step would leave the bracket."""
    log_ratio = F.zeroifnull(F.log(F.try_divide("target", "source_size")))
    initial_guesses = [
        F.zeroifnull(log_ratio / F.col(f"{stat}_tilt"))
        for stat in ("mean", "least", "greatest")
    ]
    fixed_cols = ["group", "source_size", "target"]
    state = targets.select(
        *fixed_cols,
        initial_guesses[0].alias("multiplier"),
        F.least(*initial_guesses).alias("low"),
        F.greatest(*initial_guesses).alias("high"),
    )

    size = F.col("size")
    multiplier = F.col("multiplier")
    gradient = F.col("gradient")
    rate = _sampling_rate(size, F.struct("multiplier", "target", "source_size"), params)
    expected_tokens = F.col("count") * size * rate
    curvature = F.when(
        rate < params.max_copies, expected_tokens * F.pow(size, params.length_tilt)
    )
    converged = F.abs(gradient) <= params.tolerance * F.greatest("target", F.lit(1.0))
    low = F.when(gradient < 0, multiplier).otherwise(F.col("low"))
    high = F.when(gradient > 0, multiplier).otherwise(F.col("high"))
    newton_estimate = multiplier - F.try_divide(gradient, "hessian")
    next_multiplier = (
        F.when(converged, multiplier)
        .when((newton_estimate > low) & (newton_estimate < high), newton_estimate)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        derivatives = size_counts.join(state, "group").groupBy(*state.columns)
        derivatives = work.store(
            derivatives.agg(
                (_fixed_point_sum(expected_tokens) - F.col("target")).alias("gradient"),
                _fixed_point_sum(curvature).alias("hessian"),
            )
        )
        if derivatives.filter(~converged).isEmpty():
            return derivatives.select(*fixed_cols, "multiplier")
        state = derivatives.select(
            *fixed_cols,
            next_multiplier.alias("multiplier"),
            low.alias("low"),
            high.alias("high"),
        )
    raise RuntimeError(
        f"The mix did not reach a tolerance of {params.tolerance} in {MAX_NEWTON_STEPS} steps."
    )


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed-point arithmetic so the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _sampling_priority(doc: Column, rate: Column, params: MixParams) -> Column:
    """Compute a document's priority for rounding up, using Pareto order sampling (Rosén, 1997).

    Lower values are rounded up first, and a larger fractional rate tends to give a lower value. Null for integer rates.
    """
    fraction = rate - F.floor(rate)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(params.seed), doc["id"], doc["size"]), 12)
        + 0.5
    ) / (1 << 52)
    numerator = uniform * (1 - fraction)
    return F.when(
        fraction > 0,
        F.floor(
            numerator
            / (numerator + fraction * (1 - uniform))
            * math.ldexp(1, TICKET_BITS)
        ),
    )


def _compute_priority_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, params: MixParams
) -> DataFrame:
    """Find each source's ``last_ticket``: the last priority whose extra copy moves the token count toward the target.

    Per-bucket totals identify the bucket in which the target is reached, so only that bucket needs to be sorted.
    """
    rate = _sampling_rate(
        F.col("size"), F.struct("multiplier", "target", "source_size"), params
    )
    candidates = with_column_no_inline(
        doc_sizes.join(broadcast_if_small(sources), "group"), "rate", rate
    )
    candidates = candidates.withColumn(
        "ticket", _sampling_priority(F.struct("id", "size"), F.col("rate"), params)
    )
    candidates = candidates.withColumn(
        "section", F.shiftright("ticket", TICKET_BITS - SECTION_BITS)
    )

    source_window = Window.partitionBy("group")
    bucket_totals = candidates.groupBy("group", "target", "section").agg(
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
        F.sum(F.when(F.col("ticket").isNotNull(), F.col("size"))).alias("queued"),
    )
    tokens_before = (
        F.sum("certain").over(source_window)
        + F.sum("queued").over(source_window.orderBy("section"))
        - F.col("queued")
    )
    cutoff_buckets = bucket_totals.withColumn(
        "wanted", F.col("target") - tokens_before
    ).filter("wanted > 0")
    cutoff_buckets = cutoff_buckets.groupBy("group").agg(
        F.max("section").alias("section"), F.min("wanted").alias("wanted")
    )

    priority_totals = candidates.join(cutoff_buckets, ["group", "section"]).groupBy(
        "group", "section", "wanted", "ticket"
    )
    priority_totals = priority_totals.agg(F.sum("size").alias("size"))
    reduces_error = F.sum("size").over(source_window.orderBy("ticket")) - F.col(
        "size"
    ) / 2 <= F.col("wanted")
    cutoff = F.when(reduces_error, F.col("ticket")).otherwise(
        F.shiftleft("section", TICKET_BITS - SECTION_BITS) - 1
    )
    return (
        priority_totals.select("group", cutoff.alias("last"))
        .groupBy("group")
        .agg(F.max("last").alias("last_ticket"))
    )


def _copy_count(doc: Column, source: Column, params: MixParams) -> Column:
    rate = _sampling_rate(doc["size"], source, params)
    return (
        F.floor(rate)
        + F.when(
            _sampling_priority(doc, rate, params) <= source["last_ticket"], 1
        ).otherwise(0)
    ).cast("int")


def _with_copies(
    doc_sizes: DataFrame, sources: DataFrame, params: MixParams
) -> DataFrame:
    doc = F.struct("id", "size")
    source = F.struct("multiplier", "target", "source_size", "last_ticket")
    joined = doc_sizes.join(broadcast_if_small(sources), "group")
    return joined.withColumns(
        {
            "rate": _sampling_rate(F.col("size"), source, params),
            "copies": _copy_count(doc, source, params),
        }
    )
