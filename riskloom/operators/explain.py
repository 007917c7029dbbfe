"""Explanations of a model's decisions, per application and over a portfolio."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.columns import KEY
from riskloom.functions.numeric import just_above, tolerance_lower_bound
from riskloom.functions.reasons import (
    MIN_CONTRIBUTION,
    risk_direction,
    readable_number,
    reason_label,
    reason_text,
)
from riskloom.functions.text import quoted, string_array
from riskloom.models import Model
from riskloom.operators.long_form import FEATURE_NO, with_feature_name
from riskloom.operators.ordering import with_rank
from riskloom.sources.scratch import materialize

REASONS_PER_SIDE = 3
REASONS_PER_EXAMPLE = 6


def explode_contributions(df: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """One row per row of ``df`` and model feature: ``keep``, ``feature_no``, ``feature``, ``contribution``."""
    parts = model.apply(df, _parts=model.contributions)
    rows = parts.select(
        *keep, F.posexplode_outer("_parts").alias(FEATURE_NO, "contribution")
    )
    name = F.get(string_array(model.feature_names), FEATURE_NO)
    return rows.dropna(subset=FEATURE_NO).select(
        *keep, FEATURE_NO, name.alias("feature"), "contribution"
    )


def rank_features(df: DataFrame, model: Model, report_size: int = 15) -> DataFrame:
    """The model's features by their mean absolute contribution over all rows of ``df``."""
    means = (
        explode_contributions(df, model, [])
        .groupBy(FEATURE_NO)
        .agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    )
    ranked = with_rank(
        means, "importance_rank", F.col("mean_abs_contribution"), FEATURE_NO
    )
    return with_feature_name(ranked, model.feature_names).select(
        "feature",
        "mean_abs_contribution",
        "importance_rank",
        (F.col("importance_rank") <= report_size).alias("in_report"),
    )


def with_top_contributions(
    df: DataFrame, contributions: str, n_features: int, top: int
) -> DataFrame:
    """Add ``strongest``: up to ``top`` largest positive contributions, then up to ``top`` most negative.

    Each entry has its ``contribution`` and a ``place``, whose magnitude is the feature's position. The sign
    of ``place`` only serves to let the earlier feature win a tie in either direction.
    """
    sides = {"_raising": 1, "_lowering": -1}

    def leaders(sign: int) -> Column:
        places = F.sequence(F.lit(0), F.lit(-sign * max(n_features - 1, 0)))
        pairs = F.arrays_zip(
            F.col(contributions).alias("contribution"), places.alias("place")
        )
        return F.slice(F.sort_array(pairs, asc=sign < 0), 1, top)

    def significant(side: str) -> Column:
        counts = [
            F.when(
                sides[side] * F.get(side, i)["contribution"] >= MIN_CONTRIBUTION, i + 1
            )
            for i in range(top)
        ]
        return F.slice(side, 1, F.coalesce(*reversed(counts), F.lit(0)))

    ranked = df.withColumns({side: leaders(sign) for side, sign in sides.items()})
    return ranked.withColumn("strongest", F.concat(*map(significant, sides))).drop(
        *sides
    )


def _feature_values(df: DataFrame, model: Model, kind: str) -> Column:
    """The row's numeric (``double``) or other (``string``) inputs in model order, null for the rest."""
    wanted = {
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) == (kind == "double")
    }
    cells = [
        f"cast({quoted(name) if name in wanted else 'null'} as {kind})"
        for name in model.feature_names
    ]
    return F.expr(f"cast(array({', '.join(cells)}) as array<{kind}>)")


def contributions_to_reasons(
    df: DataFrame, contributions: str, model: Model, top: int = REASONS_PER_SIDE
) -> DataFrame:
    """Replace an array column of contributions by ``reasons``, ``risk_up`` and ``risk_down``.

    ``reasons`` lists feature, contribution, direction and a sentence for up to ``top`` features that raise
    the risk and then as many that lower it. The other two columns hold just those features' names.
    """
    names = string_array(model.feature_names)
    labels = string_array(
        reason_label(feature.name, feature.label) for feature in model.features
    )

    def explained(reason: Column) -> Column:
        number = F.abs(reason["place"])
        contribution = reason["contribution"]
        value = F.coalesce(
            F.get("_texts", number), readable_number(F.get("_numbers", number))
        )
        return F.struct(
            F.get(names, number).alias("feature"),
            contribution.alias("contribution"),
            risk_direction(contribution).alias("direction"),
            reason_text(F.get(labels, number), value, contribution).alias(
                "description"
            ),
        )

    def named(sign: int) -> Column:
        entries = [F.get("strongest", i) for i in range(2 * top)]
        picked = [
            F.when(
                sign * entry["contribution"] > 0, F.get(names, F.abs(entry["place"]))
            )
            for entry in entries
        ]
        return F.concat_ws(",", *picked)

    values = {
        "_numbers": _feature_values(df, model, "double"),
        "_texts": _feature_values(df, model, "string"),
    }
    return (
        with_top_contributions(df, contributions, len(model.features), top)
        .withColumns(values)
        .withColumns(
            {
                "risk_up": named(1),
                "risk_down": named(-1),
                "reasons": F.transform("strongest", explained),
            }
        )
        .drop(contributions, "strongest", *values)
    )


def with_reasons(df: DataFrame, model: Model, top: int = REASONS_PER_SIDE) -> DataFrame:
    """Add the columns of ``reasons_from`` for the model's own contributions."""
    return contributions_to_reasons(
        model.apply(df, _parts=model.contributions), "_parts", model, top
    )


def explode_reasons(explained: DataFrame, keep: list[str]) -> DataFrame:
    """One row per entry of ``reasons``, numbered from 1 within each application."""
    rows = explained.select(
        *keep, F.posexplode_outer("reasons").alias("position", "reason")
    )
    return rows.dropna(subset="position").select(
        *keep, (F.col("position") + 1).alias("reason_no"), "reason.*"
    )


def explain_extremes(
    scored: DataFrame, model: Model, pd: str, top: int = REASONS_PER_EXAMPLE
) -> DataFrame:
    """The reasons of the applications with the ``highest`` and ``lowest`` PD. The smallest key wins a tie.

    Contributions are computed for these two rows only.
    """
    inputs = [name for name in model.feature_names if name in scored.columns]
    scored = materialize(scored.select(KEY, pd, *inputs))
    floor, ceiling = scored.agg(
        tolerance_lower_bound(F.max(pd)), just_above(F.min(pd))
    ).first()
    tied = {"highest": F.col(pd) >= F.lit(floor), "lowest": F.col(pd) <= F.lit(ceiling)}
    keys = scored.agg(
        *[F.min(F.when(test, F.col(KEY))).alias(case) for case, test in tied.items()]
    ).first()

    cases = F.array_compact(
        F.array(*[F.when(F.col(KEY) == F.lit(keys[case]), case) for case in tied])
    )
    examples = scored.filter(F.col(KEY).isin(*keys)).withColumn(
        "case_name", F.explode(cases)
    )
    return explode_reasons(with_reasons(examples, model, top), ["case_name", KEY, pd])


def count_adverse_reasons(scores: DataFrame) -> DataFrame:
    """Per ``segment`` and feature: how often it is cited against an applicant, how often first, how strongly."""
    adverse = F.filter("reasons", lambda reason: reason["contribution"] > 0)
    # An application without adverse reasons stays as one row with a null feature, for the segment's size.
    cited = scores.select(
        "segment", F.posexplode_outer(adverse).alias("position", "reason")
    )
    counts = cited.groupBy("segment", "reason.feature").agg(
        F.count("*").alias("n_cited"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_first"),
        F.avg("reason.contribution").alias("mean_contribution"),
    )
    share = F.col("n_cited") / F.sum("n_first").over(Window.partitionBy("segment"))
    columns = [
        "segment",
        "feature",
        "n_cited",
        "n_first",
        share.alias("share"),
        "mean_contribution",
    ]
    return counts.select(*columns).dropna(subset="feature")
