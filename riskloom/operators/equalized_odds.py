"""Equalized odds post-processing: rejection rules with equal error rates across groups (Hardt, Price and Srebro, 2016).

By randomizing over thresholds, a group can reach any point under its ROC convex hull. The rules target the point
under all hulls that best separates defaults from good loans. Hull edges correspond to isotonic regression blocks,
which Spark pools per range partition, so a task only receives the blocks: about the cube root of a group's row count.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.columns import LABEL, PD
from riskloom.kernels.roc_hulls import (
    HullVertex,
    Hull,
    find_best_common_point,
    compute_threshold_mixture,
)
from riskloom.operators.calibration import isotonic_blocks
from riskloom.operators.fairness import MIN_GROUP_ROWS, is_known_group, per_attribute
from riskloom.operators.sampling import SEED, seeded_hash
from riskloom.sources.small_tables import null_safe_join, materialize_lookup_table

RULE_COLUMNS = (
    "threshold_1",
    "weight_1",
    "threshold_2",
    "weight_2",
    "threshold_3",
    "weight_3",
)
RATE_COLUMNS = ("tpr", "fpr", "approval_rate")


def _build_roc_hull(blocks: Sequence[dict]) -> Hull:
    """Build the ROC convex hull from isotonic blocks sorted by descending risk."""
    cum_bads, cum_goods = (
        list(accumulate(block[name] for block in blocks)) for name in ("bads", "goods")
    )
    vertices = zip(
        [0, *cum_goods],
        [0, *cum_bads],
        [math.inf, *(block["low"] for block in blocks)],
        strict=True,
    )
    return [
        HullVertex(Fraction(fp, cum_goods[-1]), Fraction(tp, cum_bads[-1]), threshold)
        for fp, tp, threshold in vertices
    ]


def equalized_odds_rules(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    attributes: Mapping[str, Column] | None = None,
    *,
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Return the row count ``n``, a rejection rule and its expected rates per ``attribute`` and ``group_name``.

    A rule samples one of three thresholds by weight and rejects PDs at or above it; an infinite threshold rejects
    nobody. The expected ``tpr`` and ``fpr`` are equal across the groups of an attribute and maximize ``tpr - fpr``,
    with ties broken by fewest rejections. Groups that are unknown, lack a class or have fewer than ``min_rows`` rows
    get no rule.
    """
    attribute_keys = [*by, "attribute"]
    group_keys = [*attribute_keys, "group_name"]
    blocks = isotonic_blocks(
        per_attribute(scored_df, [*by, PD, LABEL], attributes).where(is_known_group()),
        group_keys,
    )
    n, bads = (
        F.sum(name).over(Window.partitionBy(group_keys)) for name in ("n", "bads")
    )
    blocks = blocks.withColumns(
        {
            "goods": F.col("n") - F.col("bads"),
            "kept": (n >= min_rows) & bads.between(1, n - 1),
        }
    )
    value_cols = [*RULE_COLUMNS, *RATE_COLUMNS]
    schema = blocks.select(
        *group_keys, "n", *[F.col("low").alias(name) for name in value_cols]
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def fit_rules(table: pa.Table) -> pa.Table:
        sorted_blocks = table.sort_by(
            [("group_name", "ascending"), ("low", "descending")]
        ).to_pylist()
        groups = [
            list(group_blocks)
            for _, group_blocks in groupby(
                sorted_blocks, lambda block: block["group_name"]
            )
        ]
        hulls = list(map(_build_roc_hull, groups))
        rules = []
        fpr, tpr = find_best_common_point(hulls)
        for group_blocks, hull in zip(groups, hulls, strict=True):
            n_rows = sum(block["n"] for block in group_blocks)
            n_rejected = sum(
                tpr * block["bads"] + fpr * block["goods"] for block in group_blocks
            )
            values = [
                *(
                    value
                    for pair in compute_threshold_mixture(hull, fpr, tpr)
                    for value in pair
                ),
                tpr,
                fpr,
                1 - n_rejected / n_rows,
            ]
            rules.append(
                group_blocks[0]
                | {"n": n_rows}
                | dict(zip(value_cols, map(float, values), strict=True))
            )
        return pa.Table.from_pylist(rules, arrow_schema)

    return blocks.where("kept").groupBy(attribute_keys).applyInArrow(fit_rules, schema)


def with_rejections(
    scored_df: DataFrame,
    rules_df: DataFrame,
    group: Column,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add a ``rejected`` flag by applying the rules of a single attribute, whose value is given by ``group``.

    The flag is null for groups without a rule. The threshold is sampled using a hash of the key, so an applicant
    who reapplies gets the same decision.
    """
    lookup_df = rules_df.select(
        *by, F.col("group_name").alias("_group"), F.struct(*RULE_COLUMNS).alias("_rule")
    )
    keyed_df = scored_df.withColumn("_group", group.cast("string"))
    joined_df = null_safe_join(
        keyed_df, materialize_lookup_table(lookup_df), [*by, "_group"], "left"
    )
    rule = F.col("_rule")
    uniform_draw = F.shiftrightunsigned(seeded_hash(seed, "equalized odds"), 11) / 2**53
    threshold = (
        F.when(uniform_draw < rule["weight_1"], rule["threshold_1"])
        .when(uniform_draw < rule["weight_1"] + rule["weight_2"], rule["threshold_2"])
        .otherwise(rule["threshold_3"])
    )
    return joined_df.withColumn("rejected", F.col(PD) >= threshold).drop(
        "_group", "_rule"
    )
