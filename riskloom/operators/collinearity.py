"""Detect multicollinearity among candidate scorecard features using the variance inflation factor (VIF)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.text import quoted
from riskloom.operators.binning import FineBins, rank_by_information_value
from riskloom.sources.scratch import materialize
from riskloom.sources.small_tables import collect_small, create_local_df

MAX_VIF = 5.0
# Above this R-squared, a feature is treated as a linear combination of the others and its VIF is undefined.
EXACT_FIT_R_SQUARED = 0.999999


def _compute_covariance_matrix(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the covariance matrix by summing one Gram matrix per partition.

    Values are shifted by the first row so that a constant feature has a variance of exactly zero.
    """
    vectors_df = materialize(
        df.select(F.array(F.lit(0.0), *map(quoted, features)).alias("values"))
    )
    offset = np.array(vectors_df.first()[0])
    width = len(features) + 1
    offset[0] = -1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            shifted = batch["values"].flatten().to_numpy().reshape(-1, width) - offset
            gram += shifted.T @ shifted
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    gram_df = (
        vectors_df.mapInArrow(compute_partial_gram, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    flat_gram = np.array(
        [total for _, total in sorted(collect_small(gram_df, "products", width**2))]
    )
    moments = flat_gram.reshape(width, width) / flat_gram[0]
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _compute_r_squared(
    covariances: np.ndarray, feature_idx: int, predictor_indices: list[int]
) -> float:
    if covariances[feature_idx, feature_idx] <= 0:
        return 1.0
    cross_cov = covariances[predictor_indices, feature_idx]
    explained_var = cross_cov @ np.linalg.solve(
        covariances[np.ix_(predictor_indices, predictor_indices)], cross_cov
    )
    return float(np.clip(explained_var / covariances[feature_idx, feature_idx], 0, 1))


def screen_collinear(labelled_df: DataFrame, max_vif: float = MAX_VIF) -> DataFrame:
    """Return the features selected by information value (IV), with ``r_squared``, ``vif`` and a ``kept`` flag.

    Values are weight-of-evidence encoded using their fine bins. In descending IV order, each feature is
    regressed on the features kept so far, and is kept if its VIF is at most ``max_vif``.
    """
    bins = FineBins.learn(labelled_df).stored()
    iv_df = (
        rank_by_information_value(bins.evidence, labelled_df)
        .filter("selected")
        .select("iv_rank", "feature", "iv")
    )
    selected = sorted(collect_small(iv_df, "features"))
    features = [row["feature"] for row in selected]
    covariances = (
        _compute_covariance_matrix(bins.weigh(labelled_df, features), features)
        if features
        else None
    )

    kept_indices, rows = [], []
    for feature_idx, (rank, name, iv) in enumerate(selected):
        r_squared = _compute_r_squared(covariances, feature_idx, kept_indices)
        vif = None if r_squared > EXACT_FIT_R_SQUARED else 1 / (1 - r_squared)
        if vif is not None and vif <= max_vif:
            kept_indices.append(feature_idx)
        rows.append((name, iv, rank, r_squared, vif, feature_idx in kept_indices))
    schema = "feature string, iv double, iv_rank int, r_squared double, vif double, kept boolean"
    return create_local_df(labelled_df.sparkSession, rows, schema)
