"""Exact geometry on the convex hulls of a small number of ROC curves, each already reduced to its vertices."""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple


class HullVertex(NamedTuple):
    """An ROC point: a cutoff at or above ``threshold`` rejects ``fpr`` of the good loans and ``tpr`` of the defaults."""

    fpr: Fraction
    tpr: Fraction
    threshold: float


# A hull runs from (0, 0) to (1, 1) with decreasing slopes.
Hull = Sequence[HullVertex]


def find_best_common_point(hulls: Iterable[Hull]) -> tuple[Fraction, Fraction]:
    """Return the ``(fpr, tpr)`` on or below all hulls that maximizes ``tpr - fpr``, breaking ties by lowest ``fpr``.

    A point is below a hull if it is below the line through each of its edges. The optimum is where the slope of the
    lower envelope of all these lines first drops to 1 or less.
    """
    intercepts = {}
    for left, right in (
        edge for hull in hulls for edge in pairwise(hull) if edge[0].fpr < edge[1].fpr
    ):
        slope = (right.tpr - left.tpr) / (right.fpr - left.fpr)
        intercept = left.tpr - slope * left.fpr
        intercepts[slope] = min(intercept, intercepts.get(slope, intercept))

    envelope = []
    for slope in sorted(intercepts, reverse=True):
        while (
            envelope
            and (
                start := (intercepts[slope] - intercepts[envelope[-1][1]])
                / (envelope[-1][1] - slope)
            )
            <= envelope[-1][0]
        ):
            envelope.pop()
        envelope.append((start if envelope else Fraction(0), slope))
    fpr, slope = next(segment for segment in envelope if segment[1] <= 1)
    return fpr, intercepts[slope] + slope * fpr


def compute_threshold_mixture(
    hull: Hull, fpr: Fraction, tpr: Fraction
) -> list[tuple[float, Fraction]]:
    """Return three thresholds, with probabilities summing to 1, that achieve ``(fpr, tpr)`` in expectation.

    The point must lie between the hull and the diagonal. The ray from the origin through it intersects one edge, whose
    two vertices are mixed with the threshold that rejects no applications.
    """
    left, right = next(
        edge for edge in pairwise(hull) if edge[1].fpr * tpr >= edge[1].tpr * fpr
    )
    if determinant := right.fpr * left.tpr - right.tpr * left.fpr:
        probs = (right.fpr * tpr - right.tpr * fpr) / determinant, (
            fpr * left.tpr - tpr * left.fpr
        ) / determinant
    else:
        probs = Fraction(0), (fpr + tpr) / (right.fpr + right.tpr)
    return [
        (right.threshold, probs[1]),
        (left.threshold, probs[0]),
        (hull[0].threshold, 1 - sum(probs)),
    ]
