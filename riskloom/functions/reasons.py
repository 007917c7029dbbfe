"""Format feature contributions as human-readable decision reasons."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contributions smaller than this, in log-odds, are floating-point noise and are not reported as reasons.
MIN_CONTRIBUTION = 1e-9

_EXT_SOURCE_PATTERN = re.compile(r"ext_source_(\d+)", re.IGNORECASE)


def risk_direction(contribution: Column) -> Column:
    """Return ``increases`` for a positive contribution to risk, otherwise ``decreases``."""
    return F.when(contribution > 0, "increases").otherwise("decreases")


def reason_label(feature: str, label: str | None) -> str:
    """Return the applicant-facing label of a feature. External scores are never attributed to their agency."""
    ext_source_match = _EXT_SOURCE_PATTERN.fullmatch(feature)
    return (
        f"external score (source {ext_source_match[1]})"
        if ext_source_match
        else label or feature
    )


def _format_whole_number(value: Column) -> Column:
    """Format all digits of an integer-valued double. Java prints only the first 17, so combine high and low parts."""
    base = 1 << 62
    low = value % float(base)
    high = ((value - low) / float(base)).try_cast("bigint").cast("decimal(19,0)")
    exact_value = high * F.lit(base).cast("decimal(19,0)") + low.try_cast("bigint")
    return F.coalesce(
        exact_value.cast("string"), F.call_function("format_number", value, F.lit("0"))
    )


def readable_number(value: Column) -> Column:
    """Format as an integer if the magnitude is at least 100, else to three significant digits without trailing zeros.

    Unlike ``bround``, ``format_number`` breaks rounding ties using the double's exact binary value.
    """

    def format_number(number: Column, pattern: str) -> Column:
        return F.call_function("format_number", number, F.lit(pattern))

    rounded = format_number(value, "0.00E0").cast("double")
    return (
        F.when(value == 0, "0")
        .when(F.abs(value) >= 1e15, _format_whole_number(F.rint(value)))
        .when(F.abs(value) >= 100, F.rint(value).cast("bigint").cast("string"))
        .when(F.abs(rounded) >= 1e-4, format_number(rounded, "0.######"))
        .otherwise(F.translate(format_number(value, "0.##E00"), "E", "e"))
    )


def reason_text(label: Column, value: Column, contribution: Column) -> Column:
    """Format a reason such as ``<label> = <value> - increases risk``, omitting a null ``value``."""
    return F.concat(
        F.concat_ws(" = ", label, value),
        F.lit(" - "),
        risk_direction(contribution),
        F.lit(" risk"),
    )
