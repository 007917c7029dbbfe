"""Strict parsing of numeric strings. Spark's casts also accept whitespace, ``NaN``, ``1d`` and hexadecimals."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DECIMAL_PARTS = r"\A([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?(.*)"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint; return null on any other input or on overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double; return null on any other input."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) <= sys.float_info.max), number)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal, such as ``2``, ``2.0`` or ``2e3``, as a bigint; return null otherwise.

    Works on the digit string directly, since a double would lose precision beyond 16 digits.
    """
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS, group) for group in (1, 2, 3, 4)
    )
    digits = F.rtrim(F.concat(int_part, frac_part), F.lit("0"))
    n_zeros = (
        F.when(exponent == "", 0).otherwise(exponent.try_cast("double"))
        + F.length(int_part)
        - F.length(digits)
    )
    expanded = F.when(
        n_zeros.between(0, 18),
        F.concat(sign, digits, F.repeat(F.lit("0"), n_zeros.try_cast("int"))),
    )
    normalized = F.when(text.rlike(_INTEGER), text).when(
        text.rlike(_DECIMAL), F.when(digits == "", "0").otherwise(expanded)
    )
    return normalized.try_cast("bigint")


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    During predicate pushdown, Catalyst inlines a column's expression into every filter pushed past it, which
    would parse the same text many times. A generator acts as an optimization barrier.
    """
    return df.withColumn(name, value).withColumn(name, F.explode_outer(F.array(name)))
