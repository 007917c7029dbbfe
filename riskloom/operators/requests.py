"""Validate JSON scoring requests against a strict schema and derive model inputs from them.

Validation is row-wise and runs in the JVM, in both batch and streaming. A malformed body never raises.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.parsing import (
    parse_decimal,
    parse_whole_number,
    with_column_no_inline,
)
from riskloom.functions.text import string_array
from riskloom.operators.applications import (
    FORM_FEATURES,
    DAYS_EMPLOYED_ANOMALY_FLAG,
    RATIOS,
    build_form_features,
)

REQUEST_ID = "request_id"

# from_json returns every value as a string, so 5 and "5" are indistinguishable. To tell them apart, each JSON
# string is prefixed with this marker before the body is parsed.
_STRING_MARKER = "'"
_JSON_STRING = r'\G([^"]*+")((?:[^"\\]++|\\.)*+")'
# The parser would also convert a number with a fraction or an exponent to a double. Such numbers are quoted,
# without the marker, to preserve their full precision.
_JSON_FLOAT = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class RequestField:
    """A request field's numeric parser (None for strings), value constraint and required flag."""

    parse: Callable[[Column], Column] | None = None
    allows: Callable[[Column], Column] = F.isnotnull
    required: bool = False


# The request schema. Unknown fields are rejected.
REQUEST_FIELDS = {
    "AMT_INCOME_TOTAL": RequestField(parse_decimal, lambda v: v > 0, required=True),
    "AMT_CREDIT": RequestField(parse_decimal, lambda v: v > 0, required=True),
    "DAYS_BIRTH": RequestField(parse_whole_number, lambda v: v < 0, required=True),
    "CODE_GENDER": RequestField(
        allows=lambda v: v.isin("M", "F", "XNA"), required=True
    ),
    "AMT_ANNUITY": RequestField(parse_decimal, lambda v: v > 0),
    "AMT_GOODS_PRICE": RequestField(parse_decimal, lambda v: v > 0),
    "EXT_SOURCE_1": RequestField(parse_decimal, lambda v: v.between(0, 1)),
    "EXT_SOURCE_2": RequestField(parse_decimal, lambda v: v.between(0, 1)),
    "EXT_SOURCE_3": RequestField(parse_decimal, lambda v: v.between(0, 1)),
    "CNT_FAM_MEMBERS": RequestField(parse_decimal, lambda v: v >= 1),
    "DAYS_EMPLOYED": RequestField(parse_whole_number),
    "CNT_CHILDREN": RequestField(parse_whole_number, lambda v: v >= 0),
    "REGION_RATING_CLIENT": RequestField(parse_whole_number, lambda v: v.between(1, 3)),
    "FLAG_OWN_CAR": RequestField(allows=lambda v: v.isin("Y", "N")),
    "FLAG_OWN_REALTY": RequestField(allows=lambda v: v.isin("Y", "N")),
    "NAME_CONTRACT_TYPE": RequestField(),
    "NAME_EDUCATION_TYPE": RequestField(),
    "NAME_FAMILY_STATUS": RequestField(),
    "NAME_INCOME_TYPE": RequestField(),
    "NAME_HOUSING_TYPE": RequestField(),
    "OCCUPATION_TYPE": RequestField(),
    "ORGANIZATION_TYPE": RequestField(),
}

REQUEST_COLUMNS = [name for name in FORM_FEATURES if name.upper() in REQUEST_FIELDS]
REQUEST_FEATURES = [*REQUEST_COLUMNS, DAYS_EMPLOYED_ANOMALY_FLAG, *RATIOS]


def _parse_json_body(requests_df: DataFrame) -> DataFrame:
    """Add ``_sent`` (known fields as marked strings) and ``_unknown``, both null unless the body is one JSON object.

    The parser ignores trailing content after the first value. To detect it, the body is parsed as the first element
    of an array whose second element must be a sentinel with an unmarked key, which no body can contain.
    """
    marked_body = F.regexp_replace(
        F.regexp_replace("body", _JSON_STRING, f"$1{_STRING_MARKER}$2"),
        _JSON_FLOAT,
        '$1"$2"',
    )
    fields_ddl = ", ".join(
        f"`{_STRING_MARKER}{name}` string" for name in REQUEST_FIELDS
    )
    objects = F.from_json(
        F.concat(F.lit("["), marked_body, F.lit(',{"done":true}]')),
        f"array<struct<{fields_ddl}, done boolean>>",
        _STRICT_JSON,
    )
    unknown_fields = F.array_except(
        F.json_object_keys("body"), string_array(REQUEST_FIELDS)
    )
    parsed = F.struct(
        F.get("_objects", 0).alias("_sent"), unknown_fields.alias("_unknown")
    )
    objects_df = with_column_no_inline(requests_df, "_objects", objects)
    return with_column_no_inline(
        objects_df, "_parsed", F.when(F.get("_objects", 1)["done"], parsed)
    ).select("*", "_parsed.*")


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each ``body`` and add the typed request fields, ``accepted`` and ``violations``.

    ``violations`` is a sorted, comma-separated list of the invalid fields, or ``body`` if the body is not a
    single JSON object. Numbers may be quoted. For duplicate keys, the last value is used.
    """
    text_cols, typed_cols, violations = {}, {}, []
    for name, field in REQUEST_FIELDS.items():
        raw = F.col("_sent")[_STRING_MARKER + name]
        text = F.col(f"_text_{name}")
        value = F.col(name.lower())
        string_value = F.when(
            raw.startswith(_STRING_MARKER),
            F.substr(raw, F.lit(len(_STRING_MARKER) + 1)),
        )
        text_cols[f"_text_{name}"] = (
            string_value.otherwise(raw) if field.parse else string_value
        )
        typed_cols[name.lower()] = field.parse(text) if field.parse else text
        is_invalid = F.when(raw.isNull(), field.required).otherwise(
            ~field.allows(value).eqNullSafe(True)
        )
        violations.append(F.when(is_invalid, name))

    invalid_fields = F.sort_array(
        F.concat("_unknown", F.array_compact(F.array(*violations)))
    )
    typed_df = (
        _parse_json_body(requests_df).withColumns(text_cols).withColumns(typed_cols)
    )
    return with_column_no_inline(
        typed_df, "_offending", F.coalesce(invalid_fields, F.array(F.lit("body")))
    ).select(
        *requests_df.columns,
        *REQUEST_COLUMNS,
        (F.size("_offending") == 0).alias("accepted"),
        F.array_join("_offending", ",").alias("violations"),
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per request. Redeliveries are exact duplicates and are combined map-side first."""
    return requests_df.distinct()


def with_request_features(checked_df: DataFrame) -> DataFrame:
    """Replace the typed request fields with the 29 form features, derived the same way as in training."""
    passthrough_cols = [
        name for name in checked_df.columns if name not in REQUEST_COLUMNS
    ]
    return checked_df.select(
        *passthrough_cols, *build_form_features(checked_df, flag_if_unknown=0)
    )


def build_accepted_features(requests_df: DataFrame) -> DataFrame:
    """Build the model inputs for the requests that pass validation."""
    return with_request_features(check_requests(requests_df).filter("accepted")).drop(
        "accepted", "violations"
    )


def filter_invalid_requests(checked_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their original columns and their violations."""
    return checked_df.filter(~F.col("accepted")).drop("accepted", *REQUEST_COLUMNS)
