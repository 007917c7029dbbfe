"""The feature catalog. Sources and descriptions are stored as column metadata, which is preserved in Parquet."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from riskloom.columns import feature_columns
from riskloom.sources.small_tables import create_local_df

SCHEMA_VERSION = 1


def with_feature_metadata(
    column: Column, name: str, source: str, description: str
) -> Column:
    """Alias a feature column and attach its source and description as metadata."""
    return column.alias(name, metadata={"source": source, "comment": description})


def feature_descriptions(df: DataFrame) -> dict[str, str]:
    """Map column names to their descriptions, skipping columns without one."""
    return {
        field.name: field.metadata["comment"]
        for field in df.schema
        if "comment" in field.metadata
    }


def fingerprint_feature_names(names: Iterable[str]) -> str:
    """Return a short hash of the feature names, ignoring order and case."""
    canonical_names = ",".join(sorted(name.upper() for name in names))
    return hashlib.sha256(canonical_names.encode("utf-8")).hexdigest()[:12]


def build_feature_catalog(df: DataFrame) -> DataFrame:
    """Return one row per feature of ``df`` with its position, type, source, description, schema version and hash."""
    fields = [df.schema[name] for name in feature_columns(df)]
    features_hash = fingerprint_feature_names(field.name for field in fields)
    rows = [
        (
            field.name,
            position,
            field.dataType.simpleString(),
            field.metadata.get("source"),
            field.metadata.get("comment", field.name),
            SCHEMA_VERSION,
            features_hash,
        )
        for position, field in enumerate(fields, start=1)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, feature_no int, data_type string, source string, description string, "
        "schema_version int, features_hash string",
    )
