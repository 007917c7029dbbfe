"""Reserved column names and helpers for selecting feature columns."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

KEY = "sk_id_curr"
LABEL = "target"
IS_TRAIN = "is_train"
SPLIT = "split"
SPLIT_ROLE = "split_role"
FOLD = "fold"
PD = "pd"

NON_FEATURES = frozenset({KEY, LABEL, IS_TRAIN, SPLIT, SPLIT_ROLE, FOLD})


def feature_columns(df: DataFrame) -> list[str]:
    """Return the names of all feature columns, in schema order."""
    return [name for name in df.columns if name not in NON_FEATURES]


def numeric_features(df: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns."""
    return [
        f.name
        for f in df.schema
        if f.name not in NON_FEATURES and isinstance(f.dataType, NumericType)
    ]


def text_features(df: DataFrame) -> list[str]:
    """Return the names of the non-numeric feature columns, which are treated as categorical."""
    numeric = set(numeric_features(df))
    return [name for name in feature_columns(df) if name not in numeric]
