"""Text cleaning and SQL quoting helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that the source systems use for unknown values.
UNKNOWN_TOKEN = "XNA"
NULL_TOKENS = ("", UNKNOWN_TOKEN)

# Placeholder category for nulls, used wherever a model requires a non-null value.
NULL_CATEGORY = "__NA__"


def unknown_to_null(text: Column) -> Column:
    """Replace empty strings and the unknown token with null. Other values keep their case and whitespace."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Format ``text`` as a SQL string literal, hex-encoded so that no character can be interpreted as SQL."""
    return f"string(x'{text.encode('utf-8').hex()}')"


def string_array(texts: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal with a single ``expr`` call, regardless of length."""
    return F.expr(f"cast(array({', '.join(map(sql_string, texts))}) as array<string>)")
