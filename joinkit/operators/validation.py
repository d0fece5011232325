"""Argument checks that run before any Spark job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


def require_column(df: DataFrame, name: str, side: str = "relation") -> None:
    """Raise ValueError unless ``name`` is a column of ``df``, compared case-sensitively.

    Spark resolves names case-insensitively by default, so the check runs on
    ``df.columns`` instead of relying on analysis.
    """
    if not isinstance(name, str) or name not in df.columns:
        raise ValueError(f"join column {name!r} is not a column of the {side} {df.columns}")
    if df.columns.count(name) > 1:
        raise ValueError(f"join column {name!r} occurs more than once in the {side}")


def require_comparable_keys(left: DataFrame, right: DataFrame, on: str) -> None:
    """Reject a text key joined to a numeric key, which Spark would compare after a cast."""
    lt = left.schema[on].dataType
    rt = right.schema[on].dataType
    text_left, text_right = isinstance(lt, StringType), isinstance(rt, StringType)
    if text_left != text_right and (isinstance(lt, NumericType) or isinstance(rt, NumericType)):
        raise ValueError(f"join column {on!r} is {lt.simpleString()} on the left and {rt.simpleString()} on the right")
