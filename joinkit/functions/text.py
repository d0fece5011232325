"""Text forms of fields: the legacy job treats every field as text and NULL as empty."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(col: str | Column) -> Column:
    """The field as text, with NULL read as the empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def join_fields(cols: Iterable[str | Column], sep: str = ",") -> Column:
    """Fields as text joined by ``sep`` without quoting; NULL fields keep their place as ``""``."""
    return F.concat_ws(sep, *[as_text(c) for c in cols])


def fill_empty(df: DataFrame) -> DataFrame:
    """Every column as text with NULL replaced by the empty text, names and order kept."""
    return df.select(*[as_text(c).alias(c) for c in df.columns])
