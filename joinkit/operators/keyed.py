"""Keyed rows: a relation as (join_key, payload), and two relations tagged and combined.

This is the shape in which rows travel between the stages of the legacy
job: the key text, and the whole row as one comma-joined text.  NULL is the
empty text in both, and fields are joined without quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkit.functions.text import as_text, join_fields
from joinkit.operators.validation import require_column


def key_by(df: DataFrame, on: str, keep_key: bool = True) -> DataFrame:
    """(join_key, payload) for every row, duplicates kept.

    ``payload`` joins the row's fields in table order; with ``keep_key=False``
    the key column is left out of it, so the key appears once after a join.  A
    field that merely equals the key stays.  A column name that is absent, even
    by case only, raises ValueError.
    """
    require_column(df, on)
    fields = [c for c in df.columns if keep_key or c != on]
    return df.select(as_text(on).alias("join_key"), join_fields(fields).alias("payload"))


def tagged_union(left: DataFrame, right: DataFrame, on: str, sides: tuple[str, str] = ("R", "S")) -> DataFrame:
    """Rows of two relations of different schemas as one keyed collection.

    Left rows keep the key in their payload and right rows drop it, as the
    legacy job does.  Each row carries its side; duplicates are kept.
    """
    require_column(left, on, "left relation")
    require_column(right, on, "right relation")
    tagged_left = key_by(left, on).select(F.lit(sides[0]).alias("side"), "join_key", "payload")
    tagged_right = key_by(right, on, keep_key=False).select(F.lit(sides[1]).alias("side"), "join_key", "payload")
    return tagged_left.unionByName(tagged_right)
