"""Let the columns that an operator doesn't use pass through it, whatever their names."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACKED = "__carried"


def carries_other_columns(*used: str) -> Callable:
    """For a function that returns the columns of its first table: all but ``used`` travel packed in one column.

    No name of theirs can then meet one that the function makes up on its way.
    """

    def decorate(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(function)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            others = {name: f"c{i}" for i, name in enumerate(docs.columns) if name not in used}
            if not others:
                return function(docs, *args, **kwargs)
            packed = F.struct(*(F.col(f"`{name}`").alias(short) for name, short in others.items())).alias(_PACKED)
            done = function(docs.select(*(c for c in docs.columns if c in used), packed), *args, **kwargs)
            return done.select(*(F.col(_PACKED)[others[c]].alias(c) if c in others else F.col(c) for c in docs.columns))

        return run

    return decorate
