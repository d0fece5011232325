"""Preference formatting: a shared prompt and two masked completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row for each conversation, its turns in order as an array ``name``."""
    return (
        turns.filter("conv_id IS NOT NULL")
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", F.transform("turns", _rendered).alias(name))
    )


def _rendered(turn: Column) -> Column:
    """A turn as (role, text between markers)."""
    role = F.coalesce(turn["role"], F.lit(""))
    text = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))
    return F.struct(role.alias("role"), text.alias("text"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: t["text"]), "")


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by id.

    The longest run of equal turns at the start of both is rendered once, as
    ``prompt``.  What follows is each side's completion: its whole text, and the
    same turns as ``chosen_parts`` and ``rejected_parts``, where ``trained`` is
    true for the assistant's turns and false for those that the loss leaves out.

    A conversation on one side only has an empty completion on the other.
    Equal conversations have two empty completions and ``differs`` is false.  A
    NULL role or text counts as empty, turns that repeat a number follow in order
    of role and text, and rows without ``conv_id`` belong to no conversation.
    Other columns are ignored.
    """
    pairs = _conversations(chosen, "chosen").join(_conversations(rejected, "rejected"), "conv_id", "full")
    pairs = pairs.select("conv_id", *(F.coalesce(side, F.array().cast("array<struct<role:string,text:string>>")).alias(side) for side in ("chosen", "rejected")))
    first_difference = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    pairs = pairs.withColumn("n_shared", F.when(first_difference == 0, F.size("chosen")).otherwise(first_difference - 1).cast("int"))

    def completion(side: str) -> Column:
        return F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side) - F.col("n_shared"), F.lit(0)))

    def parts(side: str) -> Column:
        return F.transform(completion(side), lambda t: F.struct(t["text"].alias("text"), (t["role"] == "assistant").alias("trained")))

    return pairs.select(
        "conv_id",
        "n_shared",
        _joined(F.slice("chosen", 1, F.col("n_shared"))).alias("prompt"),
        _joined(completion("chosen")).alias("chosen"),
        _joined(completion("rejected")).alias("rejected"),
        parts("chosen").alias("chosen_parts"),
        parts("rejected").alias("rejected_parts"),
        ((F.col("n_shared") < F.size("chosen")) | (F.col("n_shared") < F.size("rejected"))).alias("differs"),
    )
