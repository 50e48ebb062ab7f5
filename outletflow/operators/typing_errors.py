"""Pairs of texts that are one typing error apart, found by equal keys.

A text with one character left out is a key. Two texts of which one has a
character replaced share the key that leaves out that place; if one lacks a
character, it is itself a key of the other. So an equality join finds all pairs
and nothing else, and no text is compared with all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(text: str, place: Column) -> Column:
    return F.concat(F.substring(F.col(text), F.lit(1), place - 1), F.substring(F.col(text), place + 1, F.length(text)))


def _keys(texts: DataFrame, text: str, whole_gap: int, shorter_gap: int) -> DataFrame:
    """Every key as (gap, key). ``gap`` is the place left out, for replaced
    characters. Whole texts and those that lost a character have negative numbers
    instead, dealt so that the one side's whole texts only meet the other's shorter ones."""
    places = texts.where(F.length(text) > 0).select(
        "*", F.explode(F.sequence(F.lit(1), F.length(text))).alias("gap"))
    replaced = places.withColumn("key", _without(text, F.col("gap")))
    shorter = replaced.withColumn("gap", F.lit(shorter_gap)).distinct()  # a doubled letter gives one key twice
    whole = texts.select("*", F.lit(whole_gap).alias("gap"), F.col(text).alias("key"))
    return replaced.unionByName(shorter).unionByName(whole)


def one_edit_apart(left: DataFrame, left_text: str, right: DataFrame, right_text: str) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` row whose texts are equal (``edits``
    0) or become so by inserting, deleting or replacing one character (1), each
    once. Rows must be distinct and the two sides have no column in common."""
    near = _keys(left, left_text, -1, -2).join(_keys(right, right_text, -2, -1), ["gap", "key"]).drop("gap", "key")
    # Equal texts share all their keys and are joined by themselves.
    equal = left.join(right, F.col(left_text) == F.col(right_text))
    return near.where(F.col(left_text) != F.col(right_text)).withColumn("edits", F.lit(1)).unionByName(
        equal.withColumn("edits", F.lit(0)))
