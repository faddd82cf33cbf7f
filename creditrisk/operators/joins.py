"""Joining rows with a lookup table when a few keys hold many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most keys whose lookup entries are sent to every task. Any other key holds at most this fraction of the rows.
HOT_KEYS = 10_000


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for condition in conditions[1:]:
        out = out | condition
    return out


def split_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], hot_keys: int = HOT_KEYS) -> DataFrame:
    """Left join of ``rows`` with ``lookup``, which has one row per key.

    Entries of keys that more than one in ``hot_keys`` of the rows share are broadcast, at most
    ``hot_keys`` of them, so those rows stay where they are. All others meet in a shuffle, in
    which no key is large. Rows with a null key match nothing and aren't shuffled either.
    ``rows`` is read three times: give a stored table, or one that is cheap to derive from one.
    """
    on = list(on)
    values = [c for c in lookup.columns if c not in on]
    counts = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    least = counts.agg(F.sum("_rows").alias("_total"))
    hot = counts.join(F.broadcast(least)).where(F.col("_rows") * hot_keys > F.col("_total")).select(*on, F.lit(True).alias("_hot"))
    entries = lookup.join(F.broadcast(hot), on, "right").select(*on, *values, "_hot")
    marked = rows.join(F.broadcast(entries), on, "left")
    here = F.col("_hot").isNotNull() | _any([F.col(c).isNull() for c in on])
    columns = [*rows.columns, *values]
    stay = marked.where(here).select(*columns)
    move = rows.join(F.broadcast(hot), on, "left").where(~here).drop("_hot").join(lookup, on, "left").select(*columns)
    return stay.unionByName(move)
