"""How far the values of one table have moved from those of another, column by column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditrisk.operators import stats
from creditrisk.sources.tables import numeric_columns, string_columns

#: Shares of the base table at which numbers are cut into groups.
CUTS = tuple(k / 10 for k in range(1, 10))
#: Smaller shares count as this one, so that an empty group has a finite weight.
LEAST_SHARE = 0.0001


def _term(a: float, b: float) -> float:
    a, b = max(a, LEAST_SHARE), max(b, LEAST_SHARE)
    return (a - b) * math.log(a / b)


def _term_column(a: Column, b: Column) -> Column:
    a, b = (F.greatest(F.coalesce(x, F.lit(0.0)), F.lit(LEAST_SHARE)) for x in (a, b))
    return (a - b) * F.ln(a / b)


def _group_counts(df: DataFrame, edges: dict[str, list[float]]) -> dict[str, list[int]]:
    """Values of each column per group, in one pass. A value equal to an edge lies below it."""
    above = [F.count_if(F.col(f"`{c}`") > edge).alias(f"{i}_{j}") for i, (c, own) in enumerate(edges.items()) for j, edge in enumerate(own, 1)]
    row = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"{i}_0") for i, c in enumerate(edges)], *above).first()
    out = {}
    for i, (c, own) in enumerate(edges.items()):
        over = [row[f"{i}_{j}"] for j in range(len(own) + 1)] + [0]
        out[c] = [more - fewer for more, fewer in zip(over, over[1:], strict=False)]
    return out


def number_drift(base: DataFrame, current: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Population stability index of number columns over groups cut at the base table's tenths."""
    bounds = stats.share_bounds(base, columns, CUTS)
    edges = {c: sorted({v for v in bounds[c].values() if v is not None}) for c in columns}
    old, new = _group_counts(base, edges), _group_counts(current, edges)
    out = {}
    for c in columns:
        n_old, n_new = sum(old[c]), sum(new[c])
        out[c] = sum(_term(a / n_new, b / n_old) for a, b in zip(new[c], old[c], strict=True)) if n_old and n_new else None
    return out


def text_drift(base: DataFrame, current: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Population stability index of text columns: a group per value of the base table, and one for all others.

    Values are counted and compared in tasks, so a column may have any number of them.
    """
    if not columns:
        return {}
    old, new = (stats.category_counts(df, columns).withColumnRenamed("n", name) for df, name in ((base, "old"), (current, "new")))
    joined = old.join(new, ["column", "value"], "full")
    totals = joined.groupBy("column").agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new"))
    # One row per column.
    shared = joined.join(F.broadcast(totals), "column").where("n_old > 0 AND n_new > 0")
    seen = F.col("old").isNotNull()
    terms = F.sum(F.when(seen, _term_column(F.col("new") / F.col("n_new"), F.col("old") / F.col("n_old")))).alias("seen")
    unseen = F.sum(F.when(~seen, F.col("new") / F.col("n_new"))).alias("unseen")
    found = {r["column"]: r["seen"] + _term(r["unseen"] or 0.0, 0.0) for r in shared.groupBy("column").agg(terms, unseen).collect()}
    return {c: found.get(c) for c in columns}


def drift(base: DataFrame, current: DataFrame) -> DataFrame:
    """One row per column name that both tables have: its stability index, null where a side has no
    value, and the share of nulls in ``current``. Copies count."""
    numbers = [c for c in numeric_columns(base) if c in numeric_columns(current)]
    texts = [c for c in string_columns(base) if c in string_columns(current)]
    rows, nulls = stats.null_counts(current, [*numbers, *texts])
    moved = number_drift(base, current, numbers) | text_drift(base, current, texts)
    found = [(c, moved[c], nulls[c] / rows if rows else None) for c in moved]
    return base.sparkSession.createDataFrame(found, "feature string, psi double, null_share double")
