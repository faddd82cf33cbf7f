"""Batched column statistics.

Fitting a cleaning step needs one statistic per column. These helpers compute them for many
columns in a single aggregate job (one scan), and return the small result to the driver,
where it becomes literals in the next projection.

Exact quantiles
---------------
Spark's ``percentile`` keeps every distinct value of a column in one buffer of the final
task. Here an exact quantile takes two distributed passes instead:

1. ``approximate_quantiles`` (rank error ``1 / accuracy``; within groups ``percentile_approx``)
   gives, for each wanted probability p, two bracketing values: the approximate quantiles at
   ``p - d`` and ``p + d``. The exact answer lies between them.
2. One pass counts, per quantile, the values below its bracket, inside it (about
   ``2 d n`` rows) and equal to its bounds, and reduces those strictly inside to (value, count)
   pairs; each task does so with numpy and a ``groupBy`` adds the results up. The value at
   rank ``floor((n-1) p)`` and its neighbour are read from them and interpolated linearly.

If a bracket misses its rank (checked from the counts) it is widened; if it holds more than
``MAX_BRACKET_ROWS`` rows, as on a very large table, a sketch over the bracket's rows only
narrows it before its values are read. The driver thus holds at most ``MAX_BRACKET_ROWS``
pairs per quantile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 5000
# Per-group quantiles inline one literal bracket per group, so the number of groups is bounded.
MAX_GROUPS_INLINE = 1000
# Largest bracket whose values are fetched; larger ones are narrowed by another sketch.
MAX_BRACKET_ROWS = 200_000
# Rows that a task sorts at a time for approximate quantiles.
SORTED_ROWS = 262_144


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _interpolate(lo: float, hi: float, frac: float) -> float:
    return lo + (hi - lo) * frac


def approximate_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> dict:
    """``{column: values}``: for each share the value at that rank of the column's non-null values; none without any.

    Tasks sort their rows in groups and keep of each group all distinct values with their counts or, of more
    than ``accuracy``, that many at equal steps. So a rank is off by one in ``accuracy`` rows at most.
    Sorting whole columns takes a fraction of the time that ``percentile_approx`` needs to add row after row.
    """

    def summarise(batches):
        import numpy as np
        import pyarrow as pa

        def summaries(waiting: list) -> pa.RecordBatch:
            values, counts, ends = [], [], [0]
            for parts in zip(*waiting, strict=True):
                ordered = np.sort(np.concatenate(parts))
                last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(ordered) else np.zeros(0, int)
                if len(last) > accuracy:
                    last = np.append(0, np.arange(1, accuracy + 1) * len(ordered) // accuracy - 1)
                values.append(ordered[last])
                counts.append(np.diff(last, prepend=-1))
                ends.append(ends[-1] + len(last))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(own))) for own in (values, counts)]
            return pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), *lists], ["item", "value", "n"])

        waiting, held = [], 0
        for batch in batches:
            waiting.append([column.drop_null().to_numpy() for column in batch.columns])
            held += batch.num_rows
            if held >= SORTED_ROWS:
                yield summaries(waiting)
                waiting, held = [], 0
        if held:
            yield summaries(waiting)

    def merge(own):
        import numpy as np
        import pandas as pd

        value, n = (np.concatenate(own[name].to_list()) for name in ("value", "n"))
        if not len(value):
            return pd.DataFrame({"item": own["item"].iloc[:1], "found": [value]})
        order = np.argsort(value, kind="stable")
        reached = np.cumsum(n[order])
        ranks = np.maximum(np.ceil(np.array(shares) * reached[-1]), 1)
        return pd.DataFrame({"item": own["item"].iloc[:1], "found": [value[order][np.searchsorted(reached, ranks)]]})

    doubles = df.select(*[_col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    summarised = doubles.mapInArrow(summarise, "item int, value array<double>, n array<bigint>")
    found = {r["item"]: r["found"] for r in summarised.groupBy("item").applyInPandas(merge, "item int, found array<double>").collect()}
    return {c: found.get(i, []) for i, c in enumerate(columns)}


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    group_col: str | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> dict:
    """Exact, linearly interpolated quantiles of several numeric columns.

    Returns ``{(group, column, p): value}`` (group is None without ``group_col``); a column
    with no non-null value gives None. Nulls are ignored; every row counts, copies included.
    """
    return _exact_quantiles(df, columns, probs, group_col, accuracy, ())[0]


def share_bounds(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict:
    """``{column: {share: value}}``: the smallest value of the column that at least this share of its
    non-null values do not exceed. Exact, and always one of the values."""
    flat = _exact_quantiles(df, columns, shares, None, DEFAULT_ACCURACY, (), interpolated=False)[0]
    return {c: {s: flat[None, c, float(s)] for s in shares} for c in columns}


def quantiles_with_aggregates(df: DataFrame, columns: Sequence[str], probs: Sequence[float], aggregates: Sequence[Column], accuracy: int = DEFAULT_ACCURACY):
    """``column_quantiles`` plus other aggregates over ``df`` (``columns`` as doubles), computed
    in the quantiles' first pass instead of a scan of their own. Returns the quantiles and
    the row of aggregate results."""
    flat, row = _exact_quantiles(df, columns, probs, None, accuracy, aggregates)
    out: dict = {c: {} for c in columns}
    for (_g, c, p), v in flat.items():
        out[c][p] = v
    return out, row


def _exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], group_col: str | None, accuracy: int, extra: Sequence[Column], interpolated: bool = True):
    columns = list(columns)
    probs = [float(p) for p in probs]
    if not columns or not probs:
        return {}, (df.agg(*extra).collect()[0] if extra else None)
    others = [_col(c) for c in df.columns if c not in columns and c != group_col] if extra else []
    base = df.select(*([group_col] if group_col else []), *[_col(c).cast("double").alias(c) for c in columns], *others)
    width = 2.0 / accuracy
    # Pass 1: counts and approximate brackets for every column at once.
    bracket_probs = sorted({min(1.0, max(0.0, p + s * width)) for p in probs for s in (-1.0, 1.0)})
    aggs = list(extra)
    for i, c in enumerate(columns):
        aggs.append(F.count(_col(c)).alias(f"__n{i}"))
        if group_col:
            aggs.append(F.percentile_approx(_col(c), bracket_probs, accuracy).alias(f"__a{i}"))
    grouped = base.groupBy(group_col) if group_col else base.groupBy()
    result: dict = {}
    pending = []  # (group, column, p, lo_rank, hi_rank, frac, lower, upper, n)
    first_rows = grouped.agg(*aggs).collect()
    if group_col and len(first_rows) > MAX_GROUPS_INLINE:
        raise ValueError(f"{len(first_rows)} groups of {group_col}: per-group exact quantiles take at most {MAX_GROUPS_INLINE}")
    # Few values need no bracket.
    many = [] if group_col else [c for i, c in enumerate(columns) if first_rows[0][f"__n{i}"] > accuracy]
    sketched = approximate_quantiles(base, many, bracket_probs, accuracy) if many else {}
    for row in first_rows:
        g = row[group_col] if group_col else None
        for i, c in enumerate(columns):
            n = row[f"__n{i}"]
            approx = dict(zip(bracket_probs, (row[f"__a{i}"] if group_col else sketched.get(c)) or []))
            for p in probs:
                if n == 0:
                    result[(g, c, p)] = None
                    continue
                # As a fraction, since 0.7 x 10 is above 7 in floating point.
                h = (n - 1) * p if interpolated else max(0, math.ceil(n * Fraction(p).limit_denominator(1_000_000)) - 1)
                lo_rank = int(math.floor(h))
                hi_rank = min(lo_rank + 1, n - 1) if h > lo_rank else lo_rank
                if n <= accuracy:
                    # Few values: read them all, no bracket needed.
                    lower = upper = None
                else:
                    lower = None if p - width <= 0.0 else approx[min(1.0, max(0.0, p - width))]
                    upper = None if p + width >= 1.0 else approx[min(1.0, max(0.0, p + width))]
                pending.append((g, c, p, lo_rank, hi_rank, h - lo_rank, lower, upper, n))

    stuck: set = set()
    for attempt in range(8):
        if not pending:
            break
        # A bracket spans 2 widths of the ranks, and the sketch's error on either side.
        small = [attempt == 0 and item[8] * 3 * width <= MAX_BRACKET_ROWS for item in pending]
        counted = _read_brackets(base, group_col, pending, small)
        fetch, missed, narrow = [], [], []
        for item, (below, inside, at_lower, at_upper, middle) in zip(pending, counted):
            g, c, p, lo_rank, hi_rank, frac, lower, upper, n = item
            r_lo, r_hi = lo_rank - below, hi_rank - below
            if r_lo < 0 or r_hi >= inside:
                missed.append(item)
                continue
            if lower is not None and lower == upper:
                result[(g, c, p)] = lower
                continue
            ends = _EndValues(lower, at_lower, upper, at_upper, inside)
            if ends.covers(r_lo) and ends.covers(r_hi):
                result[(g, c, p)] = _interpolate(ends.value(r_lo), ends.value(r_hi), frac)
            elif middle is not None:
                values = ends.with_middle(middle)
                result[(g, c, p)] = _interpolate(values[r_lo], values[r_hi], frac)
            elif ends.middle <= MAX_BRACKET_ROWS or (g, c, p) in stuck:
                fetch.append((item, below, ends))
            else:
                narrow.append((item, below, inside))
        if fetch:
            read = _read_brackets(base, group_col, [it for it, _, _ in fetch], [True] * len(fetch))
            for (item, below, ends), (*_counts, middle) in zip(fetch, read):
                g, c, p, lo_rank, hi_rank, frac = item[:6]
                values = ends.with_middle(middle)
                result[(g, c, p)] = _interpolate(values[lo_rank - below], values[hi_rank - below], frac)
        retry = []
        if missed:
            # A bracket missed: widen it with a fresh sketch pass over the columns concerned.
            width *= 16.0
            retry += _widen(base, group_col, missed, width, accuracy)
        if narrow:
            narrowed = _narrow(base, group_col, narrow, accuracy)
            for (old, _b, _i), new in zip(narrow, narrowed):
                if old[6:8] == new[6:8]:
                    # No progress (a hot value fills the bracket): its distinct values are few.
                    stuck.add(old[:3])
            retry += narrowed
        pending = retry
    if pending:
        raise RuntimeError("exact quantile bracket did not converge")
    return result, (first_rows[0] if first_rows and not group_col else None)


def _in_group(group_col: str | None, g) -> Column:
    if group_col is None:
        return F.lit(True)
    return (F.col(group_col) == F.lit(g)) if g is not None else F.col(group_col).isNull()


def _inside(item: tuple, group_col: str | None, open_ends: bool = False) -> Column:
    """Rows of the item's group whose value lies within its bracket, bounds included unless
    ``open_ends``."""
    g, c, _p, _lo, _hi, _frac, lower, upper, _n = item
    v = _col(c)
    cond = _in_group(group_col, g) & v.isNotNull()
    if lower is not None:
        cond = cond & ((v > F.lit(lower)) if open_ends else (v >= F.lit(lower)))
    if upper is not None:
        cond = cond & ((v < F.lit(upper)) if open_ends else (v <= F.lit(upper)))
    return cond


def _read_brackets(base: DataFrame, group_col: str | None, items: list, with_values: list) -> list:
    """For every item: the values below its bracket, inside it, and equal to each of its two bounds;
    then, where ``with_values`` says so, the values strictly inside as sorted (value, count) runs.

    Each task compares one batch at a time with all brackets and emits four counts per bracket and
    its distinct values, so a value repeated by a third of the rows stays one pair. The driver
    receives at most ``MAX_BRACKET_ROWS`` pairs per bracket.
    """
    columns = list(dict.fromkeys(item[1] for item in items))
    col_index = {c: i for i, c in enumerate(columns)}
    plan = []
    for (g, c, _p, _lo, _hi, _frac, lower, upper, _n), wanted in zip(items, with_values, strict=True):
        plan.append((g, col_index[c], -math.inf if lower is None else float(lower), math.inf if upper is None else float(upper), wanted))
    grouped = group_col is not None

    def read(batches):
        import numpy as np
        import pandas as pd

        totals = np.zeros((len(plan), 4), dtype="int64")
        for pdf in batches:
            values = pdf.iloc[:, 1 if grouped else 0 :].to_numpy(dtype="float64", na_value=np.nan)
            group = pdf.iloc[:, 0] if grouped else None
            masks: dict = {}
            owners, keys, counts = [], [], []
            for j, (g, ci, lo, hi, wanted) in enumerate(plan):
                v = values[:, ci]
                if grouped:
                    if g not in masks:
                        masks[g] = (group.isna() if g is None else (group == g)).to_numpy(dtype=bool, na_value=False)
                    v = v[masks[g]]
                inside = v[(v >= lo) & (v <= hi)]
                totals[j] += [np.count_nonzero(v < lo), inside.size, np.count_nonzero(inside == lo), np.count_nonzero(inside == hi)]
                if wanted:
                    found, n = np.unique(inside[(inside > lo) & (inside < hi)], return_counts=True)
                    owners.append(np.full(found.size, j))
                    keys.append(found)
                    counts.append(n)
            if owners:
                pairs = {"item": np.concatenate(owners).astype("int32"), "count": np.int32(-1), "key": np.concatenate(keys), "k": np.concatenate(counts).astype("int64")}
                yield pd.DataFrame(pairs)
        item, count = np.indices(totals.shape, dtype="int32")
        yield pd.DataFrame({"item": item.ravel(), "count": count.ravel(), "key": 0.0, "k": totals.ravel()})

    selected = base.select(*([group_col] if grouped else []), *[_col(c) for c in columns])
    rows = selected.mapInPandas(read, "item int, count int, key double, k long").groupBy("item", "count", "key").agg(F.sum("k").alias("k")).collect()
    counted = [[0, 0, 0, 0] for _ in items]
    runs: list = [[] for _ in items]
    for item, count, key, k in rows:
        if count < 0:
            runs[item].append((key, k))
        else:
            counted[item][count] = k
    return [(*own, _RunLengthValues(sorted(found)) if wanted else None) for own, found, wanted in zip(counted, runs, with_values, strict=True)]


class _EndValues:
    """A bracket's rows seen as: copies of the lower bound, a middle, copies of the upper bound.

    Ranks (counted from the bracket's first row) that fall on a bound need no fetch; a hot
    value sitting on a bound (a column that is mostly zero) is then never read row by row.
    """

    def __init__(self, lower, at_lower: int, upper, at_upper: int, inside: int):
        self.lower, self.at_lower, self.upper, self.at_upper = lower, at_lower, upper, at_upper
        self.inside = inside
        self.middle = inside - at_lower - at_upper

    def covers(self, rank: int) -> bool:
        return rank < self.at_lower or rank >= self.inside - self.at_upper

    def value(self, rank: int) -> float:
        return self.lower if rank < self.at_lower else self.upper

    def with_middle(self, middle: "_RunLengthValues") -> "_RunLengthValues":
        runs = ([(self.lower, self.at_lower)] if self.at_lower else []) + middle.runs + ([(self.upper, self.at_upper)] if self.at_upper else [])
        return _RunLengthValues(runs)


def _narrow(base: DataFrame, group_col: str | None, items: list, accuracy: int) -> list:
    """Shrink brackets that hold too many rows with a sketch of the values inside them.

    The wanted ranks, taken relative to the bracket, are bracketed again by a sketch over the
    bracket's rows only, so each pass shrinks the bracket by about ``accuracy / 4``.
    """
    width = 2.0 / accuracy
    aggs = []
    for j, (item, below, inside) in enumerate(items):
        _g, c, _p, lo_rank, hi_rank, _frac, _lower, _upper, _n = item
        p_lo = (lo_rank - below) / max(inside - 1, 1)
        p_hi = (hi_rank - below) / max(inside - 1, 1)
        probs = [max(0.0, p_lo - width), min(1.0, p_hi + width)]
        aggs.append(F.percentile_approx(F.when(_inside(item, group_col), _col(c)), probs, accuracy).alias(f"a{j}"))
    row = base.agg(*aggs).collect()[0]
    out = []
    for j, (item, below, inside) in enumerate(items):
        g, c, p, lo_rank, hi_rank, frac, lower, upper, n = item
        lo_v, hi_v = row[f"a{j}"]
        p_lo = (lo_rank - below) / max(inside - 1, 1)
        p_hi = (hi_rank - below) / max(inside - 1, 1)
        new_lower = lower if p_lo - width <= 0.0 else lo_v
        new_upper = upper if p_hi + width >= 1.0 else hi_v
        out.append((g, c, p, lo_rank, hi_rank, frac, new_lower, new_upper, n))
    return out


def _widen(base: DataFrame, group_col: str | None, items: list, width: float, accuracy: int) -> list:
    cols = sorted({it[1] for it in items})
    qs = sorted({min(1.0, max(0.0, it[2] + s * width)) for it in items for s in (-1.0, 1.0)})
    grouped = base.groupBy(group_col) if group_col else base.groupBy()
    rows = grouped.agg(*[F.percentile_approx(_col(c), qs, accuracy).alias(f"a{i}") for i, c in enumerate(cols)]).collect()
    approx = {}
    for row in rows:
        g = row[group_col] if group_col else None
        for i, c in enumerate(cols):
            approx[(g, c)] = dict(zip(qs, row[f"a{i}"] or []))
    out = []
    for g, c, p, lo_rank, hi_rank, frac, _lower, _upper, n in items:
        a = approx[(g, c)]
        lower = None if p - width <= 0.0 or width > 0.25 else a[min(1.0, max(0.0, p - width))]
        upper = None if p + width >= 1.0 or width > 0.25 else a[min(1.0, max(0.0, p + width))]
        out.append((g, c, p, lo_rank, hi_rank, frac, lower, upper, n))
    return out


class _RunLengthValues:
    """Sorted values stored as (value, count) runs, indexable by rank."""

    def __init__(self, runs: list):
        self.runs = runs
        self.ends = []
        total = 0
        for _v, k in runs:
            total += k
            self.ends.append(total)

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def __getitem__(self, rank: int) -> float:
        import bisect

        return self.runs[bisect.bisect_right(self.ends, rank)][0]


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> dict:
    """``{column: {p: value}}`` for an ungrouped table."""
    flat = exact_quantiles(df, columns, probs, accuracy=accuracy)
    out: dict = {c: {} for c in columns}
    for (_g, c, p), v in flat.items():
        out[c][p] = v
    return out


def medians(df: DataFrame, columns: Sequence[str]) -> dict:
    q = column_quantiles(df, columns, [0.5])
    return {c: q[c][0.5] for c in columns}


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], rank_error: float = 0.001) -> dict:
    """One-pass approximate quantiles with the given relative rank error: ``{column: {p: value}}``."""
    accuracy = int(math.ceil(1.0 / rank_error))
    row = df.agg(*[F.percentile_approx(_col(c).cast("double"), list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(columns)]).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        values = row[f"q{i}"]
        out[c] = {p: (values[k] if values else None) for k, p in enumerate(probs)}
    return out


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict]:
    """Total rows and null count per column, in one job."""
    columns = list(columns if columns is not None else df.columns)
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(_col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]).collect()[0]
    return row["__rows"], {c: row[f"n{i}"] for i, c in enumerate(columns)}


def unpivot_strings(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Long form (ids..., column, value) of several string columns; nulls are kept."""
    return df.unpivot(list(id_cols), list(columns), "column", "value")


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n) for every non-null value of every listed string column.

    One shuffle for all columns; partial aggregation collapses hot values (one title held
    by a third of the rows) before the shuffle.
    """
    long = unpivot_strings(df.select(*[_col(c).cast("string").alias(c) for c in columns]), columns)
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def category_modes(counts: DataFrame) -> DataFrame:
    """(column, mode, mode_n): the value with most rows, ties to the smallest value in binary order."""
    return counts.groupBy("column").agg(
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("mode"),
        F.max("n").alias("mode_n"),
    )
