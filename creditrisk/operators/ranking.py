"""Global order without a single-task window.

Exact splits, exact-size samples and rank metrics need a position for every row in some
global order. A window ordered over the whole table (or partitioned by a 0/1 label) runs in
one or two tasks, so every position here is built from two distributed pieces instead:

* rows are grouped into ordered buckets (top bits of a seeded hash, or score ranges taken
  from an approximate quantile sketch); the per-bucket totals form a small table whose
  running sum gives each bucket's offset;
* a window partitioned by bucket adds the position inside the bucket.

Exact copies of a row (equal keys) are first collapsed into one row with a multiplicity,
which partial aggregation does before the shuffle. A key held by a third of the table is then
a single row, and copies are regenerated at the end in chunks spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditrisk.sources.sinks import materialise

HASH_BUCKET_BITS = 12
#: Finer buckets for samples: what is shuffled beyond the sample is one bucket.
SAMPLE_BUCKET_BITS = 16
COPY_CHUNK = 50_000
VALUE_BUCKETS = 256


def collapse_copies(df: DataFrame, key: str, count_col: str = "_copies") -> DataFrame:
    """One row per key with the number of rows that carry it.

    Rows with equal keys must be exact copies. ``any_value`` picks the (identical) content.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.any_value(F.col(c)).alias(c) for c in others], F.count(F.lit(1)).alias(count_col))


def expand_copies(df: DataFrame, count_col: str, index_col: str | None = None, chunk: int = COPY_CHUNK) -> DataFrame:
    """Regenerate ``count_col`` copies of every row, optionally numbering them 0..count-1.

    Rows with more than ``chunk`` copies are first split into chunks and redistributed, so no
    task generates the copies of a hot key alone.
    """
    cnt = F.col(count_col)
    small = df.where(cnt <= chunk).withColumn("_chunk", F.lit(0).cast("long"))
    big = (
        df.where(cnt > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((cnt - 1) / chunk).cast("long"))))
        .repartition("_chunk")
    )
    both = small.unionByName(big)
    size = F.least(F.lit(chunk).cast("long"), cnt - F.col("_chunk") * chunk)
    out = both.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), size - 1)))
    if index_col:
        out = out.withColumn(index_col, F.col("_chunk") * chunk + F.col("_i"))
    return out.drop("_chunk", "_i", count_col)


def seeded_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), key)


def hash_positions(
    df: DataFrame, key: str, seed: int, strata: Sequence[str] = (), weight_col: str | None = None, bits: int = HASH_BUCKET_BITS
) -> DataFrame:
    """Add ``_start``: total weight of rows before this one in seeded-hash order, per stratum.

    The order is (hash of key, key), so it does not depend on partitioning or row order.
    """
    strata = list(strata)
    w = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    h = seeded_hash(F.col(key), seed)
    keyed = df.withColumn("_h", h).withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bits).cast("int")).withColumn("_w", w.cast("long"))
    totals = keyed.groupBy(*strata, "_bucket").agg(F.sum("_w").alias("_bw"))
    # At most (strata values) x 2^bits rows, strata being labels: small by construction, so
    # its running sum is cheap and it can be broadcast.
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_bw").over(Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_bw")
    inner = Window.partitionBy(*strata, "_bucket").orderBy("_h", key).rowsBetween(Window.unboundedPreceding, -1)
    positioned = keyed.withColumn("_inner", F.coalesce(F.sum("_w").over(inner), F.lit(0)))
    return (
        positioned.join(F.broadcast(offsets), on=[*strata, "_bucket"], how="inner")
        .withColumn("_start", F.col("_offset") + F.col("_inner"))
        .drop("_h", "_bucket", "_w", "_offset", "_inner")
    )


def _overlap(start: Column, count: Column, lo: Column, hi: Column) -> Column:
    """Length of [start, start + count) intersected with [lo, hi)."""
    return F.greatest(F.lit(0).cast("long"), F.least(start + count, hi) - F.greatest(start, lo))


def _possible_rows(df: DataFrame, key: str, seed: int, cuts: Sequence[tuple[tuple, str, int, int]], strata: Sequence[str], bits: int) -> DataFrame:
    """The rows of those hash buckets that the cuts can reach, filtered where they are read.

    Counts per bucket, at most 2^bits for each stratum, say where the last wanted row lies.
    """
    bucket = F.shiftrightunsigned(seeded_hash(F.col(key), seed), 64 - bits).cast("int")
    counts: dict[tuple, list] = {}
    for row in df.groupBy(*strata, bucket.alias("_bucket")).count().collect():
        counts.setdefault(tuple(row[s] for s in strata), []).append((row["_bucket"], row["count"]))
    reached = F.lit(False)
    for values, own in counts.items():
        wanted = max((hi for stratum, _segment, _lo, hi in cuts if tuple(stratum) == values), default=0)
        last, before = -1, 0
        for at, count in sorted(own):
            if before < wanted:
                last = at
            before += count
        here = bucket <= last
        for name, value in zip(strata, values, strict=True):
            here = here & (F.col(name) == F.lit(value))
        reached = reached | here
    return df.where(reached)


def ordered_positions(df: DataFrame, by: Sequence[Column], out: str, within: Sequence[str] = ()) -> DataFrame:
    """Add the position ``out`` of every row, from 1, in the order of ``by``, or within each group of columns.

    Rows are dealt to tasks by ranges of that order and numbered there; the sizes of the ranges
    before give the rest. Distinct rows spread evenly, however many share their first columns.
    """
    order = [*map(F.col, within), *by]
    # Stored, so that counting and numbering see the same ranges.
    ranged = materialise(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered-ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    sizes = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranged.withColumn("_inside", inside).join(F.broadcast(sizes), "_range").withColumn(out, F.col("_before") + F.col("_inside"))
    if not within:
        return placed.drop("_range", "_before", "_inside")
    # Structs compare equal where both sides are null.
    placed = placed.withColumn("_group", F.struct(*within))
    firsts = placed.groupBy("_group").agg((F.min(out) - 1).alias("_first"))
    return placed.join(firsts, "_group").withColumn(out, F.col(out) - F.col("_first")).drop("_range", "_before", "_inside", "_group", "_first")


def segment_rows(
    df: DataFrame,
    key: str,
    seed: int,
    cuts: Sequence[tuple[tuple, str, int, int]],
    strata: Sequence[str] = (),
    segment_col: str = "segment",
    index_col: str | None = None,
    sample: bool = False,
) -> DataFrame:
    """Cut each stratum's seeded-hash order into named segments and return every row once,
    with its segment.

    ``cuts`` lists ``(stratum values, segment, lo, hi)`` with row positions, hi exclusive; it
    holds a few entries per stratum and becomes literals. Rows outside every segment are left
    out, which is how exact-size samples are taken. Copies of a key are collapsed first and
    regenerated at the end; ``index_col`` numbers rows within their segment from 0. For a
    ``sample``, rows that it can't hold are filtered before anything is shuffled.
    """
    strata = list(strata)
    if sample:
        df = _possible_rows(df, key, seed, cuts, strata, SAMPLE_BUCKET_BITS)
    collapsed = collapse_copies(df, key, "_m")
    placed = hash_positions(collapsed, key, seed, strata, weight_col="_m")
    start, m = F.col("_start"), F.col("_m")
    options = []
    for values, segment, lo, hi in cuts:
        cond = F.lit(True)
        for col_name, v in zip(strata, values):
            cond = cond & (F.col(col_name) == F.lit(v))
        n = F.when(cond, _overlap(start, m, F.lit(int(lo)), F.lit(int(hi)))).otherwise(F.lit(0).cast("long"))
        options.append(F.struct(F.lit(segment).alias("seg"), n.alias("n"), (F.greatest(start, F.lit(int(lo))) - F.lit(int(lo))).alias("first")))
    counted = (
        placed.withColumn("_opt", F.explode(F.array(*options)))
        .where(F.col("_opt.n") > 0)
        .withColumn(segment_col, F.col("_opt.seg"))
        .withColumn("_n", F.col("_opt.n"))
        .withColumn("_first", F.col("_opt.first"))
        .drop("_opt", "_m", "_start")
    )
    expanded = expand_copies(counted, "_n", index_col="_copy" if index_col else None)
    if index_col:
        expanded = expanded.withColumn(index_col, F.col("_first") + F.col("_copy")).drop("_copy")
    return expanded.drop("_first")


def value_buckets(df: DataFrame, value_col: str, buckets: int = VALUE_BUCKETS) -> list[float]:
    """Ordered bucket edges for ``value_col`` from an approximate quantile sketch."""
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.agg(F.percentile_approx(F.col(value_col).cast("double"), probs, 10 * buckets).alias("q")).collect()[0]["q"] or []
    inner = sorted({float(e) for e in edges if e is not None and not math.isnan(e)})
    return [-math.inf, *(inner or [0.0]), math.inf]


def running_totals_by_value(df: DataFrame, value_col: str, sum_cols: Sequence[str], buckets: int = VALUE_BUCKETS) -> DataFrame:
    """For each row (one per distinct value), add ``<col>_below``: the sum of ``col`` over all
    rows with a smaller value. ``value_col`` must be non-null and distinct per row.
    """
    edges = value_buckets(df, value_col, buckets)
    bucketed = Bucketizer(splits=edges, inputCol=value_col, outputCol="_bucket", handleInvalid="keep").transform(
        df.withColumn(value_col, F.col(value_col).cast("double"))
    )
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    # One row per bucket: a few hundred rows at most.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    inner = Window.partitionBy("_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(F.broadcast(offsets), on="_bucket", how="inner")
    for c in sum_cols:
        out = out.withColumn(f"{c}_below", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inner), F.lit(0)))
    return out.drop("_bucket", *[f"_o_{c}" for c in sum_cols])
