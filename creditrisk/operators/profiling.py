"""Portfolio profiling: shape, missing values, distributions, outliers, correlations and
default rates by segment.

Charts in a notebook become the tables behind them. Per-column statistics are computed for
all columns in one aggregate job and the small result is turned back into a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditrisk.operators import stats
from creditrisk.operators.ranking import ordered_positions, segment_rows
from creditrisk.sources.tables import NUMERIC_TYPES, numeric_columns, type_name


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _c(name: str):
    return F.col(f"`{name}`")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, lower-case type, row count and column count."""
    n_rows = df.count()
    fields = df.schema.fields
    rows = [(i, f.name, type_name(f.dataType), n_rows, len(fields)) for i, f in enumerate(fields)]
    schema = "position int, column string, data_type string, n_rows bigint, n_columns int"
    return _spark(df).createDataFrame(rows, schema)


def column_kinds(df: DataFrame, key: str = "loan_id", label_source: str = "loan_status") -> DataFrame:
    """Schema-only classification of each column as key, label source, numeric or text."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        if f.name == key:
            kind = "key"
        elif f.name == label_source:
            kind = "label_source"
        elif isinstance(f.dataType, NUMERIC_TYPES):
            kind = "numeric"
        elif isinstance(f.dataType, T.StringType):
            kind = "text"
        else:
            kind = "other"
        rows.append((i, f.name, kind))
    return _spark(df).createDataFrame(rows, "position int, column string, kind string")


def null_shares(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Null share of every column and whether it is strictly above ``threshold``."""
    n, nulls = stats.null_counts(df)
    rows = []
    for c in df.columns:
        share = (nulls[c] / n) if n else None
        rows.append((c, share, bool(share is not None and share > threshold)))
    return _spark(df).createDataFrame(rows, "column string, null_share double, dropped boolean")


def sparse_columns(df: DataFrame, threshold: float = 0.5) -> list[str]:
    """Columns whose null share is strictly above ``threshold``."""
    return [r["column"] for r in null_shares(df, threshold).where("dropped").collect()]


def all_null_columns(df: DataFrame) -> DataFrame:
    cols = numeric_columns(df)
    row = df.agg(*[F.count(_c(c)).alias(f"n{i}") for i, c in enumerate(cols)]).collect()[0]
    rows = [(c, row[f"n{i}"], row[f"n{i}"] == 0) for i, c in enumerate(cols)]
    return _spark(df).createDataFrame(rows, "column string, non_null bigint, all_null boolean")


def missing_profile(df: DataFrame, top: int = 50) -> DataFrame:
    """Columns with missing values, emptiest first (ties by name), as a percentage of rows."""
    n, nulls = stats.null_counts(df)
    pct = [(c, 100.0 * k / n) for c, k in nulls.items() if n and k > 0]
    pct.sort(key=lambda t: (-t[1], t[0]))
    rows = [(i + 1, c, p) for i, (c, p) in enumerate(pct[:top])]
    return _spark(df).createDataFrame(rows, "rank int, column string, missing_pct double")


def missing_mask(df: DataFrame, key: str = "loan_id", top: int = 30, sample_size: int = 100_000, seed: int = 42) -> DataFrame:
    """Null flags of the ``top`` emptiest columns over an exact-size random sample of rows."""
    n, nulls = stats.null_counts(df)
    chosen = sorted(df.columns, key=lambda c: (-(nulls[c] / n if n else 0.0), c))[:top]
    sample = sample_n(df, sample_size, key=key, seed=seed, index_col="_row")
    flags = F.array(*[F.struct(F.lit(c).alias("column"), _c(c).isNull().alias("is_null")) for c in chosen])
    return sample.select((F.col("_row") + 1).alias("sample_row"), F.col(key).cast("long").alias("loan_id"), F.explode(flags).alias("f")).select(
        "sample_row", "loan_id", "f.column", "f.is_null"
    )


def sample_n(df: DataFrame, n: int, key: str = "loan_id", seed: int = 42, index_col: str | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded hash of the key.

    The same seed on the same table gives the same rows whatever the partitioning.
    """
    return segment_rows(df, key, seed, [((), "sample", 0, int(n))], segment_col="_segment", index_col=index_col, sample=True).drop("_segment")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = _c(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    # The moments ride along in the quantiles' first pass: one scan fewer.
    q, row = stats.quantiles_with_aggregates(df, cols, [0.25, 0.5, 0.75], aggs)
    rows = []
    for i, c in enumerate(cols):
        cnt = row[f"n{i}"]
        std = row[f"s{i}"] if cnt >= 2 else None
        if std is not None and math.isnan(std):
            std = None
        rows.append((c, cnt, row[f"m{i}"], std, row[f"lo{i}"], q[c][0.25], q[c][0.5], q[c][0.75], row[f"hi{i}"]))
    schema = "column string, count bigint, mean double, std double, min double, q25 double, median double, q75 double, max double"
    return _spark(df).createDataFrame(rows, schema)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value with share and percentage, ranked by count then value."""
    counts = df.where(_c(column).isNotNull()).groupBy(_c(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # The total is a one-row aggregate, broadcast to every value.
    total = counts.agg(F.sum("n").alias("_total"))
    ranked = rank_by_count(counts, "n", "value", "rank")
    return (
        ranked.crossJoin(F.broadcast(total))
        .withColumn("share", F.col("n") / F.col("_total"))
        .withColumn("pct", F.col("share") * 100.0)
        .select("value", "n", "share", "pct", F.col("rank").cast("int"))
    )


def rank_by_count(counts: DataFrame, count_col: str, value_col: str, rank_col: str) -> DataFrame:
    """Rank rows (one per distinct value) by count descending, ties by value ascending, from 1."""
    return ordered_positions(counts, [F.desc(count_col), F.asc(value_col)], rank_col)


def top_values(df: DataFrame, column: str, k: int = 15) -> DataFrame:
    """The k most common non-null values; ties by value in binary order."""
    counts = df.where(_c(column).isNotNull()).groupBy(_c(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = df.where(_c(column).isNotNull()).count()
    top = counts.orderBy(F.desc("n"), F.asc("value")).limit(k).collect()
    rows = [(i + 1, r["value"], r["n"], r["n"] / total) for i, r in enumerate(top)]
    return _spark(df).createDataFrame(rows, "rank int, value string, n bigint, share double")


def class_balance(df: DataFrame, label_col: str = "is_default") -> DataFrame:
    counts = df.groupBy(F.col(label_col).cast("int").alias(label_col)).agg(F.count(F.lit(1)).alias("loans"))
    rows = counts.collect()
    total = sum(r["loans"] for r in rows)
    out = [(r[label_col], r["loans"], r["loans"] / total) for r in rows]
    return _spark(df).createDataFrame(out, f"{label_col} int, loans bigint, share double")


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the last bin is closed; empty bins kept."""
    v = _c(column).cast("double")
    lim = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).collect()[0]
    spark = _spark(df)
    if lim["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = lim["lo"], lim["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = {r["bin"]: r["n"] for r in df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(i, lo + (i - 1) * width, lo + i * width, counts.get(i, 0)) for i in range(1, bins + 1)]
    return spark.createDataFrame(rows, "bin int, lower double, upper double, n bigint")


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an evenly spaced grid.

    The data is first reduced to (value, count); each grid point is then one sum in a single
    aggregate, so the work is distributed and partially aggregated.
    """
    v = _c(column).cast("double")
    s = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("sd"), F.min(v).alias("lo"), F.max(v).alias("hi")).collect()[0]
    spark = _spark(df)
    schema = "point int, x double, density double"
    n = s["n"]
    if n < 2 or s["sd"] is None or s["sd"] == 0 or math.isnan(s["sd"]):
        return spark.createDataFrame([], schema)
    h = s["sd"] * n ** (-0.2)
    start, stop = s["lo"] - 3 * h, s["hi"] + 3 * h
    counts = df.where(v.isNotNull()).groupBy(v.alias("x")).agg(F.count(F.lit(1)).alias("c"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    step = (stop - start) / (points - 1)
    # Each distinct value contributes to every grid point; partial sums are added per point.
    per_point = (
        counts.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
        .withColumn("gx", F.lit(start) + (F.col("point") - 1) * F.lit(step))
        .groupBy("point")
        .agg(F.sum(F.col("c") * F.exp(-F.pow((F.col("gx") - F.col("x")) / F.lit(h), 2) / 2.0)).alias("s"))
    )
    return per_point.select(
        F.col("point").cast("int"), (F.lit(start) + (F.col("point") - 1) * F.lit(step)).alias("x"), (F.col("s") * F.lit(norm)).alias("density")
    )


def default_rate_by_grade(df: DataFrame, grade_col: str = "grade", label_col: str = "is_default", base_grade: str = "A") -> DataFrame:
    """Loans, defaults and default rate per grade, and each rate relative to the base grade's."""
    per_grade = (
        df.where(F.col(grade_col).isNotNull())
        .groupBy(F.col(grade_col).alias("grade"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(F.col(label_col)).cast("long").alias("defaults"))
        .withColumn("default_rate", F.col("defaults") / F.col("loans"))
    )
    # The per-grade table has one row per grade, so a window over all of it is cheap.
    base = F.max(F.when(F.col("grade") == F.lit(base_grade), F.col("default_rate"))).over(Window.partitionBy(F.lit(1)))
    return per_grade.withColumn("ratio_to_a", F.try_divide(F.col("default_rate"), F.nullif(base, F.lit(0.0)))).select(
        "grade", "loans", "defaults", "default_rate", "ratio_to_a"
    )


def default_rate_by_year(df: DataFrame, date_col: str = "issue_d", label_col: str = "is_default", date_format: str = "MMM-yyyy") -> DataFrame:
    """Loans, defaults and default rate per issue year, parsed from month-year text.

    Dates that do not parse form one row with a NULL year, so the rows still add up to the
    whole table. The grouping is partially aggregated: one row per year leaves each task.
    """
    year = F.year(F.try_to_timestamp(F.col(date_col), F.lit(date_format)))
    return (
        df.groupBy(year.alias("issue_year"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(F.col(label_col)).cast("long").alias("defaults"))
        .withColumn("default_rate", F.col("defaults") / F.col("loans"))
        .select(F.col("issue_year").cast("int"), "loans", "defaults", "default_rate")
    )


def default_rate_by_category(
    df: DataFrame, features: Sequence[str], label_col: str = "is_default", min_count: int = 1000, key_ordered: Sequence[str] = ("grade", "sub_grade")
) -> DataFrame:
    """Default percentage per category with at least ``min_count`` rows, ranked per feature."""
    long = df.select(F.col(label_col).cast("double").alias("_y"), *[_c(f).cast("string").alias(f) for f in features]).unpivot(
        ["_y"], list(features), "feature", "category"
    )
    agg = (
        long.where(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(F.count(F.lit(1)).alias("loans"), (F.avg("_y") * 100.0).alias("default_pct"))
        .where(F.col("loans") >= min_count)
    )
    by_key = F.col("feature").isin(*key_ordered)
    order = Window.partitionBy("feature").orderBy(
        F.when(by_key, F.col("category")).asc_nulls_last(), F.when(~by_key, F.col("default_pct")).desc_nulls_last(), F.col("category").asc()
    )
    # Partitioned by feature over the per-category table, which has one row per category.
    return agg.withColumn("rank", F.row_number().over(order).cast("int")).select("feature", "category", "loans", "default_pct", "rank")


def box_stats(df: DataFrame, columns: Sequence[str], group_col: str | None = None, with_outliers: bool = True) -> list[dict]:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per column.

    Returns one dict per (group, column). Two jobs for all columns: quantiles, then whiskers
    and counts in one aggregate.
    """
    q = stats.exact_quantiles(df, columns, [0.25, 0.5, 0.75], group_col=group_col)
    groups = sorted({k[0] for k in q}, key=lambda g: (g is None, g))
    aggs, meta = [], []
    for g in groups:
        in_g = F.lit(True) if group_col is None else (F.col(group_col) == F.lit(g))
        for c in columns:
            q1, med, q3 = q[(g, c, 0.25)], q[(g, c, 0.5)], q[(g, c, 0.75)]
            j = len(meta)
            meta.append((g, c, q1, med, q3))
            if q1 is None:
                continue
            iqr = q3 - q1
            lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
            v = _c(c).cast("double")
            aggs += [
                F.min(F.when(in_g & (v >= F.lit(lo_f)), v)).alias(f"wl{j}"),
                F.max(F.when(in_g & (v <= F.lit(hi_f)), v)).alias(f"wh{j}"),
                F.count_if(in_g & (v < F.lit(lo_f))).alias(f"nl{j}"),
                F.count_if(in_g & (v > F.lit(hi_f))).alias(f"nh{j}"),
            ]
    row = df.agg(*aggs).collect()[0] if aggs else None
    out = []
    for j, (g, c, q1, med, q3) in enumerate(meta):
        if q1 is None:
            out.append(dict(group=g, column=c, q1=None, median=None, q3=None, iqr=None, whisker_low=None, whisker_high=None, n_low=0, n_high=0))
            continue
        out.append(
            dict(
                group=g, column=c, q1=q1, median=med, q3=q3, iqr=q3 - q1,
                whisker_low=row[f"wl{j}"], whisker_high=row[f"wh{j}"], n_low=row[f"nl{j}"], n_high=row[f"nh{j}"],
            )
        )
    return out


def upper_fence_outliers(df: DataFrame, column: str, key: str = "loan_id") -> DataFrame:
    """Rows strictly above Q3 + 1.5 IQR of ``column`` (upper side only)."""
    q = stats.column_quantiles(df, [column], [0.25, 0.75])[column]
    if q[0.25] is None:
        return _spark(df).createDataFrame([], f"{key} bigint, {column} double, fence double")
    fence = q[0.75] + 1.5 * (q[0.75] - q[0.25])
    v = _c(column).cast("double")
    return df.where(v > F.lit(fence)).select(F.col(key), v.alias(column), F.lit(fence).alias("fence"))


def outlier_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    q = stats.column_quantiles(df, columns, [0.25, 0.75, 0.99])
    aggs = [F.count(F.lit(1)).alias("rows")]
    fences = {}
    for i, c in enumerate(columns):
        v = _c(c).cast("double")
        if q[c][0.25] is None:
            fences[c] = None
            aggs += [F.lit(0).alias(f"n{i}"), F.max(v).alias(f"mx{i}")]
            continue
        fences[c] = q[c][0.75] + 1.5 * (q[c][0.75] - q[c][0.25])
        aggs += [F.count_if(v > F.lit(fences[c])).alias(f"n{i}"), F.max(v).alias(f"mx{i}")]
    row = df.agg(*aggs).collect()[0]
    rows = []
    for i, c in enumerate(columns):
        n_out = row[f"n{i}"]
        rows.append((c, fences[c], n_out, 100.0 * n_out / row["rows"] if row["rows"] else None, row[f"mx{i}"], q[c][0.99]))
    return _spark(df).createDataFrame(rows, "column string, fence double, n_outliers bigint, outlier_pct double, max double, p99 double")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over the rows where both are present.

    Each task reduces its rows to pairwise co-moments with a few matrix products (count,
    sums, sums of squares and cross products over the rows where both columns are present,
    on values shifted by the column mean for accuracy). A ``groupBy`` over the pair adds the
    per-task moments up. A constant column or fewer than two rows gives NULL.
    """
    cols = list(columns)
    k = len(cols)
    spark = _spark(df)
    schema = "feature_a string, feature_b string, n_pairs bigint, corr double"
    if k == 0:
        return spark.createDataFrame([], schema)
    mean_row = df.agg(*[F.avg(_c(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    shift = [float(mean_row[f"m{i}"]) if mean_row[f"m{i}"] is not None else 0.0 for i in range(k)]

    def moments(batches):
        import numpy as np
        import pandas as pd

        shape = (k, k)
        n = np.zeros(shape)
        sa = np.zeros(shape)
        saa = np.zeros(shape)
        sab = np.zeros(shape)
        shifts = np.asarray(shift, dtype="float64")
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shifts
            present = ~np.isnan(x)
            xz = np.where(present, x, 0.0)
            m = present.astype("float64")
            n += m.T @ m
            sa += xz.T @ m
            saa += (xz * xz).T @ m
            sab += xz.T @ xz
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame(
            {
                "a": a_idx.ravel().astype("int32"),
                "b": b_idx.ravel().astype("int32"),
                "n": n.ravel(),
                "sa": sa.ravel(),
                "sb": sa.T.ravel(),
                "saa": saa.ravel(),
                "sbb": saa.T.ravel(),
                "sab": sab.ravel(),
            }
        )

    part_schema = "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double"
    numeric = df.select(*[_c(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    summed = numeric.mapInPandas(moments, part_schema).groupBy("a", "b").agg(*[F.sum(x).alias(x) for x in ("n", "sa", "sb", "saa", "sbb", "sab")])
    names = F.array(*[F.lit(c) for c in cols])
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    # Values were shifted close to zero, so what a constant column leaves is rounding of its sums.
    flat = (sxx <= F.lit(1e-12) * F.col("saa")) | (syy <= F.lit(1e-12) * F.col("sbb"))
    corr = F.when((n < 2) | flat, F.lit(None).cast("double")).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
    return summed.select(
        F.element_at(names, F.col("a") + 1).alias("feature_a"),
        F.element_at(names, F.col("b") + 1).alias("feature_b"),
        n.cast("long").alias("n_pairs"),
        corr.alias("corr"),
    )


def correlated_pairs(matrix: DataFrame, column_order: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Unordered pairs of distinct columns with |corr| above ``threshold``, strongest positive first."""
    pos = {c: i for i, c in enumerate(column_order)}
    rows = [r for r in matrix.collect() if r["feature_a"] != r["feature_b"] and r["corr"] is not None and abs(r["corr"]) > threshold]
    rows = [r for r in rows if pos[r["feature_a"]] < pos[r["feature_b"]]]
    rows.sort(key=lambda r: (-r["corr"], pos[r["feature_a"]], pos[r["feature_b"]]))
    out = [(i + 1, r["feature_a"], r["feature_b"], r["corr"]) for i, r in enumerate(rows)]
    return matrix.sparkSession.createDataFrame(out, "rank int, feature_a string, feature_b string, corr double")


def redundant_columns(df: DataFrame, columns: Sequence[str], threshold: float = 0.8) -> list[tuple]:
    """(kept, repeats, corr) for each of ``columns``, judged in that order.

    A column goes when it has one value only, or when its correlation with an earlier one that
    stays exceeds ``threshold`` in absolute value. ``repeats`` names the strongest such column.
    """
    ends = df.agg(*[e for i, c in enumerate(columns) for e in (F.min(_c(c)).alias(f"lo{i}"), F.max(_c(c)).alias(f"hi{i}"))]).first()
    corr = {(r["feature_a"], r["feature_b"]): r["corr"] or 0.0 for r in correlation_matrix(df, columns).collect()}
    kept: list[str] = []
    found = []
    for i, c in enumerate(columns):
        if ends[f"lo{i}"] == ends[f"hi{i}"]:
            found.append((False, None, None))
            continue
        nearest = max(kept, key=lambda k: abs(corr[c, k]), default=None)
        if nearest is not None and abs(corr[c, nearest]) > threshold:
            found.append((False, nearest, corr[c, nearest]))
        else:
            kept.append(c)
            found.append((True, None, None))
    return found


def category_domain(df: DataFrame, features: Sequence[str], grade_col: str = "grade", sub_grade_col: str = "sub_grade") -> DataFrame:
    """The choices a form offers: sorted distinct values per feature, and the sub-grades of each grade."""
    counts = stats.category_counts(df, list(dict.fromkeys([*features, grade_col, sub_grade_col])))
    plain = (
        counts.where(F.col("column").isin(*features))
        .select(F.col("column").alias("feature"), F.lit(None).cast("string").alias("parent"), "value")
    )
    grades = counts.where(F.col("column") == grade_col).select(F.col("value").alias("parent"))
    subs = counts.where(F.col("column") == sub_grade_col).select(F.col("value").alias("sub"))
    # Equi-join on every prefix of a sub-grade instead of a non-equi "starts with" join.
    prefixes = subs.withColumn("parent", F.explode(F.transform(F.sequence(F.lit(1), F.length("sub")), lambda k: F.substring("sub", 1, k))))
    matched = grades.join(prefixes, "parent", "inner")
    # Grades with no sub-grade of their own list every sub-grade; there are few distinct grades.
    unmatched = [r["parent"] for r in grades.join(matched.select("parent").distinct(), "parent", "left_anti").collect()]
    parts = [matched.select("parent", "sub")]
    if unmatched:
        parts.append(subs.select(F.explode(F.array(*[F.lit(g) for g in unmatched])).alias("parent"), "sub"))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    nested = both.select(F.lit(sub_grade_col).alias("feature"), "parent", F.col("sub").alias("value"))
    placed = ordered_positions(plain.unionByName(nested), [F.asc("value")], "position", within=["feature", "parent"])
    return placed.select("feature", "parent", "value", F.col("position").cast("int").alias("position"))


def approx_medians(df: DataFrame, columns: Sequence[str], rank_error: float = 0.001) -> DataFrame:
    q = stats.approx_quantiles(df, columns, [0.5], rank_error=rank_error)
    row = df.agg(*[F.count(_c(c)).alias(f"n{i}") for i, c in enumerate(columns)]).collect()[0]
    rows = [(c, row[f"n{i}"], q[c][0.5] if row[f"n{i}"] else None) for i, c in enumerate(columns)]
    return _spark(df).createDataFrame(rows, "column string, n bigint, median double")


def approx_clip_limits(df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99, rank_error: float = 0.001) -> DataFrame:
    q = stats.approx_quantiles(df, columns, [lower, upper], rank_error=rank_error)
    rows = [(c, q[c][lower], q[c][upper]) for c in columns]
    return _spark(df).createDataFrame(rows, "feature string, lower double, upper double")


def variances(df: DataFrame, columns: Sequence[str], sample: bool) -> dict:
    fn = F.var_samp if sample else F.var_pop
    row = df.agg(*[fn(_c(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)]).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        v = row[f"v{i}"]
        out[c] = None if v is None or math.isnan(v) else v
    return out


def code_variances(table: DataFrame, columns: Sequence[str], sample: bool) -> dict:
    """``variances`` of columns encoded with ``table`` (column, value, n, code), in which ``n`` rows have each value."""
    means = table.groupBy("column").agg((F.sum(F.col("n") * F.col("code")) / F.sum("n")).alias("mean"))
    # One row per column.
    spread = table.join(F.broadcast(means), "column").groupBy("column").agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("code") - F.col("mean")) ** 2).alias("m2"))
    found = {r["column"]: (r["n"] - sample, r["m2"]) for r in spread.collect()}
    return {c: found[c][1] / found[c][0] if c in found and found[c][0] else None for c in columns}


def variance_filter_sample(df: DataFrame, columns: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """Sample variance per column; ``dropped`` when strictly below the threshold (null is kept)."""
    v = variances(df, columns, sample=True)
    rows = [(c, v[c], bool(v[c] is not None and v[c] < threshold)) for c in columns]
    return _spark(df).createDataFrame(rows, "column string, variance double, dropped boolean")


def variance_filter_population(df: DataFrame, columns: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """Population variance per column; ``kept`` when strictly above the threshold."""
    v = variances(df, columns, sample=False)
    rows = [(c, v[c], bool(v[c] is not None and v[c] > threshold)) for c in columns]
    return _spark(df).createDataFrame(rows, "column string, variance double, kept boolean")


def trim_upper_quantile(df: DataFrame, column: str, p: float = 0.99) -> tuple[DataFrame, float | None]:
    """Rows whose value is strictly below the column's p-quantile (nulls go), and that quantile."""
    cut = stats.column_quantiles(df, [column], [p])[column][p]
    if cut is None:
        return df.where(F.lit(False)), None
    return df.where(_c(column) < F.lit(cut)), cut


def min_support_filter(df: DataFrame, column: str, min_count: int = 1000) -> DataFrame:
    """Rows whose value of ``column`` occurs at least ``min_count`` times, with that count."""
    counts = df.where(_c(column).isNotNull()).groupBy(_c(column).alias(column)).agg(F.count(F.lit(1)).alias(f"{column}_count"))
    kept = counts.where(F.col(f"{column}_count") >= min_count)
    # Values with at least min_count rows number at most rows / min_count; the planner picks
    # a broadcast when that is small.
    return df.join(kept, on=column, how="inner")
