"""Fitted cleaning and encoding steps.

Each step has a fit (one aggregate job for all columns, result held as small driver-side
state or as a long dictionary table) and a transform (one projection, plus joins for large
dictionaries). Fitted state is plain data, so it can be stored in a bundle and applied to
new rows unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditrisk.functions.columns import emp_length_code, grade_code, string_lookup, sub_grade_code
from creditrisk.operators import stats

# Most entries of a column's dictionary that are inlined as a map literal: all of a small one,
# else the values that more than one in this many rows hold. The others are joined.
MAP_LITERAL_LIMIT = 2_000
UNKNOWN = "Unknown"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict:
    return stats.medians(df, list(columns)) if columns else {}


def apply_fill(df: DataFrame, fills: dict, cast: str | None = None) -> DataFrame:
    """Replace nulls by the fitted value of each column (other columns pass through)."""
    out = []
    for name in df.columns:
        if name in fills:
            v = _c(name).cast(cast) if cast else _c(name)
            fill = fills[name]
            filler = F.lit(fill).cast(cast or df.schema[name].dataType)
            out.append((F.coalesce(v, filler) if fill is not None else v).alias(name))
        else:
            out.append(_c(name))
    return df.select(*out)


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value per column (ties: smallest in binary order); 'Unknown' if none."""
    if not columns:
        return {}
    return modes_from_counts(stats.category_counts(df, columns), columns)[0]


def modes_from_counts(counts: DataFrame, columns: Sequence[str]) -> tuple[dict, dict]:
    """Modes (``UNKNOWN`` for a column with no value) and their row counts from a
    (column, value, n) table."""
    found = {r["column"]: (r["mode"], r["mode_n"]) for r in stats.category_modes(counts).collect()}
    modes = {c: found[c][0] if c in found else UNKNOWN for c in columns}
    mode_n = {c: found[c][1] if c in found else 0 for c in columns}
    return modes, mode_n


def fit_clip_limits(df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99) -> dict:
    q = stats.column_quantiles(df, list(columns), [lower, upper])
    return {c: (q[c][lower], q[c][upper]) for c in columns}


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip to [lower, upper]; NULL stays NULL (``least/greatest`` would not keep it)."""
    if lower is None or upper is None:
        return value
    return F.when(value < F.lit(lower), F.lit(lower)).when(value > F.lit(upper), F.lit(upper)).otherwise(value)


def apply_clip(df: DataFrame, limits: dict) -> DataFrame:
    return df.select(*[(clip(_c(n).cast("double"), *limits[n]).alias(n) if n in limits else _c(n)) for n in df.columns])


def apply_fixed_ordinals(df: DataFrame, grade: str = "grade", sub_grade: str = "sub_grade", emp_length: str = "emp_length") -> DataFrame:
    fns = {grade: grade_code, sub_grade: sub_grade_code, emp_length: emp_length_code}
    return df.select(*[(fns[n](_c(n)).alias(n) if n in fns else _c(n)) for n in df.columns])


def learned_rank_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, code): zero-based rank of each distinct non-null value in binary order."""
    distinct = stats.unpivot_strings(df.select(*[_c(c).cast("string").alias(c) for c in columns]), columns).where(F.col("value").isNotNull()).distinct()
    # Partitioned by column over the distinct values of each column.
    return distinct.withColumn("code", (F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1).cast("double"))


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n, code): each non-null value's share of the column's non-null rows."""
    counts = stats.category_counts(df, columns)
    totals = counts.groupBy("column").agg(F.sum("n").alias("_total"))
    # One row per column.
    return counts.join(F.broadcast(totals), "column").withColumn("code", F.col("n") / F.col("_total")).drop("_total")


def imputed_frequency_table(counts: DataFrame, columns: Sequence[str], modes: dict, nulls: dict, n_rows: int) -> DataFrame:
    """(column, value, n, code) of the columns after mode imputation, from the counts before it.

    Imputation turns every null into the mode, so the mode gains the column's null count and
    every share is over all rows; a column with no value at all becomes ``UNKNOWN`` for every
    row. This saves a second counting pass over the imputed table.
    """
    columns = list(columns)
    spark = counts.sparkSession
    null_of = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(int(nulls[c])))])
    mode_of = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(modes[c]))])
    table = counts.where(F.col("column").isin(*columns)).withColumn(
        "n", F.col("n") + F.when(F.col("value") == F.element_at(mode_of, F.col("column")), F.element_at(null_of, F.col("column"))).otherwise(F.lit(0))
    )
    present = {r["column"] for r in table.select("column").distinct().collect()}
    empty = [(c, UNKNOWN, int(n_rows)) for c in columns if c not in present and n_rows]
    if empty:
        table = table.unionByName(spark.createDataFrame(empty, "column string, value string, n bigint"))
    return table.withColumn("code", F.col("n") / F.lit(float(n_rows)))


def _dictionary_sizes(table: DataFrame) -> dict:
    return {r["column"]: r["k"] for r in table.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}


def apply_dictionary(df: DataFrame, table: DataFrame, columns: Sequence[str], default: dict | None = None) -> DataFrame:
    """Replace each listed column by the ``code`` its value has in ``table`` (column, value, code).

    Values missing from the dictionary (and nulls) take ``default[column]``, else NULL. Small
    dictionaries become map literals. Of a larger one, whose codes are shares, the few frequent
    values do; the rest is joined, and there no value holds many rows. Rows that need no join
    get a key of their own from the first column, so they don't meet in one task either.
    """
    default = default or {}
    sizes = _dictionary_sizes(table)
    large = [c for c in columns if sizes.get(c, 0) > MAP_LITERAL_LIMIT]
    frequent = F.col("code") > 1 / MAP_LITERAL_LIMIT
    literal_maps: dict = {c: {} for c in columns}
    for r in table.where(F.col("column").isin(*columns) & (~F.col("column").isin(*large) | frequent)).select("column", "value", "code").collect():
        literal_maps[r["column"]][r["value"]] = r["code"]
    inlined = {c: string_lookup(m, _c(c)) if m else F.lit(None).cast("double") for c, m in literal_maps.items()}
    out, own = df, F.xxhash64(_c(df.columns[0])).cast("string")
    for c in large:
        rest = table.where((F.col("column") == F.lit(c)) & ~frequent).select(F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__code_{c}"))
        out = out.withColumn(f"__known_{c}", inlined[c])
        here = F.col(f"__known_{c}").isNotNull() | _c(c).isNull()
        joined = out.join(rest, F.when(here, own).otherwise(_c(c)) == F.col(f"__v_{c}"), "left")
        out = joined.withColumn(f"__code_{c}", F.when(here, F.col(f"__known_{c}")).otherwise(F.col(f"__code_{c}"))).drop(f"__v_{c}", f"__known_{c}")
    cols = []
    for name in df.columns:
        if name not in literal_maps:
            cols.append(_c(name))
            continue
        code = F.col(f"`__code_{name}`") if name in large else inlined[name]
        if default.get(name) is not None:
            code = F.coalesce(code, F.lit(float(default[name])))
        cols.append(code.cast("double").alias(name))
    return out.select(*cols)
