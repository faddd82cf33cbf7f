"""Writing tables, and choosing compact storage types before a write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditrisk.sources.tables import type_name

# Integer storage types in the order tried, with their ranges.
INTEGER_TYPES = (("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2147483648, 2147483647), ("bigint", -(2**63), 2**63 - 1))
FLOAT32_MAX = 3.4028234663852886e38
INTEGER_SOURCE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_SOURCE = (T.FloatType, T.DoubleType)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under the session's checkpoint folder and read it back.

    Fitted dictionaries are read by several jobs (size checks, literal maps, joins); reading
    the written table computes them once and cuts their lineage, and the shared folder
    survives the loss of the executors that computed it.
    """
    from creditrisk.session import output_path

    spark = df.sparkSession
    return spark.read.parquet(write_parquet(df, output_path(spark, name)))


def choose_storage_types(df: DataFrame) -> tuple[DataFrame, dict]:
    """Smallest type per numeric column from the whole table's range, in one aggregate job.

    An integer column takes the first type whose range strictly contains its min and max
    (so 127 needs smallint). A float column becomes float when both ends lie strictly inside
    the float range, or when it has no value; otherwise it stays double.
    Returns a report DataFrame and ``{column: chosen type}``.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, INTEGER_SOURCE + FLOAT_SOURCE)]
    row = df.agg(*[e for i, f in enumerate(fields) for e in (F.min(F.col(f.name)).alias(f"lo{i}"), F.max(F.col(f.name)).alias(f"hi{i}"))]).collect()[0]
    report, casts = [], {}
    for i, f in enumerate(fields):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if isinstance(f.dataType, INTEGER_SOURCE):
            chosen = "bigint"
            if lo is not None:
                for name, tmin, tmax in INTEGER_TYPES:
                    if lo > tmin and hi < tmax:
                        chosen = name
                        break
        else:
            inside = lo is None or (-FLOAT32_MAX < lo < FLOAT32_MAX and -FLOAT32_MAX < hi < FLOAT32_MAX)
            chosen = "float" if inside else "double"
        casts[f.name] = chosen
        report.append((f.name, type_name(f.dataType), None if lo is None else float(lo), None if hi is None else float(hi), chosen))
    schema = "column string, source_type string, min_value double, max_value double, chosen_type string"
    return df.sparkSession.createDataFrame(report, schema), casts
