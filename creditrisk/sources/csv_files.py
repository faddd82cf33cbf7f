"""Reading folders of CSV files whose quoted fields may hold line breaks.

Spark's own reader takes such a file as a whole, in one task. Here each file is read in splits.
Whether a split begins inside a quoted field follows from the number of quote characters before
it, which one light pass counts. Each task then joins the lines of its records; only a record
that crosses from one split to the next, at most one per split, is put together afterwards. An
unmatched quote makes everything up to the next quote one record: its fields are counted piece by
piece, and it is rejected without being gathered.

Fields are matched by the names in each file's header, so files may order them differently. A
column that a file lacks is null there, and others that it has are left out.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditrisk.session import ship_package
from creditrisk.sources.extracts import comma_count, typed_fields
from creditrisk.sources.sinks import materialise

#: Most different headers in one folder.
MAX_HEADERS = 100
#: Characters kept of a rejected record.
SHOWN = 1000
_ASSEMBLED = "file long, split long, text string, whole_start boolean, closed boolean, header boolean"


class HeaderError(ValueError):
    """The files' headers don't fit the wanted columns."""


class _Assembler:
    """Joins the lines of one task, in file order, to records and to the pieces of records that cross splits."""

    def __init__(self) -> None:
        self.split = None  # (file, split) being read
        self.pending: list[pa.Array] = []  # lines of a record that isn't closed yet
        self.from_start = self.inside = self.header = False

    def lines(self, split: tuple[int, int], begins_inside: bool, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        if split != self.split:
            yield from self.finish()
            self.split, self.inside, self.from_start, self.header = split, begins_inside, False, split[1] == 0
        quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + self.inside
        inside_before = np.concatenate([[self.inside], quotes[:-1] % 2 == 1])
        starts = np.flatnonzero(~inside_before)
        self.inside = bool(quotes[-1] % 2)
        if not len(starts):
            self.pending.append(lines)
            return
        if starts[0] > 0:
            self.pending.append(lines[: starts[0]])
        if self.pending:
            yield self._rows([pa.concat_arrays(self.pending)], closed=True)
        self.pending, self.from_start = [], True
        ends = np.append(starts[1:], len(lines))
        if self.inside:
            self.pending, starts, ends = [lines[starts[-1] :]], starts[:-1], ends[:-1]
        if len(starts):
            offsets = pa.array(np.append(starts, ends[-1]).astype(np.int32))
            yield self._rows(pa.ListArray.from_arrays(offsets, lines), closed=True)

    def finish(self) -> Iterator[pa.RecordBatch]:
        """The record that the split leaves open."""
        if self.pending:
            yield self._rows([pa.concat_arrays(self.pending)], closed=False)
        self.pending = []

    def _rows(self, groups, closed: bool) -> pa.RecordBatch:
        lists = groups if isinstance(groups, pa.ListArray) else pa.ListArray.from_arrays(pa.array([0, len(groups[0])], pa.int32()), groups[0])
        n = len(lists)
        header = np.zeros(n, bool)
        header[0] = self.header
        self.header = False
        columns = [np.full(n, self.split[0]), np.full(n, self.split[1]), pc.binary_join(lists, "\n"), np.full(n, self.from_start), np.full(n, closed), header]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["file", "split", "text", "whole_start", "closed", "header"])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = _Assembler()
    for batch in batches:
        if not batch.num_rows:
            continue
        text, file, split, inside = batch.columns
        keys = np.array([file.to_numpy(), split.to_numpy()])
        cuts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]]))
        for first, stop in zip(cuts[:-1], cuts[1:], strict=True):
            yield from task.lines((int(keys[0, first]), int(keys[1, first])), inside[int(first)].as_py(), text[int(first) : int(stop)])
    yield from task.finish()


def _records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All records and pieces of records under ``path``, and the path of each file."""
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("_metadata.file_path").alias("path")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = materialise(lines.groupBy("file", "split").agg(F.any_value("path").alias("path"), F.sum(quotes).alias("quotes")), "csv-splits")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One row at most for each split of a file that begins inside a quoted field.
    inside = splits.select("file", "split", (F.sum("quotes").over(earlier) % 2 == 1).alias("inside")).where("inside")
    marked = lines.drop("path").join(F.broadcast(inside), ["file", "split"], "left").select("value", "file", "split", F.coalesce("inside", F.lit(False)).alias("inside"))
    return materialise(marked.mapInArrow(_assemble, _ASSEMBLED), "csv-records"), splits.groupBy("file").agg(F.any_value("path").alias("path"))


def _across_splits(pieces: DataFrame, max_fields: int) -> tuple[DataFrame, DataFrame]:
    """Records put together from their pieces, and those that are too wide or never end."""
    order = Window.partitionBy("file").orderBy("split", "whole_start")
    numbered = pieces.withColumn("record", F.sum(F.col("whole_start").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    commas = comma_count(F.when(F.col("whole_start"), F.col("text")).otherwise(F.concat(F.lit('"'), F.col("text"))))
    sizes = numbered.groupBy("file", "record").agg(F.sum(commas).alias("commas"), F.max("closed").alias("closed"))
    fits = F.col("closed") & (F.col("commas") < max_fields)
    parts = F.sort_array(F.collect_list(F.struct("split", "whole_start", "text")))
    whole = numbered.join(sizes.where(fits), ["file", "record"], "left_semi").groupBy("file", "record").agg(parts.alias("parts"))
    joined = whole.select("file", F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"))
    reason = F.when(F.col("closed"), F.concat(F.lit("field_count:"), (F.col("commas") + 1).cast("string"))).otherwise(F.lit("unmatched_quote"))
    first = numbered.where("whole_start").select("file", "record", "text")
    return joined, first.join(sizes.where(~fits).select("file", "record", reason.alias("reason")), ["file", "record"]).drop("record")


def _names(header: str) -> list[str]:
    return next(csv.reader([header.removeprefix("﻿").removesuffix("\r")], strict=True), [])


def read_csv_files(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows of all CSV files under ``path``, and the records that aren't rows.

    A field that is empty or another word for a missing value is null (``extracts.NULL_TOKENS``);
    other text comes back as it stands. Blank lines are skipped. A record with another number
    of fields than its header, or with a number that doesn't parse, is rejected: ``path``,
    ``reason`` and the beginning of its ``text``.
    """
    records, paths = _records(spark, path)
    heads = records.where("header").select("file", "text")
    headers = [r.text for r in heads.select("text").distinct().limit(MAX_HEADERS + 1).collect()]
    if len(headers) > MAX_HEADERS:
        raise HeaderError(f"over {MAX_HEADERS} different headers under {path}")
    layouts = [_names(h) for h in headers]
    for names in layouts:
        if not set(names) & set(schema.names):
            raise HeaderError(f"a header under {path} names none of the wanted columns: {names[:5]}")
    whole = records.where("whole_start AND closed AND NOT header").select("file", "text")
    joined, torn = _across_splits(records.where("NOT (whole_start AND closed)"), max(map(len, layouts), default=0) + 1)
    body = whole.unionByName(joined)
    body = body.withColumn("text", F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))).where("text != ''")
    if len(layouts) > 1:  # one row for each file
        body = body.join(F.broadcast(heads.select("file", F.col("text").alias("of"))), "file")
    rows, rejected = spark.createDataFrame([], schema), [torn]
    for header, names in zip(headers, layouts, strict=True):
        own = body.where(F.col("of") == header).drop("of") if len(layouts) > 1 else body
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        own, fields, reason = typed_fields(own, [(n, types.get(n, "string")) for n in names])
        parsed = own.select("file", "text", reason.alias("reason"), *[fields[n].alias(f"v_{i}") if n in fields else F.lit(None).cast(types[n]).alias(f"v_{i}") for i, n in enumerate(schema.names)])
        rows = rows.unionByName(parsed.where("reason IS NULL").select(*[F.col(f"v_{i}").alias(n) for i, n in enumerate(schema.names)]))
        rejected.append(parsed.where("reason IS NOT NULL").select("file", "text", "reason"))
    bad = rejected[0]
    for more in rejected[1:]:
        bad = bad.unionByName(more)
    return rows, bad.join(F.broadcast(paths), "file").select("path", "reason", F.left("text", F.lit(SHOWN)).alias("text"))
