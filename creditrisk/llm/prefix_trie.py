"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns; the root is the empty one. A turn's digest is mixed
with its place, and a prefix is named by the exclusive or of its turns' digests (128 bits).

Most prefixes belong to one conversation. A count-min sketch of all prefixes is built in the
tasks and sent to all of them. It never counts too few, so an estimate of one proves that no other
conversation has the prefix: those nodes are written where they are. Only prefixes that may be
shared are shuffled and grouped exactly. A sketch holds ``CELLS`` counters a row at most. Beyond
some ten million turns more prefixes are shuffled in vain, with the same result.

Totals over a node's subtree need no walk down the trie. Each node is credited to its smallest
conversation, whose turns run through all nodes above it: running totals back from a
conversation's last turn, summed over the conversations of a node, give the node's total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from creditrisk.operators.joins import split_join
from creditrisk.session import ship_package
from creditrisk.sources.sinks import materialise

#: Most counters in each row of the sketch, and its number of rows.
CELLS = 1 << 23
ROWS = 2
#: Turns of a conversation that one task orders or adds up.
BLOCK = 100_000
WORD = r"[^\x20\x09-\x0D]+"
KEY = ["depth", "a", "b"]
_CHUNK = 1 << 16




def _long_conversations(turns: DataFrame, block: int) -> DataFrame | None:
    """``conv_id`` and ``size`` of those with more than ``block`` rows, at most one for each ``block`` rows."""
    long = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block)
    return None if long.isEmpty() else F.broadcast(materialise(long, "long-conversations"))


def _placed(turns: DataFrame, long: DataFrame | None) -> DataFrame:
    """Number the rows of each conversation from 0 as ``depth``, the head first, and mark the ``last``.

    Long conversations are dealt to tasks by ranges of their order.
    """
    order = [F.col("head").desc(), F.col("turn").asc_nulls_first(), F.col("h").asc(), F.col("i").asc()]
    by_order = Window.partitionBy("conv_id").orderBy(*order)
    depth, last = (F.row_number().over(by_order) - 1).cast("long"), F.lead("head").over(by_order).isNull()
    if long is None:
        return turns.select("*", depth.alias("depth"), last.alias("last"))
    short = turns.join(long, "conv_id", "left_anti").select(*turns.columns, depth.alias("depth"), last.alias("last"))
    ranged = turns.join(long, "conv_id").repartitionByRange("conv_id", *order)
    stored = materialise(ranged.withColumn("range", F.spark_partition_id()), "long-conversation-ranges")
    # One row for each range that a long conversation spreads over.
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("conv_id", "range").count().select("conv_id", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order)) - 1
    placed = stored.withColumn("depth", inside.cast("long")).join(F.broadcast(offsets), ["conv_id", "range"]).withColumn("depth", F.col("depth") + F.col("before"))
    return short.unionByName(placed.withColumn("last", F.col("depth") == F.col("size") - 1).select(*short.columns))


def _running(rows: DataFrame, columns: list[str], total: Callable, add: Callable, long: DataFrame | None, block: int, backwards: bool = False) -> DataFrame:
    """Replace ``columns`` by their totals over the conversation up to each row, or from each row on.

    Long conversations are added up in blocks of turns.
    """
    way = F.desc if backwards else F.asc
    inside = Window.partitionBy("conv_id", "block").orderBy(way("depth")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("block", F.floor(F.col("depth") / block))
    summed = rows.select(*[total(c).over(inside).alias(c) if c in columns else c for c in rows.columns])
    if long is None:
        return summed.drop("block")
    other = Window.partitionBy("conv_id").orderBy(way("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.join(long, "conv_id", "left_semi").groupBy("conv_id", "block").agg(*[total(c).alias(c) for c in columns])
    others = blocks.select("conv_id", "block", *[total(c).over(other).alias(f"other_{c}") for c in columns])
    joined = summed.join(F.broadcast(others), ["conv_id", "block"], "left")
    return joined.select(*[add(F.col(c), F.coalesce(f"other_{c}", F.lit(0))).alias(c) if c in columns else c for c in rows.columns if c != "block"])


def _cells(a: np.ndarray, b: np.ndarray, row: int, cells: int) -> np.ndarray:
    return ((a + np.int64(row) * b) & np.int64(cells - 1)).astype(np.int64)


def _sketch(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Counters of all prefixes, which stop at two: ``ROWS`` rows of ``cells``."""
    chunk = min(_CHUNK, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((ROWS, cells), np.uint8)
        for batch in batches:
            a, b = (column.to_numpy() for column in batch.columns)
            for row in range(ROWS):
                found, times = np.unique(_cells(a, b, row, cells), return_counts=True)
                table[row, found] = np.minimum(table[row, found] + times, 2)
        yield from chunks({i: part for i, part in enumerate(table.reshape(-1, chunk)) if part.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                part = np.frombuffer(part, np.uint8)
                merged[at] = np.minimum(merged[at] + part, 2) if at in merged else part
        yield from chunks(merged)

    def chunks(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for at, part in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part.tobytes()], pa.binary())], ["at", "counters"])

    table = np.zeros((ROWS * cells // chunk, chunk), np.uint8)
    counted = prefixes.select("a", "b").mapInArrow(count, "at long, counters binary")
    for row in counted.repartition("at").mapInArrow(merge, "at long, counters binary").toLocalIterator():
        table[row["at"]] = np.frombuffer(row.counters, np.uint8)
    return table.reshape(ROWS, cells)


def _screened(prefixes: DataFrame, most_cells: int) -> DataFrame:
    """Mark prefixes that are proven to be of one conversation (``alone``), and those whose parent is."""
    spark = prefixes.sparkSession
    ship_package(spark)
    cells = min(most_cells, 1 << max(10, (2 * prefixes.count()).bit_length()))
    sent = spark.sparkContext.broadcast(_sketch(prefixes, cells))
    a, b, up_a, up_b = (prefixes.columns.index(c) for c in ("a", "b", "up_a", "up_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def alone(a: pa.Array, b: pa.Array) -> pa.Array:
            a, b = a.to_numpy(), b.to_numpy()
            return pa.array(np.min([sent.value[row, _cells(a, b, row, cells)] for row in range(ROWS)], axis=0) == 1)

        for batch in batches:
            marks = [alone(batch.column(a), batch.column(b)), alone(batch.column(up_a), batch.column(up_b))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, "alone", "parent_alone"])

    schema = StructType([*prefixes.schema.fields, StructField("alone", BooleanType()), StructField("parent_alone", BooleanType())])
    return prefixes.mapInArrow(run, schema)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, in ascending order.

    Ids are joined to pieces of text in ranges of (node, id); only these pieces meet in one task.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys = np.array([batch.column(i).to_numpy() for i in range(3)])
            cuts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]])) if batch.num_rows else np.zeros(1, int)
            ids = batch.column(3).to_pylist()
            texts = [",".join(map(str, ids[first:stop])) for first, stop in zip(cuts, cuts[1:], strict=False)]
            places = np.arange(place, place + len(texts))
            place += len(texts)
            columns = [*(pa.array(row) for row in keys[:, cuts[:-1]]), pa.array(np.full(len(texts), part)), pa.array(places), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "part", "place", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 5)), strict=True):
                if row[:3] == node:
                    state.update(b"," + row[3].encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = row[:3], hashlib.sha256(row[3].encode())
            yield rows(done)
        if node is not None:
            yield rows([(*node, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)], [*KEY, "ends"])

    order = [*KEY, "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "depth long, a long, b long, part long, place long, ids string")
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "part", "place").mapInArrow(digest, "depth long, a long, b long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS, block: int = BLOCK) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation of a node and ``depth`` its number of turns;
    ``parent_conv_id`` names its parent (null for the root), ``n_convs`` counts its conversations,
    ``n_children`` its children and ``n_leaves`` the childless nodes at or below it.
    ``saved_tokens`` are the words that storing each shared turn once would save at or below it,
    and ``ends_sha256`` is the SHA-256 of the ids of the conversations that end there.

    Turns are taken in the order of ``turn``, null first, equal ones in the order of a digest.
    Null roles and texts are empty; rows without a conv_id, a whole number, belong to no
    conversation. Repeated rows are turns of their own. ``conversations`` may name further
    conversations, without turns, that end at the root.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digests = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "h"), (2, "i"))]
    read = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *digests, F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(False).alias("head"))
    light = materialise(read.where("conv_id IS NOT NULL"), "turn-digests")
    named = light.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL"))
    none = F.lit(None).cast("long")
    heads = named.distinct().select("conv_id", none.alias("turn"), none.alias("h"), none.alias("i"), F.lit(0).cast("long").alias("words"), F.lit(True).alias("head"))

    light = light.unionByName(heads)
    long = _long_conversations(light, block)
    own = [F.when(F.col("head"), F.lit(0)).otherwise(F.xxhash64(F.lit(seed), "depth", "h", "i")) for seed in (1, 2)]
    placed = _placed(light, long).select("conv_id", "depth", "last", "words", own[0].alias("own_a"), own[1].alias("own_b"), own[0].alias("a"), own[1].alias("b"))
    summed = _running(placed, ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y), long, block)
    above = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in ("a", "b")]
    prefixes = materialise(summed.select("conv_id", "depth", "last", "words", "a", "b", *above), "prefixes")

    screened = materialise(_screened(prefixes, cells), "screened-prefixes")
    lone, shared = screened.where("alone"), screened.where("NOT alone")
    groups = shared.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), F.min("last").alias("leaf"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    groups = materialise(groups, "shared-prefixes")
    credit = groups.select("conv_id", "depth", ((F.col("n") - 1) * F.col("words")).alias("saved"), F.col("leaf").cast("long").alias("leaves"))
    credited = shared.join(credit, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaves"])
    tips = lone.where("last").select("*", F.lit(0).cast("long").alias("saved"), F.lit(1).cast("long").alias("leaves"))
    below = _running(credited.unionByName(tips), ["saved", "leaves"], F.sum, lambda x, y: x + y, long, block, backwards=True)

    tops = lone.where("NOT parent_alone")  # the first lone node of a conversation
    children = groups.select("depth", "up_a", "up_b").union(tops.select("depth", "up_a", "up_b"))
    counted = [
        below.where("NOT alone").groupBy(*KEY).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")),
        children.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("children")),
        _end_digests(shared.where("last")),
        groups.select(*KEY, "n", "conv_id", "up_a", "up_b"),
    ]
    together = counted[0]
    for more in counted[1:]:
        together = together.unionByName(more, allowMissingColumns=True)
    measures = ["saved", "leaves", "children", "ends", "n", "conv_id", "up_a", "up_b"]
    nodes = together.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in measures]).where("n IS NOT NULL")
    nodes = nodes.withColumns({"children": F.coalesce("children", F.lit(0)), "ends": F.coalesce("ends", F.sha2(F.lit(""), 256))})

    ends = F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(F.lit("")), 256)
    alone = {"saved": F.lit(0), "leaves": F.lit(1), "children": (~F.col("last")).cast("long"), "ends": ends, "n": F.lit(1)}
    nodes = materialise(nodes, "trie-nodes")
    joining = nodes.unionByName(tops.withColumns(alone).select(*nodes.columns))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    joined = split_join(joining, parents, ["depth", "up_a", "up_b"])
    rest = lone.where("parent_alone").withColumns(alone).select(*nodes.columns, F.lit(None).cast("long").alias("parent"))
    # A parent that isn't among the shared ones has the same single conversation.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id"))
    return joined.unionByName(rest).select(
        "conv_id",
        "depth",
        parent.alias("parent_conv_id"),
        F.col("n").cast("long").alias("n_convs"),
        F.col("children").cast("long").alias("n_children"),
        F.col("leaves").cast("long").alias("n_leaves"),
        F.col("saved").cast("long").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
