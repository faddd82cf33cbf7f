"""SimHash near-duplicates by multi-index hashing.

A document's 64-bit fingerprint is the majority vote of its word shingles' hashes. Two
documents are near duplicates when their fingerprints differ in few bits. The fingerprint is
cut into segments; if two of them differ in ``max_bits`` bits at most, some segment differs in
at most ``max_bits / segments``. So each fingerprint is filed under its segments' values and
looked up under every value in a small Hamming ball around them, and whole distances are
checked only for what meets in a table.

Equal fingerprints are merged first, so thousands of copies cost one row. What meets under one
key is linked by a spanning forest, never by all its pairs, and a key with too many
fingerprints is compared in blocks that spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from creditrisk.llm.components import connected_components
from creditrisk.llm.text import Part, documents, free_name, parts, per_text
from creditrisk.operators.joins import split_join
from creditrisk.session import ship_package
from creditrisk.sources.sinks import materialise

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
HASH_SEED = 42
#: Fingerprints compared with each other in one task.
BLOCK = 20_000


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text: bit i is set if over half of the shingles' XXH64 have it. 0 without words."""
    found = text.lower().split()  # for bytes: A-Z, and the six ASCII spaces
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    take = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(found) - take + 1].tolist(), ends[take - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs], np.uint64)
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 65_536):
        block = hashes[first : first + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(part: Part, words: int) -> np.ndarray:
    return np.array([fingerprint(text, words) for text in part.texts()], np.uint64).view(np.int64)


def with_fingerprint(docs: DataFrame, name: str, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and the fingerprint as a signed 64-bit number."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(at)):
                rows = batch.slice(part.first, part.stop - part.first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(_fingerprints(part, words))], [*rows.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, LongType())]))


def _segment_keys(fp: Column, max_bits: int, segments: int) -> Column:
    """The keys under which a fingerprint is filed or looked up.

    With max_bits = segments * r + rest, two near fingerprints differ by r bits at most in one
    of the first rest + 1 segments, or by r - 1 in one of the others. Of two values in a ball,
    the larger looks up the smaller, so each pair meets once.
    """
    radius, rest = divmod(max_bits, segments)
    edges = [64 * i // segments for i in range(segments + 1)]

    def keys(segment: int) -> Column:
        low, width = edges[segment], edges[segment + 1] - edges[segment]
        ball = radius if segment <= rest else radius - 1
        flips = [sum(1 << b for b in bits) for n in range(ball + 1) for bits in combinations(range(width), n)]
        value = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << width) - 1))
        near = F.transform(F.array(*map(F.lit, flips)).cast("array<long>"), lambda flip: value.bitwiseXOR(flip))
        return F.transform(F.filter(near, lambda k: k <= value), lambda k: k * segments + segment)

    return F.flatten(F.array(*map(keys, range(segments))))


def _forest(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints within reach of each other, one fewer than they are."""
    rest = np.unique(fps)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached[-1]) <= max_bits
            source = reached.pop()
            yield from ((int(source), int(x)) for x in rest[near])
            reached.extend(rest[near])
            rest = rest[~near]


def _link_groups(groups: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Links inside runs of equal ``groups``, as two columns."""
    cuts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    sizes = np.diff(cuts)
    pairs = []
    few = np.repeat(sizes <= 8, sizes)
    for step in range(1, 8):
        i = np.flatnonzero((groups[step:] == groups[:-step]) & few[step:])
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits]
        pairs.append(np.column_stack([fps[i], fps[i + step]]))
    for k in np.flatnonzero(sizes > 8):
        found = list(_forest(fps[cuts[k] : cuts[k + 1]], max_bits))
        pairs.append(np.array(found, np.uint64).reshape(-1, 2))
    return np.concatenate(pairs)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that differ in ``max_bits`` bits at most.

    The links connect exactly the fingerprints that all such pairs would connect.
    """
    ship_package(fingerprints.sparkSession)
    filed = fingerprints.select("fp", F.explode(_segment_keys(F.col("fp"), max_bits, segments)).alias("key"))
    # At most one row for each `block` rows of the tables, most often none.
    crowded = filed.groupBy("key").count().where(F.col("count") > block).select("key", F.ceil(F.col("count") * 2 / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pairs_of_blocks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    filed = filed.join(crowded, "key", "left").select("fp", "key", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs_of_blocks)).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)  # key, block, fingerprint
        for batch in batches:
            held = np.concatenate([held, [column.to_numpy() for column in batch.columns]], axis=1)
            open_group = (held[:2] == held[:2, -1:]).all(axis=0).sum() if held.size else 0
            whole = held.shape[1] - open_group
            if whole:
                yield links(held[:, :whole])
                held = held[:, whole:]
        yield links(held)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        groups = np.cumsum(np.concatenate(([False], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))) if rows.size else rows[0]
        found = _link_groups(groups, rows[2].copy().view(np.uint64), max_bits).astype(np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

    by_key = filed.select("key", F.col("block").cast("long").alias("block"), "fp").repartition("key", "block").sortWithinPartitions("key", "block")
    return by_key.mapInArrow(run, "a long, b long")


def group_near_duplicates(fingerprinted: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, block: int = BLOCK) -> DataFrame:
    """For rows of ``doc_id``, ``fp``: also ``component_id``, the smallest doc_id that near links reach,
    and ``label``, the smallest fingerprint that they reach. Give a stored table: it is read several times.

    A null doc_id is linked like any other, but never names a component that has another id.
    """
    distinct = fingerprinted.groupBy("fp").agg(F.min("doc_id").alias("first"))
    labels = connected_components(near_links(distinct.select("fp"), max_bits, segments, block), "a", "b")
    labelled = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    labelled = materialise(labelled, "labelled-fingerprints")
    # A component or a fingerprint may hold a third of the rows.
    named = split_join(labelled, labelled.groupBy("label").agg(F.min("first").alias("component_id")), ["label"]).drop("first")
    return split_join(fingerprinted, materialise(named, "named-fingerprints"), ["fp"]).select("doc_id", "fp", "component_id", "label")


def near_duplicate_components(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document.

    Null, empty and blank texts have fingerprint zero and are near duplicates of each other.
    """
    schema = "fp long"
    fingerprinted = materialise(per_text(docs, lambda part: {"fp": _fingerprints(part, words)}, schema), "fingerprints")
    return group_near_duplicates(fingerprinted, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each component, with all columns as they were.

    Of repeated rows one stays. Fingerprints are taken twice, which costs less than storing
    every text once more.
    """
    fp, key = free_name(docs, "fp"), free_name(docs, "kept_key")
    whole = with_fingerprint(docs, fp, words)
    grouped = group_near_duplicates(materialise(whole.select("doc_id", F.col(fp).alias("fp")), "fingerprints"), max_bits)
    # Structs compare equal where both ids are null. A null id comes last.
    kept = grouped.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fp")).alias("first"))
    kept = kept.select(F.struct("first.doc_id", F.col("first.fp").alias(fp)).alias(key))
    return whole.withColumn(key, F.struct("doc_id", fp)).join(kept, key).dropDuplicates([key]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate component it belongs to."""
    return near_duplicate_components(documents(spark, table_dir))
