"""Document fingerprints that follow edit distance: order MinHash.

A text is the set of its k-mers, each with its occurrence number, so that repeats count. For
each of many hash functions the few smallest k-mers are taken, put back into text order and
hashed together. Two texts agree in such a value only if they share those k-mers and their
order, so the share of equal values falls with edits and with moved passages alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.llm.text import documents, mix, parts
from creditrisk.session import ship_package

KMER_DOUBLINGS = 3  # k-mers of 2^3 characters
TUPLE = 2
HASHES = 32
_ODD = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Hash values held at once while the smallest are selected.
BLOCK = 1 << 18
_ROOM = np.empty(BLOCK, np.uint64)  # used again for each text, which spares most of the time
_LARGEST = np.uint64((1 << 64) - 1)
NO_ID = -(1 << 63)


def kmers(text: str) -> np.ndarray:
    """A hash for every k-mer and its occurrence number, in text order. A shorter text is one k-mer."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    k = 1 << KMER_DOUBLINGS
    if 0 < len(codes) < k:
        codes = np.concatenate([codes, np.full(k - len(codes), 1 << 32, np.uint64)])
    grams = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    for i in range(KMER_DOUBLINGS):
        grams = (grams ^ (grams >> np.uint64(29)))[: -(1 << i) or None] * _STEP + grams[1 << i :]
    grams = mix(grams)
    bits = np.uint64(max(1, len(grams)).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    ordered = np.sort((grams & ~low) | np.arange(len(grams), dtype=np.uint64))
    same = (ordered[1:] >> bits) == (ordered[:-1] >> bits)
    if same.any():
        at = np.arange(len(grams))
        first = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), at, 0))
        number = np.empty(len(grams), np.uint64)
        number[ordered & low] = at - first
        grams = np.where(number > 0, mix(grams + number * _STEP), grams)
    return grams


def sketch(text: str) -> np.ndarray:
    """One 16-bit value for each hash function. An empty text gives zeros."""
    grams = kmers(text)
    if not len(grams):
        return np.zeros(HASHES, np.uint16)
    take = min(TUPLE, len(grams))
    rows = min(HASHES, max(1, BLOCK // len(grams)))
    room = _ROOM if rows * len(grams) <= BLOCK else np.empty(rows * len(grams), np.uint64)
    out = []
    for first in range(0, HASHES, rows):
        odd = _ODD[first : first + rows]
        values = room[: len(odd) * len(grams)].reshape(len(odd), -1)
        np.multiply(grams, odd[:, None], out=values)
        places = []
        for _ in range(take):
            places.append(values.argmin(axis=1))
            values[np.arange(len(odd)), places[-1]] = _LARGEST
        found = grams[np.sort(np.column_stack(places), axis=1)]
        total = found[:, 0]
        for i in range(1, take):
            total = mix(total) + found[:, i]
        out.append(mix(total ^ odd) >> np.uint64(48))
    return np.concatenate(out).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of hash functions that agree, from 0 to 1."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _compare(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows in order, each with its successor; a guest row only closes its range."""
    before = None
    for place, guest, doc_id, text in rows:
        text = text or ""
        own = sketch(text)
        if before is not None and before[0] == place:
            _, known, old, old_sketch = before
            changed = edited(old, text)
            new = sketch(changed)
            yield (
                known, len(old), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), old_sketch.astype(">u2").tobytes().hex(),
                new.astype(">u2").tobytes().hex(), likeness(old_sketch, new), likeness(old_sketch, own),
            )
        before = None if guest else (place, doc_id, text, own)


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited version, compared with each other and the next document.

    Next is by descending doc_id, after the last the first; equal ids follow in text order and
    null ids come last. Texts are shuffled once, into as many ranges of ids as there are
    shuffle partitions. Each range also gets the first document of the next range, so every
    row meets its successor without a global sort. Null and empty texts have a fingerprint
    of zeros.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("key"))
    cuts = keyed.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0] or []
    edges = [-float("inf"), *sorted({float(c) for c in cuts} or {0.0}), float("inf")]
    placed = Bucketizer(splits=edges, inputCol="value", outputCol="place").transform(keyed.withColumn("value", F.col("key").cast("double")))
    placed = placed.withColumn("place", F.col("place").cast("int")).drop("value")
    heads = sorted((tuple(r) for r in placed.groupBy("place").agg(F.max("key")).collect()), reverse=True)
    # The first document of each range also closes the range before it; the very first closes the last.
    guests = spark.createDataFrame([(key, before) for (before, _), (_, key) in pairwise([*heads, *heads[:1]])], "key long, visits int")
    guests = guests.groupBy("key").agg(F.collect_list("visits").alias("visits"))
    stay = F.struct("place", F.lit(0).alias("guest"))
    visit = F.transform(F.coalesce("visits", F.array().cast("array<int>")), lambda p: F.struct(p.alias("place"), F.lit(1).alias("guest")))
    spread = placed.join(F.broadcast(guests), "key", "left").withColumn("at", F.explode(F.concat(F.array(stay), visit)))
    spread = spread.select(F.col("at.place").alias("place"), F.col("at.guest").alias("guest"), "doc_id", "text", "key")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for batch in batches:
                for part in parts(batch.column(3)):
                    own = (c.slice(part.first, part.stop - part.first).to_pylist() for c in batch.columns[:3])
                    yield from zip(*own, (text.decode("utf-8", "replace") for text in part.texts()), strict=True)

        rows, done = texts(), []
        for row in _compare(rows):
            done.append(row)
            if len(done) == 2000:
                yield record(done)
                done = []
        if done:
            yield record(done)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def record(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    ordered = spread.repartitionById(max(1, len(edges) - 1), F.col("place")).sortWithinPartitions("place", "guest", F.desc("key"), "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order MinHash fingerprints of all documents, each beside an edited version of it and its neighbour."""
    return neighbour_fingerprints(documents(spark, table_dir))
