"""Reading document texts in tasks as byte arrays, a bounded part at a time.

Operators that run numpy inside tasks get Arrow batches from Spark. A batch holds up to
10,000 texts of any length, so each operator walks it in parts of a few hundred kilobytes and
a thousand texts at most: its working memory follows the part, or the single longest text,
never the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from creditrisk.session import ship_package
from creditrisk.sources.tables import read_table

PART_BYTES = 1 << 19
PART_TEXTS = 1024
_BYTES = np.arange(256)
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes that begin a code point in UTF-8.
IS_CHAR = (_BYTES & 0xC0) != 0x80
ASCII_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


class Part(NamedTuple):
    """Rows ``first`` to ``stop`` (exclusive) of a batch: their UTF-8 bytes, one text after another."""

    first: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray

    def texts(self) -> Iterator[bytes]:
        whole, offsets = self.data.tobytes(), self.offsets.tolist()
        return (whole[a:b] for a, b in zip(offsets, offsets[1:], strict=False))


def parts(column: pa.Array, max_bytes: int = PART_BYTES, max_texts: int = PART_TEXTS) -> Iterator[Part]:
    """Split a text column into parts of about ``max_bytes``, with 1 to ``max_texts`` texts each. Null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        stop = min(stop, first + max_texts)
        yield Part(first, stop, data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first])
        first = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more than texts)."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~IS_SPACE[data]
    starts, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = word[1:-1][cuts]
    ends[cuts - 1] = word[1:-1][cuts - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class RollingHash:
    """Polynomial hashes of any byte spans of one array, from prefix sums modulo 2^64."""

    BASE = 0x9E3779B97F4A7C15
    VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(self._powers):
            size = max(len(data) + 1, PART_BYTES + 1)
            for name, base in (("_powers", self.BASE), ("_inverses", pow(self.BASE, -1, 1 << 64))):
                values = np.full(size, base, np.uint64)
                values[0] = 1
                setattr(RollingHash, name, np.cumprod(values, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.VALUES[data] * self._powers[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts])


def totals(per_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``per_byte`` over every text."""
    sums = np.zeros(len(per_byte) + 1, np.int64)
    np.cumsum(per_byte, out=sums[1:])
    return np.diff(sums[offsets])


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "documents")


def per_text(
    docs: DataFrame, measure: Callable[[Part], dict[str, object]], schema: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its key, then what ``measure`` returns for its text.

    ``measure`` gets a part and returns one array per column of ``schema``, in its order.
    Only key and text are read, so no other column can clash.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column(1)):
                found = measure(part)
                keys = batch.column(0).slice(part.first, part.stop - part.first)
                yield pa.RecordBatch.from_arrays([keys, *(v if isinstance(v, pa.Array) else pa.array(v) for v in found.values())], [key, *found])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, {schema}")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while the table has a column called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
