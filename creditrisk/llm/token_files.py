"""Token ids of a corpus, written to compact files in document order and read back.

Documents are dealt to tasks by ranges of doc_id, so the files, taken in order of ``part``, hold
the corpus in ascending doc_id. A file is a Parquet table of records, each with the ids of
some whole documents in Simple-8b words (see ``simple8b``), about a third of the size of 32-bit
ids before compression. A reader can take any record by itself.

Every document ends with ``END_ID``. A null or empty text is that id alone. A null doc_id comes
first. Rows with equal doc_id each keep their ids, in the order of a hash of their texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditrisk.llm import simple8b
from creditrisk.llm.packing import END_ID, load_tokenizer
from creditrisk.llm.text import documents, parts
from creditrisk.session import output_path, ship_package
from creditrisk.sources.sinks import write_parquet

#: Bytes of a Parquet row group: what a reading task holds at once.
ROW_GROUP_BYTES = 16 << 20


def write_token_files(docs: DataFrame, tokenizer_dir: str, path: str, end_id: int = END_ID) -> str:
    """Tokenise ``docs`` (doc_id, text) and write the ids under ``path``.

    Columns of a record: ``part`` and ``place`` order the records, ``before`` counts the ids
    before it in its part, ``n_ids`` its own; ``doc_ids`` are its documents, ``lengths`` their
    numbers of ids and ``ids`` the ids, both as Simple-8b buffers.
    """
    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_dir).encode_ordinary
        part, place, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for piece in parts(batch.column(1)):
                ids = [np.array([*encode(text.decode("utf-8", "replace")), end_id], np.uint32) for text in piece.texts()]
                lengths = np.array([len(x) for x in ids])
                doc_ids = pa.array([batch.column(0).slice(piece.first, piece.stop - piece.first).to_pylist()], pa.list_(batch.schema.types[0]))
                numbers = [pa.array([x], kind) for x, kind in ((part, pa.int32()), (place, pa.int64()), (before, pa.int64()), (int(lengths.sum()), pa.int64()))]
                buffers = [pa.array([simple8b.encode(x)], pa.binary()) for x in (lengths, np.concatenate(ids))]
                yield pa.RecordBatch.from_arrays([*numbers, doc_ids, *buffers], ["part", "place", "before", "n_ids", "doc_ids", "lengths", "ids"])
                place, before = place + 1, before + int(lengths.sum())

    order = ["doc_id", "order"]
    ranged = docs.select("doc_id", "text", F.xxhash64("text").alias("order")).repartitionByRange(*order).sortWithinPartitions(*order)
    records = ranged.select("doc_id", "text").mapInArrow(run, f"part int, place long, before long, n_ids long, doc_ids array<{key}>, lengths binary, ids binary")
    records.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: ``doc_id``, ``start`` (the number of ids of all
    documents before it), ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    records = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each writing task.
    sizes = records.groupBy("part").agg(F.sum("n_ids").alias("size"))
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    placed = records.join(F.broadcast(offsets), "part").select("doc_ids", (F.col("offset") + F.col("before")).alias("start"), "lengths", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, start, lengths, ids = (column[row] for column in batch.columns)
                lengths = simple8b.decode(lengths.as_py()).astype(np.int64)
                ends = np.cumsum(lengths)
                data = pa.py_buffer(simple8b.decode(ids.as_py()).astype("<u4").tobytes())
                cuts = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32).tobytes())
                texts = pa.Array.from_buffers(pa.binary(), len(lengths), [None, cuts, data])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), texts], ["doc_id", "start", "n_tokens", "ids"]
                )

    key = records.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(run, f"doc_id {key}, start long, n_tokens long, ids binary")


def document_token_checksums(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the token files of all documents, with the vocabulary in TOKENIZER_DIR, and lists
    each document's place, length and CRC-32 as read back from them."""
    written = write_token_files(documents(spark, table_dir), os.environ["TOKENIZER_DIR"], output_path(spark, "token_files"))
    return read_token_files(spark, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
