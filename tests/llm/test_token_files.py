"""Simple-8b buffers and token files read back as they were written."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditrisk.llm import simple8b
from creditrisk.llm.token_files import read_token_files, write_token_files
from creditrisk.session import output_path

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize(
    "numbers",
    [
        [],
        [0],
        [2**64 - 1],
        [2**60 - 1, 2**60, 5, 2**64 - 1, 0],
        [1] * 59,
        [1] * 61,
        [0] * (3 * simple8b.BLOCK),
        [*range(simple8b.BLOCK), 2**63, *([7] * 100)],
    ],
)
def test_numbers_come_back(numbers):
    assert simple8b.decode(simple8b.encode(np.array(numbers, np.uint64))).tolist() == numbers


def test_any_blocks_can_be_decoded_alone():
    rng = np.random.default_rng(3)
    numbers = (np.uint64(1) << rng.integers(0, 64, 5 * simple8b.BLOCK + 77).astype(np.uint64)) - np.uint64(1)
    buffer = simple8b.encode(numbers)
    for first, blocks in ((0, 1), (2, 2), (5, 1), (4, 9), (6, 1), (0, None)):
        end = None if blocks is None else (first + blocks) * simple8b.BLOCK
        assert (simple8b.decode(buffer, first, blocks) == numbers[first * simple8b.BLOCK : end]).all()


def test_small_numbers_share_words():
    small = np.tile(np.arange(4), 1500)  # 30 to a word
    assert len(simple8b.encode(small)) < 8 * (2 + 2 + len(small) / 30 + 10)
    ids = np.random.default_rng(1).integers(0, 32_000, 40_960)  # 15 bits: four to a word
    assert len(simple8b.encode(ids)) <= 8 * (2 + 10 + len(ids) / 4)


# Texts made up for the test.
DOCS = [(5, "One two, three!", 1), (-3, None, 2), (5, "another", 3), (None, "no key", 4), (9, "", 5), (5, "One two, three!", 6), (7, "long words and é 漢字 " * 60_000, 7), (8, "ends <|endoftext|> here", 8)]


@pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR")
def test_files_hold_the_ids_of_every_document_in_order(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, ids int").repartition(4)
    found = read_token_files(spark, write_token_files(docs, FOLDER, output_path(spark, "token_files"))).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, -3, 5, 5, 5, 7, 8, 9]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    expected = sorted((str(d), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for d, t, _ in DOCS)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert all(r.n_tokens * 4 == len(r.ids) for r in found)


@pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR")
def test_checksums_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (0, "c")], "doc_id int, text string")
    read = read_token_files(spark, write_token_files(docs, FOLDER, output_path(spark, "token_files")))
    assert read.schema["doc_id"].dataType.simpleString() == "int"
    for r in read.withColumn("crc", F.crc32("ids")).collect():
        assert r.crc == zlib.crc32(r.ids)
    assert read_token_files(spark, write_token_files(docs.limit(0), FOLDER, output_path(spark, "token_files"))).collect() == []
