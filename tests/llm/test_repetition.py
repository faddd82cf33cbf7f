"""The quality rules on repetition against a plain reading of them."""

import re

import pytest
from pyspark.sql import functions as F

from creditrisk.llm.repetition import drop_repetitive, repetition_report


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


PROSE = " ".join(f"w{i}é" for i in range(60))
TEXTS = [
    None,
    "",
    " \n\t\x0b ",
    "\n\n",
    "one",
    PROSE,
    PROSE + "\n" + PROSE,
    "a line\n\na line\r\na line\n a line\na line",
    "über # * $ % & | < > ünd\x85x y " * 3,
    "the " * 50,
    PROSE + " " + "x " * 9,
    " ".join(str(i * i) for i in range(30_000)),
    "same line here\n" * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept?", i % 2 == 0) for i, t in enumerate(TEXTS + TEXTS[5:7])]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, kept boolean").repartition(2)


def test_counts_match_a_plain_reading(docs):
    got = {r.doc_id: r for r in repetition_report(docs).collect()}
    for i, text in enumerate(TEXTS + TEXTS[5:7]):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == by_hand(text), i
        assert not (r.base_failed and r.kept)
    assert got[5].kept and got[11].kept and got[13].kept and not got[9].kept


def test_filter_keeps_whole_rows_and_clashing_columns(docs):
    kept = {r.doc_id for r in repetition_report(docs).where("kept").collect()}
    left = drop_repetitive(docs)
    assert left.schema == docs.schema
    assert sorted(left.collect()) == sorted(docs.where(F.col("doc_id").isin(*kept)).collect())


def test_empty_table(docs):
    assert repetition_report(docs.where("false")).collect() == []
