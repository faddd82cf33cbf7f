"""Order MinHash: edits, order and repeats change it, and each document meets the next one."""

import hashlib
import random

import numpy as np
import pytest

from creditrisk.llm.fingerprints import document_fingerprints, edited, kmers, likeness, sketch

RNG = random.Random(6)
TEXT = " ".join("".join(RNG.choices("abcdefghij", k=6)) for _ in range(600))


def test_likeness_falls_with_edits():
    half = len(TEXT) // 2
    near = likeness(sketch(TEXT), sketch(TEXT[:half] + "X" + TEXT[half:]))
    cut = likeness(sketch(TEXT), sketch(TEXT[: half * 4 // 3]))
    assert likeness(sketch(TEXT), sketch(TEXT)) == 1.0 and near > 0.9 > cut > 0.1
    assert likeness(sketch(TEXT), sketch(TEXT[::-1])) < 0.1


def test_order_of_passages_counts():
    a, b = TEXT[:2000], TEXT[2000:]
    moved = np.mean([likeness(sketch(a + b), sketch(b + a))])
    assert 0.2 < moved < 0.8  # the same k-mers, but half of the pairs change places


def test_repeated_kmers_are_numbered():
    assert len(set(kmers("x" * 500).tolist())) == 493
    assert len(kmers("ab")) == 1 and not len(kmers(""))


@pytest.mark.parametrize("n", [1, 2, 40])
def test_every_row_meets_its_successor(spark, tmp_path, n):
    rows = [(i * 7, TEXT[i * 50 : i * 90 + 3] + "é😀", "x") for i in range(n)]
    rows += [(21, None, "y"), (21, None, "y"), (None, "", "z"), (None, "no id", "z")] if n == 40 else []
    spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_fingerprints(spark, str(tmp_path)).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want = []
    for (i, text, _), (_, following, _) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        new = edited(text, following)
        keep = len(text) - len(text) // 3
        assert new == text[:keep] + following[: len(text) - keep]
        a, b, c = sketch(text), sketch(new), sketch(following)
        want.append((i, len(text), hashlib.sha256(new.encode()).hexdigest(), a.astype(">u2").tobytes().hex(), b.astype(">u2").tobytes().hex(), likeness(a, b), likeness(a, c)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_fingerprints(spark, str(tmp_path)).collect() == []
