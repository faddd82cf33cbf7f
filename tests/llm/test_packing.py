"""Packing: an exact round trip, few sequences, and ids as the reference tokenizer gives them."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditrisk.llm.packing import complete_bins, cut, load_tokenizer, pack_documents, packed_sequences, place

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def test_cut_leaves_only_the_first_piece_short():
    assert cut(1, 8) == [(0, 1)] and cut(8, 8) == [(0, 8)] and cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


@pytest.mark.parametrize("seed", range(12))
def test_bins_hold_every_piece_and_are_few(seed):
    rng = random.Random(seed)
    capacity = rng.choice((10, 64, 1024))
    lengths = Counter(rng.randint(1, capacity - 1) for _ in range(rng.choice((1, 7, 300, 3000))))
    bins = complete_bins(lengths, capacity, 3000)
    used = Counter()
    for filling, times in bins:
        assert sum(filling) <= capacity
        for x in filling:
            used[x] += times
    assert used == lengths
    least = max(-(-sum(lengths.elements()) // capacity), sum(n for x, n in lengths.items() if 2 * x > capacity))
    assert sum(n for _, n in bins) <= least * 1.01 + 1


def test_search_beats_best_fit():
    assert sum(n for _, n in complete_bins(Counter([6, 5, 5, 4, 4, 3, 3]), 15)) == 2


@pytest.mark.parametrize(
    ("capacity", "lengths", "fewest"),
    [(30, [20, 20, 18, 17, 16, 15, 14, 13, 8, 8, 8, 7, 5, 5, 3], 6), (50, [30, 28, 28, 23, 21, 18, 16, 13, 11, 7, 4], 4)],
)
def test_search_tries_every_filling(capacity, lengths, fewest):
    assert sum(n for _, n in complete_bins(Counter(lengths), capacity)) == fewest


def test_places_do_not_overlap():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    sequence, offset = place(lengths, 100)
    filled = defaultdict(list)
    for s, o, n in zip(sequence, offset, lengths, strict=True):
        filled[s] += range(o, o + n)
    assert all(sorted(x) == list(range(len(x))) for x in filled.values())


TEXTS = [None, "", "one", "Ünïcode — 😀 \r\n\t x<|endoftext|>y's  12", " ".join(str(i) for i in range(3000)), "a" * 5000, " " * 3000, "same", "same"]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS]


def test_round_trip(spark, reference):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int").repartition(2)
    rows = pack_documents(docs, FOLDER).collect()
    used = defaultdict(list)
    for r in rows:
        ids = np.array(reference[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (len(ids), zlib.crc32(ids.tobytes())) == (r.length, r.ids_crc32)
        used[r.sequence_id] += range(r.offset, r.offset + r.length)
    assert all(sorted(x) == list(range(len(x))) and len(x) <= 1024 for x in used.values())
    assert sum(r.length for r in rows) == sum(map(len, reference))
    sequences = [r.ids for r in packed_sequences(docs, FOLDER).collect()]
    assert Counter(x for s in sequences for x in s) == Counter(x for ids in reference for x in ids)
    assert pack_documents(docs.where("false"), FOLDER).collect() == []


def test_long_runs_of_one_sign():
    for text in (" " * 300_000, "a" * 300_000, "é" * 300_000):
        encoding = load_tokenizer(FOLDER)
        assert encoding.decode(encoding.encode_ordinary(text)) == text
