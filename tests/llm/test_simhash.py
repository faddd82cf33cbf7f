"""SimHash fingerprints and near-duplicate components against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from creditrisk.llm.simhash import _segment_keys, fingerprint, group_near_duplicates, keep_one_of_each, near_duplicate_components


def plain_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(fps, bits):
    """Smallest index reachable over links of at most ``bits`` bits."""
    label = list(range(len(fps)))
    pairs = [(i, j) for i, j in combinations(range(len(fps)), 2) if (fps[i] ^ fps[j]).bit_count() <= bits]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            low = min(label[i], label[j])
            changed |= (label[i], label[j]) != (low, low)
            label[i] = label[j] = low
    return label


@pytest.mark.parametrize("text", ["", " \n", "Ab", "One two THREE", "É a b C d\x0be f g", "x y " * 400, "ÄÖ ß\x85 " * 9])
def test_fingerprint_matches_its_definition(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize(("bits", "segments", "block"), [(4, 3, 20_000), (4, 3, 10), (6, 3, 20_000), (3, 4, 20_000), (4, 2, 50)])
def test_components_match_brute_force(spark, bits, segments, block):
    rng = random.Random(bits * 10 + segments)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    fps = [rng.getrandbits(64) for _ in range(60)]
    centre = rng.getrandbits(64)
    fps += [flip(centre, rng.randrange(5)) for _ in range(120)] + [flip(x, rng.randrange(2, 8)) for x in fps[:40]] + [0, 0, 1, fps[3]]
    for _ in range(12):  # a chain of near neighbours
        fps.append(flip(fps[-1], bits))
    rng.shuffle(fps)
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in enumerate(fps)]
    df = spark.createDataFrame(signed, "doc_id long, fp long")
    got = {r.doc_id: r.component_id for r in group_near_duplicates(df, bits, segments, block).collect()}
    assert got == dict(enumerate(components(fps, bits)))


def test_unlike_fingerprints_rarely_share_a_key(spark):
    rng = random.Random(5)
    fps = spark.createDataFrame([(rng.getrandbits(63),) for _ in range(500)], "fp long")
    keys = [k for r in fps.select(_segment_keys(fps.fp, 4, 3).alias("k")).collect() for k in r.k]
    assert len(set(keys)) > 0.98 * len(keys) and len(keys) < 500 * 30


TEXT = " ".join(f"word{i}" for i in range(400))
DOCS = [(7, TEXT, 1), (3, TEXT.replace("word9 ", "other "), 2), (3, TEXT.replace("word9 ", "other "), 2), (9, None, 3), (8, "", 4), (None, "  ", 5), (None, "quite another text altogether", 6), (5, "one more text of its own", 7)]


def test_near_copies_share_a_component_and_one_stays(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, fp long").repartition(3)
    got = near_duplicate_components(docs)
    assert got.columns[:3] == ["doc_id", "fingerprint", "component_id"]
    found = {(r.doc_id, r.component_id) for r in got.collect()}
    assert found == {(7, 3), (3, 3), (9, 8), (8, 8), (None, 8), (None, None), (5, 5)}
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r.fp for r in left.collect())) == [2, 4, 6, 7]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(docs).collect() == [] and keep_one_of_each(docs).collect() == []
