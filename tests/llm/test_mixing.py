"""Source mixing: targets, the flow on small graphs, and what is drawn."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditrisk.llm.mixing import document_mixture, mix_documents, route_words, weighted_targets


def test_targets_follow_weights_and_limits():
    assert weighted_targets({"b": 100, "a": 100, None: 100}) == {"a": 200.0, "b": 250 / 3, None: 500 / 3}
    assert weighted_targets({"a": 0, "b": 10}) == {"a": 0.0, "b": 15.0}
    assert weighted_targets({}) == {}


def test_flow_repeats_only_what_it_must():
    flows = route_words({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 19, "b": 12})
    by_use, by_source = Counter(), Counter()
    for (_, use, source), words in flows.items():
        by_use[use] += words
        by_source[source] += words
    assert by_source == {"a": 19, "b": 12} and by_use == {0: 30, 1: 1}


@pytest.mark.parametrize("seed", range(8))
def test_flow_is_the_cheapest_of_all(seed):
    rng = random.Random(seed)
    patterns = {p: rng.randint(0, 3) for p in rng.sample([("a",), ("b",), ("a", "b"), (None,)], 3)}
    quotas = {"a": rng.randint(0, 4), "b": rng.randint(0, 4), None: rng.randint(0, 4)}
    arcs = [(p, use, s) for p in patterns for use in (0, 1) for s in p]
    best = (0, 0)
    for words in itertools.product(*[range(patterns[p] + 1) for p, _, _ in arcs]):
        used, filled = Counter(), Counter()
        for (p, use, s), n in zip(arcs, words, strict=True):
            used[p, use] += n
            filled[s] += n
        if all(n <= patterns[p] for (p, _), n in used.items()) and all(n <= quotas[s] for s, n in filled.items()):
            best = max(best, (sum(words), -sum(n for (_, use), n in used.items() if use)))
    flows = route_words(patterns, quotas)
    assert (sum(flows.values()), -sum(n for (_, use, _), n in flows.items() if use)) == best


def test_many_separate_sources():
    flows = route_words({(f"host{i}",): 10 for i in range(20_000)}, {f"host{i}": 15 for i in range(20_000)})
    assert Counter((use, n) for (_, use, _), n in flows.items()) == {(0, 10): 20_000, (1, 5): 20_000}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["big", "big", "big", "s1", "s2", None]), "x") for i in range(3000)]
    return spark.createDataFrame([*rows, (3000, None, "big", "x"), (3001, "", "empty", "x")], "doc_id long, text string, source string, draws string").repartition(3)


def test_sources_meet_their_targets(docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_mixture(docs.sparkSession, str(tmp_path)).collect()
    assert len(rows) == 3002 and all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    totals, targets = Counter(), {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        totals[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert all(abs(totals[s] - targets[s]) <= 61 for s in targets)
    assert sorted(rows) == sorted(document_mixture(docs.sparkSession, str(tmp_path)).collect())


def test_mix_repeats_whole_rows(docs):
    mixed = mix_documents(docs, quotas={"big": 1e9, "s1": 500, "s2": 0, None: 0})
    assert mixed.columns == docs.columns
    counts = {(r.source, r["count"]) for r in mixed.where("text != ''").groupBy("source", "doc_id").count().collect()}
    assert counts == {("big", 2), ("s1", 1)}
    words = mixed.where("source = 's1'").agg(F.sum(F.length("text") / 2)).first()[0]
    assert abs(words - 500) <= 60


def test_overlapping_sources_share_their_documents(docs):
    both = mix_documents(docs, F.array(F.lit("p"), F.lit("q")), {"p": 1000, "q": 2000})
    assert both.groupBy("doc_id").count().where("count > 1").count() == 0
    assert abs(both.agg(F.sum(F.length("text") / 2)).first()[0] - 3000) <= 60
    assert mix_documents(docs.where("false")).collect() == []
