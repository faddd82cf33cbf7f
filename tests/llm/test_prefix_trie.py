"""The prefix trie of made-up conversations against a trie built turn by turn."""

import hashlib
import random
import re

import pytest

from creditrisk.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """Every node of the trie of ``{conv_id: [(role, text), ...]}`` in plain Python."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    out = set()
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in under)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed, count=60):
    rng = random.Random(seed)
    texts = ["", "hello there", "one two\tthree", "é  ß", "tell me more", "bye"]
    conversations = {c: [(rng.choice(["user", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(6))] for c in rng.sample(range(-20, 500), count)}
    some = list(conversations)
    for c in range(1000, 1000 + count):  # copies, shortened or continued
        conversations[c] = conversations[rng.choice(some)][: rng.randrange(8)] + [("user", f"own {c}")] * rng.randrange(3)
    conversations[2000] = conversations[2001] = [("user", f"turn {i % 3}") for i in range(40)]
    conversations[2002] = conversations[2000][:33] + [("tool", "else")]
    return conversations


@pytest.mark.parametrize(("seed", "cells", "block"), [(1, 1 << 23, 100_000), (2, 64, 100_000), (3, 1 << 12, 5)])
def test_nodes_match_a_plain_trie(spark, seed, cells, block):
    conversations = made_up(seed)
    rows = [(c, 10 * i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation")], "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns.repartition(5), named, cells, block).collect()]
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and set(found) == expected


def test_odd_turns(spark):
    schema = "conv_id int, turn int, role string, text string, depth int, a string, words int"
    rows = [(1, None, "user", "first", 0, "", 0), (1, 0, "user", "next", 0, "", 0), (2, -5, "user", "first", 0, "", 0), (2, 7, "user", "next", 0, "", 0), (2, 7, "user", "next", 0, "", 0)]
    found = {tuple(r)[:7] for r in prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, 0, None, 2, 1, 1, 2), (1, 1, 1, 2, 1, 1, 2), (1, 2, 1, 2, 1, 1, 1), (2, 3, 1, 1, 0, 1, 0)}


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
