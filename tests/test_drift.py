"""Drift between applicants and the loan book against a plain reading of its definition."""

import math
import os

import pandas as pd
import pytest

from creditrisk.operators.drift import drift


def plain_psi(old, new):
    old, new = old.dropna(), new.dropna()
    if old.empty or new.empty:
        return None
    if pd.api.types.is_numeric_dtype(old):
        ranked = sorted(old)
        edges = sorted({ranked[-(-k * len(ranked) // 10) - 1] for k in range(1, 10)})
        group = lambda v: sum(v > e for e in edges)
    else:
        known = set(old)
        group = lambda v: v if v in known else ("unseen",)
    a, b = new.map(group).value_counts(normalize=True), old.map(group).value_counts(normalize=True)
    share = lambda s, g: max(s.get(g, 0.0), 0.0001)
    return sum((share(a, g) - share(b, g)) * math.log(share(a, g) / share(b, g)) for g in set(a.index) | set(b.index))


def test_ties_at_edges_and_empty_sides(spark):
    schema = "a double, b int, t string, u string, other int"
    old = spark.createDataFrame([(float(i % 4), 1, "xy"[i % 2], None, 0) for i in range(10)], schema)
    new = spark.createDataFrame([(float(i % 6), None, "xz"[i % 2], "v", 0) for i in range(7)], schema).drop("other")
    found = {r.feature: (r.psi, r.null_share) for r in drift(old, new).collect()}
    assert found["a"][0] == pytest.approx(plain_psi(old.toPandas()["a"], new.toPandas()["a"]))
    assert found["t"][0] == pytest.approx(plain_psi(old.toPandas()["t"], new.toPandas()["t"]))
    assert found["b"] == (None, 1.0) and found["u"] == (None, 0.0) and set(found) == {"a", "b", "t", "u"}
