"""Tree scoring and TreeSHAP: brute-force Shapley values and additivity on the stored bundle."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditrisk.functions.columns import sigmoid
from creditrisk.operators import trees
from creditrisk.operators.applications import assemble
from creditrisk.operators.trees import TreeEnsemble, explain, shap_values
from creditrisk.sources.bundle import load_bundle
from creditrisk.sources.tables import applications

# A small made-up ensemble: feature "a" is used twice on one path; nulls go left on "b".
NODES = [
    dict(tree_id=0, node_id=0, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, value=-1.0, cover=100.0),
    dict(tree_id=1, node_id=0, feature="a", threshold=0.5, left_child=1, right_child=2, missing_left=False, value=None, cover=100.0),
    dict(tree_id=1, node_id=1, feature="b", threshold=1.5, left_child=3, right_child=4, missing_left=True, value=None, cover=60.0),
    dict(tree_id=1, node_id=2, feature="a", threshold=2.5, left_child=5, right_child=6, missing_left=False, value=None, cover=40.0),
    dict(tree_id=1, node_id=3, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, value=0.3, cover=45.0),
    dict(tree_id=1, node_id=4, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, value=-0.2, cover=15.0),
    dict(tree_id=1, node_id=5, feature="c", threshold=0.0, left_child=7, right_child=8, missing_left=False, value=None, cover=30.0),
    dict(tree_id=1, node_id=6, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, value=0.9, cover=10.0),
    dict(tree_id=1, node_id=7, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, value=0.1, cover=12.0),
    dict(tree_id=1, node_id=8, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, value=-0.5, cover=18.0),
    dict(tree_id=2, node_id=0, feature="c", threshold=1.0, left_child=1, right_child=2, missing_left=True, value=None, cover=100.0),
    dict(tree_id=2, node_id=1, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, value=0.4, cover=70.0),
    dict(tree_id=2, node_id=2, feature=None, threshold=None, left_child=None, right_child=None, missing_left=None, value=-0.6, cover=30.0),
]
FEATURES = ["a", "b", "c", "d"]


def _expected_value(tree, node_id, x, known):
    """Path-dependent value of one tree: follow x on known features, else weight by cover."""
    n = tree[node_id]
    if n["feature"] is None:
        return n["value"]
    f = FEATURES.index(n["feature"])
    if f in known:
        v = x[f]
        left = n["missing_left"] if math.isnan(v) else v <= n["threshold"]
        return _expected_value(tree, n["left_child"] if left else n["right_child"], x, known)
    lc, rc = tree[n["left_child"]], tree[n["right_child"]]
    return (lc["cover"] * _expected_value(tree, lc["node_id"], x, known) + rc["cover"] * _expected_value(tree, rc["node_id"], x, known)) / n["cover"]


def _brute_force(ens, x):
    k = len(FEATURES)

    def v(subset):
        return sum(_expected_value(t, 0, x, set(subset)) for t in ens.trees.values())

    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for r in range(k):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(k - len(s) - 1) / math.factorial(k)
                phi[i] += w * (v(s + (i,)) - v(s))
    return phi, v(())


@pytest.mark.parametrize("row", [[0.2, 1.0, -1.0, 0.0], [0.2, float("nan"), 2.0, 5.0], [3.0, 9.0, float("nan"), 1.0], [1.0, 2.0, 0.5, 0.0]])
def test_shap_equals_brute_force(row):
    ens = TreeEnsemble(NODES, FEATURES)
    x = np.array([row])
    got = shap_values(ens, x)[0]
    want, base = _brute_force(ens, row)
    assert got == pytest.approx(want, abs=1e-12)
    assert ens.base_value() == pytest.approx(base)
    assert base + got.sum() == pytest.approx(ens.margin_numpy(x)[0])
    assert got[3] == 0.0


def test_spark_margin_matches_numpy(spark):
    ens = TreeEnsemble(NODES, FEATURES)
    rows = [(0.2, 1.0, -1.0, 0.0), (0.2, None, 2.0, 5.0), (3.0, 9.0, None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(ens.margin()).collect()]
    x = np.array([[np.nan if v is None else v for v in r] for r in rows])
    assert got == pytest.approx(list(ens.margin_numpy(x)))


def test_bundle_explanations_add_up(spark, sf_small):
    bundle = load_bundle(spark, sf_small)
    ens = TreeEnsemble(bundle.trees, bundle.features)
    wide = assemble(applications(spark, sf_small), bundle, "application_id")
    margins = {r[0]: r[1] for r in wide.select("application_id", ens.margin().alias("m")).distinct().collect()}
    long = explain(wide, ens, "application_id", mode="long")
    sums = long.groupBy("application_id").agg(F.sum("contribution").alias("s"), F.first("base_value").alias("b")).collect()
    copies = {r[0]: r[1] for r in wide.groupBy("application_id").count().collect()}
    for r in sums:
        assert r["b"] + r["s"] / copies[r["application_id"]] == pytest.approx(margins[r["application_id"]], abs=1e-9)
    pd = wide.select(sigmoid(ens.margin()).alias("pd")).agg(F.min("pd"), F.max("pd")).collect()[0]
    assert 0.0 < pd[0] <= pd[1] < 1.0


def test_top_factors_and_waterfall(spark, sf_small):
    bundle = load_bundle(spark, sf_small)
    ens = TreeEnsemble(bundle.trees, bundle.features)
    wide = assemble(applications(spark, sf_small), bundle, "application_id").limit(20)
    top = explain(wide, ens, "application_id", mode="top").collect()
    assert {r["rank"] for r in top} == set(range(1, 11))
    assert all((r["direction"] == "Increases Risk") == (r["contribution"] >= 0) for r in top)
    steps = explain(wide, ens, "application_id", mode="waterfall").collect()
    assert all(r["end_value"] == pytest.approx(r["start_value"] + r["contribution"]) for r in steps)


def test_large_ensembles_score_as_compiled_ones(spark, monkeypatch):
    values = [None, float("nan"), 0.0, 1.0, 2.0, 3.0]
    rows = spark.createDataFrame(list(itertools.product(values, repeat=3)), "a double, b double, c double")
    ensemble = TreeEnsemble(NODES, ["a", "b", "c"])
    compiled = [r[0] for r in rows.select(ensemble.margin()).collect()]
    monkeypatch.setattr(trees, "COMPILED_NODES", 3)
    assert "CASE" not in str(ensemble.margin()) and [r[0] for r in rows.select(ensemble.margin()).collect()] == compiled
