"""Incremental eigendecomposition and whitened embeddings against numpy on whole tables."""

import math
import os

import numpy as np
import pytest

from creditrisk.llm.spectrum import Spectrum
from creditrisk.llm.whitening import embedding_components, whitened_components


def rows_of(kind, size, count):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(count, size)) * rng.uniform(0.1, 3, size)
    if kind == "integers":
        return np.floor(3 * rows)
    if kind == "flat":
        rows[:, size // 2 :] = 0
    return np.repeat(rows[: count // 4 + 1], 4, axis=0) * 1e6 if kind == "repeated" else rows


@pytest.mark.parametrize("kind", ["normal", "integers", "flat", "repeated"])
@pytest.mark.parametrize(("size", "count", "step"), [(1, 5, 1), (3, 10, 1), (8, 300, 50), (40, 900, 300), (12, 30, 7)])
def test_updates_follow_the_scatter_matrix(kind, size, count, step):
    rows = rows_of(kind, size, count)
    one, other = Spectrum.empty(size), Spectrum.empty(size)
    for first in range(0, len(rows), step):
        (one if first < len(rows) // 2 else other).add_rows(rows[first : first + step])
    one.add(other)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    tolerance = 1e-12 * max(np.trace(scatter), 1e-300)
    assert np.abs(one.vectors * one.values @ one.vectors.T - scatter).max() <= tolerance
    assert np.abs(one.values - np.linalg.eigvalsh(scatter)).max() <= tolerance
    assert np.abs(one.vectors.T @ one.vectors - np.eye(size)).max() < 1e-12
    assert one.n == len(rows)


def check(found, vectors, components=4):
    """``found`` rows against plain numpy over ``vectors``: {key: list}."""
    fixed = {k: np.floor(256 * np.array(v, float)).astype(int) for k, v in vectors.items()}
    fit = np.unique(np.array(list(fixed.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(fit.shape[1], -1))
    kept = min(components, int((values > 1e-9 * values[-1]).sum()))
    assert len(found) == kept * len(fixed)
    signs = {}
    for r in found:
        value, axis = values[-r.component], turn[:, -r.component]
        plain = (fixed[r.vec_id] - sums / n) @ axis / math.sqrt(value)
        if abs(plain) > 1e-6:
            assert signs.setdefault(r.component, np.sign(plain * r.whitened)) == np.sign(plain * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(plain), rel=1e-8, abs=1e-8)
        assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-9
        assert (r.n, r.deviation) == (n, int(((n * fixed[r.vec_id] - sums) ** 2).sum()))


def test_every_embedding_of_a_table(spark, sf_small):
    table = spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).select("vec_id", "embedding").collect()
    check(embedding_components(spark, sf_small).collect(), {r.vec_id: r.embedding for r in table})


def test_odd_rows_and_copies(spark):
    rng = np.random.default_rng(2)
    good = {i: rng.normal(size=3).tolist() for i in range(60)}
    good |= {100 + i: good[0] for i in range(40)}  # copies, which count once
    good[60] = [0.0, -0.0, 5.0]
    odd = [(-1, None), (-2, []), (-3, [1.0, None, 2.0]), (-4, [1.0, math.nan, 2.0]), (-5, [math.inf, 0.0, 0.0]), (-6, [1.0, 2.0])]
    schema = "vec_id long, embedding array<double>, n string, x int, white int"
    rows = spark.createDataFrame([(k, v, "n", 1, 2) for k, v in [*good.items(), *odd]], schema)
    found = whitened_components(rows.repartition(20)).collect()
    check(found, good)
    assert whitened_components(rows.where("vec_id < 0 and vec_id > -6")).collect() == []
    assert whitened_components(rows.where("vec_id >= 100")).collect() == []  # one distinct vector has no variance


def test_direction_without_variance_is_left_out(spark):
    vectors = {i: [i / 8.0, 1.5, i / 4.0, (i % 3) / 2.0] for i in range(50)}
    found = whitened_components(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")).collect()
    check(found, vectors)
    assert {r.component for r in found} == {1, 2}
