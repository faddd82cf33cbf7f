"""Whitening: embeddings turned and scaled so that their leading components are uncorrelated with
variance one.

Tasks keep the eigendecomposition of the rows they have seen and update it as rows come in (see
``spectrum``); these are merged pairwise, in groups spread over tasks, then on the driver. That
basis is refined in one more pass: the covariance is taken within it, in tasks, and the small
matrix that comes back gives the final components (Rayleigh-Ritz). What a task sends is one
matrix with a row and a column per dimension, whatever the number of embeddings.

Rows whose vector is null, empty, or holds a null or non-finite entry are left out, and so are
those of another length than most (of two equally common ones the longer counts). Each distinct
vector counts once, so copies don't weigh. Components without variance are not returned.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from creditrisk.llm.spectrum import Spectrum
from creditrisk.session import ship_package
from creditrisk.sources.sinks import materialise
from creditrisk.sources.tables import read_table

COMPONENTS = 4
#: Steps to one unit of an embedding entry in fixed point, so that sums are exact.
SCALE = 256
#: A component with less than this share of the largest variance has none.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Fitted components of ``n`` distinct vectors with these ``sums``."""

    n: int
    sums: list
    components: np.ndarray  # a column each, by falling variance
    variances: np.ndarray
    total_variance: float

    def matrix(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """Whether a vector has entries, and only finite ones."""
    bad = F.exists(vector, lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == math.inf))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _merged(rows: DataFrame, column: str, start: Callable, add: Callable, merge: Callable):
    """Fold all vectors into one small state: in each task, then in groups of tasks, then here.

    ``start()`` is an empty state, ``add(state, matrix)`` takes rows, ``merge(a, b)`` two states.
    """
    ship_package(rows.sparkSession)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                state = add(start() if state is None else state, _matrix(batch.column(0)))
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(state)], pa.binary())], ["state"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = [pickle.loads(state) for batch in batches for state in batch.column(0).to_pylist()]
        if states:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(reduce(merge, states))], pa.binary())], ["state"])

    vectors = rows.select(column)
    states = vectors.mapInArrow(gather, "state binary")
    tasks = vectors.rdd.getNumPartitions()
    if tasks > 16:
        states = states.repartition(math.isqrt(tasks)).mapInArrow(combine, "state binary")
    found = [pickle.loads(row.state) for row in states.toLocalIterator()]
    return reduce(merge, found) if found else None


def _add_rows(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    spectrum.add_rows(rows)
    return spectrum


def _add_spectrum(spectrum: Spectrum, other: Spectrum) -> Spectrum:
    spectrum.add(other)
    return spectrum


def fit_whitening(distinct: DataFrame, column: str) -> Whitening | None:
    """Fit on a stored table of distinct, usable vectors of one length. None without variance."""
    first = distinct.select(F.size(column).alias("size")).first()
    if first is None:
        return None
    size = first["size"]
    spectrum = _merged(distinct, column, lambda: Spectrum.empty(size), _add_rows, _add_spectrum)
    mean, basis = spectrum.sums / spectrum.n, np.linalg.qr(spectrum.vectors[:, ::-1])[0]

    def products(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
        inside = (rows - mean) @ basis
        return total + inside.T @ inside

    covariance = _merged(distinct, column, lambda: np.zeros((size, size)), products, np.add) / spectrum.n
    values, turn = np.linalg.eigh(covariance)
    kept = np.flatnonzero(values > NO_VARIANCE * values[-1])[::-1]
    if values[-1] <= 0:
        return None
    components = basis @ turn[:, kept]
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(kept))])
    return Whitening(spectrum.n, spectrum.sums.tolist(), components, values[kept], float(np.trace(covariance)))


def identity_error(distinct: DataFrame, column: str, fitted: Whitening, components: int = COMPONENTS) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    mean, matrix = np.array(fitted.sums) / fitted.n, fitted.matrix()[:, :components]

    def moments(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(rows)), (rows - mean) @ matrix])
        return total + white.T @ white

    size = matrix.shape[1] + 1
    total = _merged(distinct, column, lambda: np.zeros((size, size)), moments, np.add) / fitted.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size - 1)).max())


def whiten(rows: DataFrame, column: str, name: str, fitted: Whitening, components: int = COMPONENTS) -> DataFrame:
    """All columns of ``rows`` and the leading components of each vector as the array ``name``."""
    ship_package(rows.sparkSession)
    at, mean, matrix = rows.columns.index(column), np.array(fitted.sums) / fitted.n, fitted.matrix()[:, :components]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (_matrix(batch.column(at)) - mean) @ matrix if batch.num_rows else np.empty((0, matrix.shape[1]))
            ends = np.arange(len(white) + 1, dtype=np.int32) * matrix.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], [*batch.schema.names, name])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(name, ArrayType(DoubleType()))]))


def whitened_components(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per usable embedding and component, in fixed point of ``scale`` steps to a unit.

    ``component`` from 1 by falling variance; ``n`` distinct vectors; ``deviation``, the squared
    distance from their mean times n^2, exact, or an error where it exceeds a long; ``whitened``;
    ``explained``, the component's share of all variance; ``identity_error`` (see above).
    """
    entries = F.transform(F.col(vector), lambda e: F.floor(e.cast("double") * scale).cast("long"))
    fixed = embeddings.where(usable(F.col(vector))).select(key, entries.alias("x"))
    distinct = materialise(fixed.select("x").distinct(), "distinct-vectors")
    common = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = embeddings.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    same_length = distinct.where(F.size("x") == (common["size"] if common else 0))
    fitted = fit_whitening(same_length, "x")
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<long>")
    from_mean = F.zip_with("x", sums, lambda x, s: x * fitted.n - s)
    white = whiten(fixed.where(F.size("x") == common["size"]), "x", "white", fitted, components)
    measured = white.select(key, F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, e: total + e * e).alias("deviation"), F.posexplode("white").alias("place", "whitened"))
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:components]])
    return measured.select(
        key,
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(same_length, "x", fitted, components)).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitened_components(read_table(spark, table_dir, "embeddings"))
