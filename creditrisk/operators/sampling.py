"""Exact-size samples, label-stratified splits and class weights.

Rows are ordered by a seeded hash of their key (see ``ranking``); a split or sample is a set
of position ranges per label, so sizes are exact and the choice does not depend on row
order or partitioning. Copies of a key are interchangeable and take consecutive positions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditrisk.operators.ranking import segment_rows

SPLIT_SEED = 42


def label_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_sizes(n: int, test_size: float = 0.2, val_size: float = 0.2) -> tuple[int, int, int]:
    """(train, validation, test) for one label: test ceil(test_size n), then validation
    ceil(val_size / (1 - test_size) of the rest)."""
    test = math.ceil(round(test_size * n, 9))
    share = val_size / (1.0 - test_size)
    val = math.ceil(round(share * (n - test), 9))
    return n - test - val, val, test


def split_cuts(counts: dict, test_size: float = 0.2, val_size: float = 0.2) -> list:
    cuts = []
    for lab, n in counts.items():
        train, val, test = split_sizes(n, test_size, val_size)
        cuts += [((lab,), "test", 0, test), ((lab,), "validation", test, test + val), ((lab,), "train", test + val, n)]
    return cuts


def stratified_split(
    df: DataFrame, key: str, label: str, seed: int = SPLIT_SEED, test_size: float = 0.2, val_size: float = 0.2, split_col: str = "split"
) -> DataFrame:
    """Every row once with ``split`` in train / validation / test, exact sizes per label."""
    cuts = split_cuts(label_counts(df, label), test_size, val_size)
    return segment_rows(df, key, seed, cuts, strata=[label], segment_col=split_col)


def subsample_quotas(counts: dict, size: int) -> dict:
    """Largest-remainder quotas: floor(size n_l / n), leftovers to the largest remainders
    (ties to the smaller label). All rows when the table is no larger than ``size``."""
    total = sum(counts.values())
    if total <= size:
        return dict(counts)
    exact = {lab: size * n / total for lab, n in counts.items()}
    quotas = {lab: int(math.floor(v)) for lab, v in exact.items()}
    missing = size - sum(quotas.values())
    order = sorted(counts, key=lambda lab: (-(exact[lab] - quotas[lab]), lab))
    for lab in order[:missing]:
        quotas[lab] += 1
    return quotas


def stratified_subsample(df: DataFrame, key: str, label: str, size: int, seed: int = SPLIT_SEED) -> DataFrame:
    """A label-stratified sample of exactly ``size`` rows (all rows when fewer)."""
    quotas = subsample_quotas(label_counts(df, label), size)
    cuts = [((lab,), "sample", 0, q) for lab, q in quotas.items()]
    return segment_rows(df, key, seed, cuts, strata=[label], segment_col="_sample", sample=True).drop("_sample")


def scale_pos_weight(counts: dict) -> float:
    """Negatives over positives; 1.0 without positives."""
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    return neg / pos if pos else 1.0


def balanced_weights(counts: dict) -> dict:
    """Weight per label so each label carries half the total: n / (2 n_label)."""
    total = sum(counts.values())
    return {lab: total / (2.0 * n) for lab, n in counts.items() if n}


def weight_column(label: str, weights: dict):
    expr = F.lit(None).cast("double")
    for lab, w in weights.items():
        expr = F.when(F.col(label) == F.lit(lab), F.lit(float(w))).otherwise(expr)
    return expr
