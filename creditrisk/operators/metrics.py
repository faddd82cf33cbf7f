"""Quality of a risk score against a 0/1 label.

Rank metrics reduce the rows to one row per distinct score with its positive and negative
counts (partially aggregated before the shuffle), then take running totals in score order
with bucketed prefix sums (see ``ranking.running_totals_by_value``). Nothing global runs
in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditrisk.operators.ranking import running_totals_by_value


def score_counts(df: DataFrame, score: Column | str, label: Column | str, weight: Column | str | None = None) -> DataFrame:
    """(score, pos, neg) per distinct non-null score."""
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    w = F.lit(1.0) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    return (
        df.select(s.cast("double").alias("score"), y.cast("double").alias("_y"), w.cast("double").alias("_w"))
        .where(F.col("score").isNotNull())
        .groupBy("score")
        .agg(F.sum(F.col("_y") * F.col("_w")).alias("pos"), F.sum((F.lit(1.0) - F.col("_y")) * F.col("_w")).alias("neg"))
    )


def rank_metrics(df: DataFrame, score: Column | str, label: Column | str) -> dict:
    """n_pos, n_neg, ROC-AUC (ties count half) and average precision of one score."""
    counts = score_counts(df, score, label)
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()[0]
    p, n = totals["p"] or 0.0, totals["n"] or 0.0
    if p == 0 and n == 0:
        return {"n_pos": 0, "n_neg": 0, "roc_auc": None, "average_precision": None}
    ranked = running_totals_by_value(counts, "score", ["pos", "neg"])
    tp = F.lit(p) - F.col("pos_below")
    fp = F.lit(n) - F.col("neg_below")
    agg = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))).alias("auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * tp / (tp + fp))).alias("ap_num"),
    ).collect()[0]
    auc = (agg["auc_num"] / (p * n)) if p > 0 and n > 0 else None
    ap = (agg["ap_num"] / p) if p > 0 else None
    return {"n_pos": int(round(p)), "n_neg": int(round(n)), "roc_auc": auc, "average_precision": ap}


def roc_auc_by_group(df: DataFrame, score: str, label: str, group: str) -> dict:
    """ROC-AUC (ties count half) of each group that has both labels, for a few dozen groups at most.

    All groups share one pass in score order, each with its own pair of running totals.
    """
    groups = [r[0] for r in df.select(group).distinct().collect()]
    own = {(i, y): F.count_if(F.col(group).eqNullSafe(F.lit(g)) & (F.col(label) == y)).cast("double").alias(f"_{y}_{i}") for i, g in enumerate(groups) for y in (0, 1)}
    if not own:
        return {}
    counts = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score")).agg(*own.values())
    ranked = running_totals_by_value(counts, "score", [f"_{y}_{i}" for i, y in own])
    sums = []
    for i in range(len(groups)):
        neg, pos = F.col(f"_0_{i}"), F.col(f"_1_{i}")
        sums += [F.sum(neg).alias(f"n{i}"), F.sum(pos).alias(f"p{i}"), F.sum(pos * (F.col(f"_0_{i}_below") + neg / 2)).alias(f"won{i}")]
    row = ranked.agg(*sums).first()
    return {g: row[f"won{i}"] / (row[f"n{i}"] * row[f"p{i}"]) for i, g in enumerate(groups) if row[f"n{i}"] and row[f"p{i}"]}


def confusion(df: DataFrame, predicted: Column, label: Column) -> dict:
    row = df.agg(
        F.count_if((predicted == 1) & (label == 1)).alias("tp"),
        F.count_if((predicted == 1) & (label == 0)).alias("fp"),
        F.count_if((predicted == 0) & (label == 1)).alias("fn"),
        F.count_if((predicted == 0) & (label == 0)).alias("tn"),
    ).collect()[0]
    return row.asDict()


def _ratio(a: float, b: float) -> float:
    return a / b if b else 0.0


def f1_from_counts(tp: int, fp: int, fn: int) -> dict:
    return {
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def classification_report_rows(c: dict) -> list[tuple]:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' from confusion counts."""
    tp, fp, fn, tn = c["tp"], c["fp"], c["fn"], c["tn"]
    one = f1_from_counts(tp, fp, fn)
    zero = f1_from_counts(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    rows = [
        ("0", zero["precision"], zero["recall"], zero["f1"], s0),
        ("1", one["precision"], one["recall"], one["f1"], s1),
        ("accuracy", None, None, _ratio(tp + tn, total), total),
    ]
    macro = tuple((zero[k] + one[k]) / 2 for k in ("precision", "recall", "f1"))
    weighted = tuple(_ratio(zero[k] * s0 + one[k] * s1, total) for k in ("precision", "recall", "f1"))
    rows.append(("macro avg", *macro, total))
    rows.append(("weighted avg", *weighted, total))
    return rows
