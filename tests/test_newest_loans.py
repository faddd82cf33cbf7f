"""Training on older loans, areas under the curve for several groups at once, and features that repeat others."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditrisk.functions.columns import issue_month
from creditrisk.operators.metrics import rank_metrics, roc_auc_by_group
from creditrisk.operators.profiling import redundant_columns
from creditrisk.plans import preprocess


def test_only_english_months_in_one_form_are_read(spark):
    texts = ["Dec-2018", "May-0999", "dec-2018", "Dec-18", " Dec-2018", "Dec-2018\n", "Dez-2018", "", None]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(issue_month(F.col("t"))).collect()
    assert [r[0] for r in read] == [datetime.date(2018, 12, 1), datetime.date(999, 5, 1), *[None] * 7]


def test_auc_of_each_group_equals_its_own(spark):
    draw = np.random.default_rng(1)
    scores, labels = draw.random(4000).round(2).tolist(), (draw.random(4000) < 0.3).astype(int).tolist()
    # Group 5 has defaults only.
    rows = spark.createDataFrame([(i % 6, s, 1 if i % 6 == 5 else y) for i, (s, y) in enumerate(zip(scores, labels))], "g int, s double, y int")
    found = roc_auc_by_group(rows, "s", "y", "g")
    assert set(found) == {0, 1, 2, 3, 4}
    for g, auc in found.items():
        assert auc == pytest.approx(rank_metrics(rows.where(F.col("g") == g), "s", "y")["roc_auc"], rel=1e-12)


def test_only_kept_features_make_others_redundant(spark):
    a = np.random.default_rng(0).normal(size=(3, 500))
    # b repeats a; c is close to b but less so to a, and stays; e repeats c, turned round.
    b, c = a[0] + 0.6 * a[1], a[0] + 1.2 * a[1]
    assert np.corrcoef(b, c)[0, 1] > 0.8 > np.corrcoef(a[0], c)[0, 1]
    data = np.column_stack([a[0], b, c, np.full(500, 7.0), -c + 0.1 * a[2]])
    frame = spark.createDataFrame(data.tolist(), "a double, b double, c double, d double, e double")
    found = redundant_columns(frame, list("abcde"))
    assert [f[:2] for f in found] == [(True, None), (False, "a"), (True, None), (False, None), (False, "c")]
    assert found[4][2] == pytest.approx(np.corrcoef(data[:, 2], data[:, 4])[0, 1])


def test_pruned_loans_keep_the_amount_asked_for(spark, sf_small):
    rows = {r.feature: r for r in preprocess.prune_redundant_features(spark, sf_small).collect()}
    assert rows["loan_amnt"].kept and rows["funded_amnt"].repeats == "loan_amnt" and "is_default" not in rows
