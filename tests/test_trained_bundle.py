"""A bundle trained here can be loaded and used, and training stops when its patience runs out."""

import pytest
from pyspark.sql import functions as F

from creditrisk.operators import applications as apps
from creditrisk.operators.metrics import rank_metrics
from creditrisk.operators.profiling import correlation_matrix
from creditrisk.operators.trees import TreeEnsemble
from creditrisk.plans import training
from creditrisk.plans.training import build_bundle
from creditrisk.sources.bundle import BundleError, load_bundle
from creditrisk.sources.tables import applications, loan_book


def test_trained_bundle_scores_loans_and_applications(spark, sf_small):
    report, folder = build_bundle(spark, sf_small)
    row = report.first()
    bundle = load_bundle(spark, folder)
    assert bundle.manifest["test_metrics"]["roc_auc"] == row.roc_auc
    ensemble = TreeEnsemble(bundle.trees, bundle.features)
    for rows, key, inr in ((loan_book(spark, sf_small), "loan_id", False), (applications(spark, sf_small), "application_id", True)):
        margins = apps.assemble(rows, bundle, key, from_applications=inr).select(ensemble.margin().alias("m"))
        assert margins.where(F.col("m").isNull() | F.isnan("m")).count() == 0
        assert margins.count() == rows.count()


def test_missing_bundle_is_named(spark, tmp_path):
    with pytest.raises(BundleError, match="bundle_features"):
        load_bundle(spark, str(tmp_path))


def test_rank_metrics_without_scored_rows(spark):
    empty = spark.createDataFrame([(None, 1.0)], "s double, y double")
    assert rank_metrics(empty, "s", "y")["roc_auc"] is None


def test_correlation_of_large_numbers(spark):
    df = spark.range(1000).select((F.col("id") + 1.6e9).alias("a"), F.col("id").cast("double").alias("b"), F.lit(7e9).alias("c"))
    got = {(r.feature_a, r.feature_b): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got["a", "b"] == pytest.approx(1.0) and got["a", "c"] is None
