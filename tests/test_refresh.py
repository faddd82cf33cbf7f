"""Search over boosting settings, and refreshing the model with known outcomes."""

import math

import pytest
from creditrisk.plans import preprocess, training
from creditrisk.plans.scoring import score_applications
from creditrisk.plans.training import BoostSetting
from creditrisk.session import output_path
from creditrisk.sources.bundle import BundleError, load_bundle, publish_bundle, published_bundle


def test_best_setting_is_saved(spark, sf_small):
    settings = [BoostSetting(), BoostSetting(rate=0.3, depth=2), BoostSetting(depth=1, leaf_rows=200)]
    report, folder = training.tune_boosting(spark, preprocess.split_book(spark, sf_small), settings, max_rounds=4, patience=2)
    rows = sorted(report.collect())
    assert [r.trial for r in rows] == [1, 2, 3] and [r.settings for r in rows] == [str(s) for s in settings]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].pr_auc == max(r.pr_auc for r in rows)
    manifest = load_bundle(spark, folder).manifest
    assert manifest["rounds"] == chosen[0].n_rounds and manifest["test_metrics"]["pr_auc"] == chosen[0].test_pr_auc
    assert all((r.test_pr_auc is None) != r.chosen for r in rows)


def test_published_bundle_is_the_last(spark):
    registry = output_path(spark, "registry")
    with pytest.raises(BundleError, match="no bundle"):
        published_bundle(spark, registry)
    for folder in ("a", "b", "a"):
        publish_bundle(spark, registry, folder)
        assert published_bundle(spark, registry) == folder
