"""Hand-worked cases for the operators, on small tables the tests build."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditrisk.functions import columns as fc
from creditrisk.operators import stats
from creditrisk.operators import cleaning, metrics, profiling, sampling, stats


def test_default_labels(spark):
    df = spark.createDataFrame([("Charged Off",), ("In Grace Period",), ("Current",), (None,)], "loan_status string")
    rows = df.select(fc.default_flag("loan_status").alias("a"), fc.broad_default_flag("loan_status").alias("b")).collect()
    assert [r["a"] for r in rows] == [1, 0, 0, 0]
    assert [r["b"] for r in rows] == [1, 1, 0, 0]


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert stats.medians(df, ["x"])["x"] == 2.5
    filled = cleaning.apply_fill(df, {"x": 2.5}).collect()
    assert filled[-1]["x"] == 2.5


def test_exact_quantiles_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([np.full(20_000, 5.0), rng.normal(size=40_000).round(3)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    got = stats.column_quantiles(df, ["x"], [0.01, 0.25, 0.5, 0.9, 0.99], accuracy=2000)["x"]
    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(values, p)), abs=1e-12)


def test_mode_ties_and_empty_column(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), (None, None)], "s string, e string")
    modes = cleaning.fit_modes(df, ["s", "e"])
    assert modes == {"s": "a", "e": "Unknown"}


def test_winsorize_keeps_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    limits = cleaning.fit_clip_limits(df, ["x"], 0.25, 0.75)
    assert limits["x"] == (1.75, 4.75)
    out = [r["x"] for r in cleaning.apply_clip(df, limits).collect()]
    assert out == [1.75, 2.0, 3.0, 4.75, None]


def test_fixed_ordinal_codes(spark):
    df = spark.createDataFrame([("Z", "B4", "Unknown"), ("A", "Z9", "other"), ("G", "G5", "10+ years")], "grade string, sub_grade string, emp_length string")
    rows = cleaning.apply_fixed_ordinals(df).collect()
    assert [tuple(r) for r in rows] == [(4.0, 9.0, 0.0), (1.0, 17.0, 5.0), (7.0, 35.0, 10.0)]


def test_sparse_and_variance_filters(spark):
    df = spark.createDataFrame([(1.0, None, 0.0), (None, None, 2.0), (3.0, None, 0.0), (None, 4.0, 2.0)], "a double, b double, c double")
    shares = {r["column"]: r["dropped"] for r in profiling.null_shares(df).collect()}
    assert shares == {"a": False, "b": True, "c": False}
    pair = spark.createDataFrame([(0.0,), (2.0,)], "v double")
    assert profiling.variance_filter_sample(pair, ["v"], threshold=2.0).collect()[0]["dropped"] is False
    assert profiling.variance_filter_population(pair, ["v"], threshold=1.0).collect()[0]["kept"] is False


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    assert [r["n"] for r in profiling.histogram(df, "x", bins=2).collect()] == [1, 2]


def test_upper_fence_outliers(spark):
    df = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in enumerate([1, 2, 3, 4, 100, None])], "loan_id bigint, x double")
    out = profiling.upper_fence_outliers(df, "x").collect()
    assert [(r["x"], r["fence"]) for r in out] == [(100.0, 7.0)]
    report = profiling.outlier_report(df, ["x"]).collect()[0]
    assert report["n_outliers"] == 1 and report["outlier_pct"] == pytest.approx(100 / 6)


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3.0), (2.0, 5.0, 3.0), (None, 3.0, 3.0), (4.0, 4.0, 3.0), (9.0, None, 3.0)], "a double, b double, k double")
    got = {(r["feature_a"], r["feature_b"]): r for r in profiling.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert got[("a", "b")]["corr"] == pytest.approx(0.576557, abs=1e-6)
    assert got[("a", "b")]["n_pairs"] == 3
    assert got[("a", "k")]["corr"] is None


def _split_input(spark, copies=0):
    rows = [(i, 0) for i in range(80)] + [(100 + i, 1) for i in range(20)]
    # Exact copies of a few rows, as a re-delivered export would hold them.
    rows += [(0, 0)] * copies + [(100, 1)] * copies
    return spark.createDataFrame(rows, "loan_id bigint, is_default int")


def test_stratified_split_sizes(spark):
    out = sampling.stratified_split(_split_input(spark), "loan_id", "is_default").groupBy("split", "is_default").count().collect()
    sizes = {(r["split"], r["is_default"]): r["count"] for r in out}
    assert sizes == {("train", 0): 48, ("train", 1): 12, ("validation", 0): 16, ("validation", 1): 4, ("test", 0): 16, ("test", 1): 4}


def test_split_keeps_copies_and_ignores_partitioning(spark):
    df = _split_input(spark, copies=30)
    a = sorted(tuple(r) for r in sampling.stratified_split(df, "loan_id", "is_default").collect())
    b = sorted(tuple(r) for r in sampling.stratified_split(df.repartition(5).orderBy(F.rand(3)), "loan_id", "is_default").collect())
    assert a == b
    assert len(a) == 160


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "loan_id")
    a = sorted(r[0] for r in profiling.sample_n(df, 777, key="loan_id").collect())
    b = sorted(r[0] for r in profiling.sample_n(df.repartition(3), 777, key="loan_id").collect())
    assert len(a) == 777 and a == b and len(set(a)) == 777


def test_subsample_quotas():
    assert sampling.subsample_quotas({0: 7104, 1: 896}, 1000) == {0: 888, 1: 112}
    assert sampling.subsample_quotas({0: 5, 1: 3}, 10) == {0: 5, 1: 3}


def test_class_weights():
    assert sampling.scale_pos_weight({0: 80, 1: 20}) == 4.0
    assert sampling.scale_pos_weight({0: 80}) == 1.0
    assert sampling.balanced_weights({0: 80, 1: 20}) == {0: 0.625, 1: 2.5}


def test_rank_metrics(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    m = metrics.rank_metrics(df, "s", "y")
    assert m["roc_auc"] == pytest.approx(0.75)
    assert m["average_precision"] == pytest.approx(0.833333, abs=1e-6)


def test_rank_metrics_against_brute_force(spark):
    rng = np.random.default_rng(1)
    s = rng.integers(0, 40, 3000) / 7.0
    y = (rng.random(3000) < 0.2 + s / 20).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int")
    m = metrics.rank_metrics(df, "s", "y")
    pos, neg = s[y == 1], s[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    ap = 0.0
    for t in np.unique(s)[::-1]:
        flag = s >= t
        tp = (flag & (y == 1)).sum()
        ap += ((s == t) & (y == 1)).sum() / len(pos) * tp / flag.sum()
    assert m["roc_auc"] == pytest.approx(auc)
    assert m["average_precision"] == pytest.approx(ap)


def test_installment_rules(spark):
    df = spark.createDataFrame([(1_200_000.0, 12.5, " 36 months"), (1_200_000.0, 12.5, " 60 months"), (1_200_000.0, 0.0, "36 months")], "p double, r double, t string")
    out = [r[0] for r in df.select(fc.amortised_installment(F.col("p"), F.col("r"), F.col("t"))).collect()]
    assert out == [40144.35, 26997.53, 33333.33]


def test_loss_decision_and_class(spark):
    df = spark.createDataFrame([(0.0999,), (0.10,), (0.20,), (0.35,), (None,)], "pd double")
    rows = df.select(fc.approval_decision(F.col("pd")).alias("d"), fc.risk_class(F.col("pd")).alias("c")).collect()
    assert [r["d"] for r in rows] == ["Approved", "Approved", "Rejected", "Rejected", None]
    assert [r["c"] for r in rows] == ["Low", "Medium", "High", "Critical", None]
    assert spark.range(1).select(fc.expected_loss(F.lit(0.2), F.lit(1_200_000.0))).collect()[0][0] == pytest.approx(120_000.0)


def test_readable_labels():
    assert fc.readable_label("delinq_2yrs") == "Delinq 2Yrs"
    assert fc.readable_label("installment_to_income_ratio") == "Installment To Income Ratio"


def test_frequency_dictionary_lookup(spark):
    from creditrisk.plans.preprocess import category_dictionary_frame

    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    table = {r["category"]: (r["n"], r["freq"], r["is_mode"]) for r in category_dictionary_frame(df, ["c"]).collect()}
    assert table == {"a": (3, 0.75, True), "b": (1, 0.25, False)}


def test_kernel_density_integrates_to_one(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(10, 2, 500)], "x double")
    rows = profiling.kernel_density(df, "x", points=200).orderBy("point").collect()
    xs = np.array([r["x"] for r in rows])
    ys = np.array([r["density"] for r in rows])
    assert len(rows) == 200
    assert float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs))) == pytest.approx(1.0, abs=0.01)
    assert math.isclose(xs[0], min(r["x"] for r in rows))


def test_value_counts_rank_matches_a_sort(spark):
    rng = np.random.default_rng(3)
    # Many values share a count (ties broken by value), one value is hot, and nulls are left out.
    words = [f"w{int(i):03d}" for i in rng.integers(0, 400, size=3_000)] + ["hot"] * 2_000 + [None] * 50
    df = spark.createDataFrame([(w,) for w in words], "s string").repartition(5)
    got = {r["value"]: (r["n"], r["rank"], r["share"]) for r in profiling.value_counts(df, "s").collect()}
    counts = {}
    for w in words:
        if w is not None:
            counts[w] = counts.get(w, 0) + 1
    order = sorted(counts, key=lambda w: (-counts[w], w))
    total = sum(counts.values())
    assert set(got) == set(counts)
    for rank, w in enumerate(order, start=1):
        assert got[w] == (counts[w], rank, pytest.approx(counts[w] / total))


def test_exact_quantiles_narrow_large_brackets(spark, monkeypatch):
    # A tiny fetch limit forces the narrowing pass, including a bracket filled by one hot value.
    monkeypatch.setattr(stats, "MAX_BRACKET_ROWS", 50)
    rng = np.random.default_rng(11)
    values = np.concatenate([np.full(15_000, 2.0), rng.integers(0, 5_000, size=25_000) / 7.0])
    rows = [(float(v), "a" if i % 3 else "b") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "x double, g string").repartition(6)
    probs = [0.0, 0.01, 0.3, 0.5, 0.77, 1.0]
    got = stats.column_quantiles(df, ["x"], probs, accuracy=500)["x"]
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(values, p)), abs=1e-12)
    grouped = stats.exact_quantiles(df, ["x"], [0.25, 0.9], group_col="g", accuracy=500)
    for g in ("a", "b"):
        part = np.array([v for v, gg in rows if gg == g])
        for p in (0.25, 0.9):
            assert grouped[(g, "x", p)] == pytest.approx(float(np.quantile(part, p)), abs=1e-12)


def test_dictionary_of_any_size(spark, monkeypatch):
    # One value holds a third of the rows, many hold one, some are null or unseen.
    monkeypatch.setattr(cleaning, "MAP_LITERAL_LIMIT", 10)
    values = ["hot"] * 100 + [None] * 50 + ["warm"] * 40 + [f"v{i}" for i in range(100)] + [str(i) for i in range(10)]
    df = spark.createDataFrame(list(enumerate(values)), "loan_id bigint, t string").withColumn("small", F.lit("x"))
    table = cleaning.frequency_table(df, ["t", "small"])
    more = df.unionByName(spark.createDataFrame([(-1, "unseen", "y")], "loan_id bigint, t string, small string"))
    found = {r["loan_id"]: (r["t"], r["small"]) for r in cleaning.apply_dictionary(more.repartition(3), table, ["t", "small"], {"t": 0.5}).collect()}
    n = len(values) - 50
    for i, v in enumerate(values):
        assert found[i] == (0.5 if v is None else pytest.approx(values.count(v) / n), 1.0), v
    assert found[-1] == (0.5, None) and len(found) == len(values) + 1


def test_samples_leave_other_rows_where_they_are(spark):
    from creditrisk.operators import ranking

    df = spark.range(0, 40_000).select(F.col("id").alias("loan_id"), (F.col("id") % 10 == 0).cast("int").alias("y")).unionByName(spark.createDataFrame([(7, 0)] * 30, "loan_id bigint, y int"))
    whole = ranking.segment_rows(df, "loan_id", 42, [((), "s", 0, 500)], segment_col="s").drop("s")
    assert sorted(profiling.sample_n(df, 500).collect()) == sorted(whole.collect())
    cuts = [((0,), "s", 0, 300), ((1,), "s", 0, 40)]
    left = ranking._possible_rows(df, "loan_id", 42, cuts, ["y"], 16)
    assert 340 <= left.count() < 420
    both = [ranking.segment_rows(df, "loan_id", 42, cuts, ["y"], "s", sample=s).collect() for s in (True, False)]
    assert sorted(both[0]) == sorted(both[1]) and len(both[0]) == 340


def test_positions_in_groups(spark):
    rows = [(g, v) for g in ("a", "b", None) for v in range(50)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    from creditrisk.operators.ranking import ordered_positions

    assert {(r.g, r.v): r.at for r in ordered_positions(df, [F.desc("v")], "at", ["g"]).collect()} == {(g, v): 50 - v for g, v in rows}
    assert sorted(r.at for r in ordered_positions(df, [F.asc("v"), F.asc("g")], "at").collect()) == list(range(1, 151))


def test_choices_of_a_form(spark):
    df = spark.createDataFrame([("A", "A2", "x"), ("A", "A1", "y"), ("B", "A1", None), ("C", "C1", "x")], "grade string, sub_grade string, t string")
    found = {(r.feature, r.parent): [] for r in profiling.category_domain(df, ["t"]).collect()}
    for r in sorted(profiling.category_domain(df, ["t"]).collect(), key=lambda r: r.position):
        found[r.feature, r.parent].append(r.value)
        assert r.position == len(found[r.feature, r.parent])
    assert found == {("t", None): ["x", "y"], ("sub_grade", "A"): ["A1", "A2"], ("sub_grade", "B"): ["A1", "A2", "C1"], ("sub_grade", "C"): ["C1"]}


def test_approximate_quantiles_keep_their_accuracy(spark, monkeypatch):
    monkeypatch.setattr(stats, "SORTED_ROWS", 7_000)
    df = spark.range(40_000).selectExpr("CAST(id * 7919 % 40009 AS DOUBLE) AS a", "IF(id % 4 = 0, NULL, id % 3) AS b", "CAST(NULL AS DOUBLE) AS c")
    found = stats.approximate_quantiles(df, ["a", "b", "c"], [0.0, 0.25, 0.5, 1.0], accuracy=500)
    ordered = sorted(r.a for r in df.select("a").collect())
    for rank, value in zip((0, 9_999, 19_999, 39_999), found["a"], strict=True):
        assert ordered[max(0, rank - 80)] <= value <= ordered[min(39_999, rank + 80)]
    assert (found["a"][0], found["a"][-1]) == (ordered[0], ordered[-1])
    assert found["b"] == [0.0, 0.0, 1.0, 2.0] and found["c"] == []
