"""Scoring jobs: applications and loans scored and explained with a stored bundle.

The model (feature order, medians, clip limits, trees) is loaded once per job and inlined into
the projection; the category dictionary is joined. Scoring needs no Python worker, and no
shuffle while the dictionary is small enough to broadcast. Explanations run TreeSHAP in
``mapInPandas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditrisk.functions.columns import (
    APPROVAL_THRESHOLD_RANGE,
    DEFAULT_APPROVAL_THRESHOLD,
    amortised_installment,
    approval_decision,
    default_flag,
    expected_loss,
    risk_class,
    sigmoid,
    to_usd,
)
from creditrisk.operators import applications as apps
from creditrisk.operators.metrics import rank_metrics
from creditrisk.operators.trees import TreeEnsemble, explain
from creditrisk.session import output_path
from creditrisk.sources.bundle import BundleError, integrity_violations, load_bundle, load_categories
from creditrisk.sources.sinks import write_parquet
from creditrisk.sources.tables import applications as read_applications
from creditrisk.sources.tables import loan_book, read_table

CONVERT_CURRENCY_SQL = """
SELECT application_id, loan_amnt / 83.0 AS loan_amnt_usd, annual_inc / 83.0 AS annual_inc_usd,
       installment / 83.0 AS installment_usd, revol_bal / 83.0 AS revol_bal_usd
FROM applications
"""


def convert_currency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Application money fields from rupees to dollars at 83 INR per USD."""
    df = read_applications(spark, table_dir)
    return df.select("application_id", *[to_usd(F.col(c)).alias(f"{c}_usd") for c in apps.MONEY_COLUMNS])


MONTHLY_INSTALLMENT_SQL = """
WITH a AS (
  SELECT application_id, installment, loan_amnt AS p, int_rate / 1200.0 AS r,
         CASE WHEN coalesce(contains(term, '36'), false) THEN 36 ELSE 60 END AS n
  FROM applications
)
SELECT application_id,
       CASE WHEN installment IS NOT NULL THEN installment
            WHEN p IS NULL OR r IS NULL THEN NULL
            WHEN r = 0 THEN round(p / n, 2)
            ELSE round(p * r * pow(1 + r, n) / (pow(1 + r, n) - 1), 2) END AS installment,
       installment IS NULL AS computed
FROM a
"""


def monthly_installment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Installment per application: the given one, else the amortised payment in INR."""
    df = read_applications(spark, table_dir)
    computed = amortised_installment(F.col("loan_amnt"), F.col("int_rate"), F.col("term"))
    return df.select(
        "application_id",
        F.coalesce(F.col("installment"), computed).alias("installment"),
        F.col("installment").isNull().alias("computed"),
    )


def validate_applications(spark: SparkSession, table_dir: str) -> DataFrame:
    """Form-rule violations of every application; valid when the list is empty."""
    checked = apps.with_violations(read_applications(spark, table_dir), load_categories(spark, table_dir))
    return checked.select("application_id", "violations", "is_valid")


def assemble_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each application's model features in bundle order (USD, medians, ratios, encodings, clips)."""
    bundle = load_bundle(spark, table_dir)
    wide = apps.assemble(read_applications(spark, table_dir), bundle, "application_id")
    return apps.to_long(wide, bundle, "application_id")


def with_probability(df: DataFrame, exprs: dict, bundle, keep: list) -> DataFrame:
    """The columns ``keep`` and ``pd``, from the expressions that give each bundle feature over ``df``.

    Features first, as columns: tree nodes then refer to a column instead of repeating each
    feature's expression at every split on it.
    """
    index = {f: i for i, f in enumerate(bundle.features)}
    features = df.select(*keep, *[exprs[f].alias(f"_f{i}") for f, i in index.items()])
    margin = TreeEnsemble(bundle.trees, bundle.features).margin(lambda f: f"_f{index[f]}")
    return features.select(*features.columns[: len(keep)], sigmoid(margin).alias("pd"))


def score_frame(apps_df: DataFrame, bundle, threshold: float = DEFAULT_APPROVAL_THRESHOLD, keep: tuple = ()) -> DataFrame:
    """pd, expected loss, decision and risk class of every application, and any kept columns (no actions).

    Stateless per row, so it works unchanged on a streaming DataFrame.
    """
    apps_df, exprs = apps.feature_columns(apps_df, bundle, "application_id", from_applications=True)
    scored = with_probability(apps_df, exprs, bundle, ["application_id", *keep, F.col("loan_amnt").cast("double").alias("_amount")])
    return scored.select(
        "application_id",
        "pd",
        expected_loss(F.col("pd"), F.col("_amount")).alias("expected_loss"),
        approval_decision(F.col("pd"), threshold).alias("decision"),
        risk_class(F.col("pd")).alias("risk_class"),
        *keep,
    )


def score_applications(spark: SparkSession, table_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Score every application and write the scores as a table.

    The bundle is the one beside the applications, or that in ``bundle_dir``, such as the one
    published last.
    """
    bundle = load_bundle(spark, bundle_dir or table_dir)
    scores = score_frame(read_applications(spark, table_dir), bundle)
    path = write_parquet(scores, output_path(spark, "application_scores"))
    return spark.read.parquet(path)


def approval_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applications per risk class and decision with mean pd and total expected loss (INR)."""
    bundle = load_bundle(spark, table_dir)
    scores = score_frame(read_applications(spark, table_dir), bundle)
    return scores.groupBy("risk_class", "decision").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pd").alias("mean_pd"), F.sum("expected_loss").alias("expected_loss_inr")
    )


def approval_threshold_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approvals and approved expected loss at thresholds 0.05, 0.10, ..., 0.50, in one pass."""
    bundle = load_bundle(spark, table_dir)
    scores = score_frame(read_applications(spark, table_dir), bundle)
    lo, hi = APPROVAL_THRESHOLD_RANGE
    steps = int(round((hi - lo) / 0.05)) + 1
    thresholds = [round(lo + 0.05 * i, 2) for i in range(steps)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, t in enumerate(thresholds):
        ok = F.col("pd") < F.lit(t)
        aggs += [F.count_if(ok).alias(f"n{i}"), F.coalesce(F.sum(F.when(ok, F.col("expected_loss"))), F.lit(0.0)).alias(f"el{i}")]
    row = scores.agg(*aggs).collect()[0]
    out = [(t, row[f"n{i}"], (row[f"n{i}"] / row["rows"]) if row["rows"] else None, float(row[f"el{i}"])) for i, t in enumerate(thresholds)]
    return spark.createDataFrame(out, "threshold double, n_approved bigint, approval_rate double, expected_loss_approved double")


FREQUENCY_LOOKUP_FEATURES = (
    "term",
    "home_ownership",
    "verification_status",
    "purpose",
    "title",
    "initial_list_status",
    "application_type",
    "disbursement_method",
)

FREQUENCY_LOOKUP_SQL = "SELECT application_id, " + ", ".join(
    f"""coalesce((SELECT c.freq FROM bundle_categories c WHERE c.feature = '{f}' AND c.category = a.{f}),
              (SELECT max(c.freq) FROM bundle_categories c WHERE c.feature = '{f}' AND c.is_mode), 0.0) AS {f}"""
    for f in FREQUENCY_LOOKUP_FEATURES
) + " FROM applications a"


def frequency_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applications' categorical answers encoded with the stored shares (mode share as fallback)."""
    categories = load_categories(spark, table_dir)
    df = apps.with_shares(read_applications(spark, table_dir), categories, FREQUENCY_LOOKUP_FEATURES, "application_id")
    return df.select("application_id", *[apps.frequency_code(f, categories).alias(f) for f in FREQUENCY_LOOKUP_FEATURES])


FREQUENCY_DECODE_SQL = """
WITH d AS (SELECT category, freq, is_mode FROM bundle_categories WHERE feature = 'grade'),
s AS (
  SELECT l.loan_id, coalesce(d.freq, (SELECT max(freq) FROM d WHERE is_mode)) AS grade_share
  FROM loan_book l LEFT JOIN d ON l.grade = d.category
)
SELECT loan_id, grade_share, coalesce((SELECT min(category) FROM d WHERE d.freq = s.grade_share), 'Unknown') AS grade_decoded
FROM s
"""


def frequency_decode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each loan's grade encoded as its stored share, and the share decoded back to a letter."""
    loans = loan_book(spark, table_dir).select("loan_id", "grade")
    return apps.decode_grades(loans, load_categories(spark, table_dir)).select("loan_id", "grade_share", "grade_decoded")


def score_loans(df: DataFrame, bundle, key: str = "loan_id", keep: tuple = ()) -> DataFrame:
    """key, kept columns, is_default and pd for loans in USD (loan_book layout), scored with
    ``bundle``."""
    df, exprs = apps.feature_columns(df, bundle, key, from_applications=False)
    named = [F.col(key).alias("loan_id"), *keep, default_flag("loan_status").alias("is_default")]
    return with_probability(df, exprs, bundle, named)


def loan_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """loan_id, is_default and pd for every loan_book row, scored with the stored bundle."""
    return score_loans(loan_book(spark, table_dir), load_bundle(spark, table_dir))


def predict_default_probability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probability of default and predicted class (pd above 0.5) of every loan in the book."""
    scored = loan_scores(spark, table_dir)
    return scored.select("loan_id", "pd", (F.col("pd") > 0.5).cast("int").alias("predicted"))


def backtest_bundle(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well the stored model separates the book's defaults: ROC-AUC, AP and calibration."""
    scored = loan_scores(spark, table_dir).cache()
    try:
        summary = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("is_default").alias("default_rate"), F.avg("pd").alias("mean_pd")).collect()[0]
        m = rank_metrics(scored, "pd", "is_default")
    finally:
        scored.unpersist()
    row = (summary["n"], summary["default_rate"], summary["mean_pd"], m["roc_auc"], m["average_precision"])
    return spark.createDataFrame([row], "n bigint, default_rate double, mean_pd double, roc_auc double, pr_auc double")


def feature_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Features ranked by how many inner nodes split on them (top ten), with their share."""
    splits = read_table(spark, table_dir, "bundle_trees").where("feature IS NOT NULL").groupBy("feature").agg(F.count(F.lit(1)).alias("splits"))
    named = splits.join(read_table(spark, table_dir, "bundle_features").select("feature", "position"), "feature", "left")
    # One row per model feature, so a single window is small.
    order = Window.orderBy(F.desc("splits"), F.asc_nulls_last("position"), "feature")
    share = F.col("splits") / F.sum("splits").over(Window.partitionBy())
    return named.select(F.row_number().over(order).alias("rank"), "feature", "splits", share.alias("share")).where("rank <= 10")


def _application_features(spark: SparkSession, table_dir: str):
    bundle = load_bundle(spark, table_dir)
    wide = apps.assemble(read_applications(spark, table_dir), bundle, "application_id")
    return bundle, wide, TreeEnsemble(bundle.trees, bundle.features)


def tree_shap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every feature's TreeSHAP contribution to every application's log-odds, with the base value."""
    _bundle, wide, ensemble = _application_features(spark, table_dir)
    return explain(wide, ensemble, "application_id", mode="long")


def explain_applications(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each application's ten strongest contributions with readable names and direction."""
    _bundle, wide, ensemble = _application_features(spark, table_dir)
    return explain(wide, ensemble, "application_id", mode="top", top_k=10)


def shap_waterfall(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running totals from the base value to each application's log-odds (9 features + rest)."""
    _bundle, wide, ensemble = _application_features(spark, table_dir)
    return explain(wide, ensemble, "application_id", mode="waterfall", top_k=10)


def global_shap_importance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Features ranked by mean absolute contribution over all applications."""
    bundle, wide, ensemble = _application_features(spark, table_dir)
    pos = bundle.position()
    long = explain(wide, ensemble, "application_id", mode="long")
    agg = long.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"), F.avg("contribution").alias("mean_signed")).collect()
    ranked = sorted(agg, key=lambda r: (-r["mean_abs"], pos[r["feature"]]))
    rows = [(i + 1, r["feature"], r["mean_abs"], r["mean_signed"]) for i, r in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, mean_abs double, mean_signed double")


def bundle_integrity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Consistency violations of the stored bundle; raises when there is any."""
    found = integrity_violations(spark, table_dir).cache()
    rows = found.collect()
    if rows:
        details = "; ".join(f"{r['table_name']}:{r['problem']}:{r['detail']}" for r in rows[:20])
        raise BundleError(f"bundle has {len(rows)} violation(s): {details}")
    return found
