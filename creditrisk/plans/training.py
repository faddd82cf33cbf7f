"""Training jobs: baselines, boosted models with early stopping, model comparison and the
train-and-bundle job that produces a scoring bundle.

Features come from a preprocessing pipeline written to Parquet first; the split is the
exact label-stratified split (seed 42) over loan keys, so every model sees the same rows.
Training rows are weighted: positives by negatives / positives of the training split for
boosting, balanced class weights for the baselines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.operators import metrics, models, sampling
from creditrisk.operators.models import BoostSetting
from creditrisk.operators.trees import TreeEnsemble
from creditrisk.plans import preprocess
from creditrisk.plans.scoring import score_frame
from creditrisk.session import output_path, ship_package
from creditrisk.sources.bundle import load_bundle, save_bundle
from creditrisk.sources.sinks import materialise, write_parquet
from creditrisk.sources.tables import applications, loan_book, string_columns
from creditrisk.functions.columns import default_flag, issue_month, sigmoid

LABEL = "is_default"
KEY = "loan_id"
WEIGHT = "weight"
SUBSAMPLE_SIZE = 200_000
SEED = 42


def prepared_splits(spark: SparkSession, table_dir: str, preset: str = "research") -> tuple[DataFrame, list]:
    """The processed loan table (written as Parquet, then split exactly per label) and its
    feature names; rows carry ``split`` and the ``features`` vector."""
    table, state = preprocess.processed_table(spark, table_dir, preset)
    features = [f for f in state.features if f != LABEL]
    split = sampling.stratified_split(table, KEY, LABEL, seed=SEED)
    # Vectors repeat the features, so they are made when rows are read instead of stored.
    return models.with_vector(materialise(split, f"model_input_{preset}"), features), features


def _weighted(df: DataFrame, weights: dict) -> DataFrame:
    return df.withColumn(WEIGHT, sampling.weight_column(LABEL, weights)).withColumn(LABEL, F.col(LABEL).cast("double"))


def _validation_quality(predictions: DataFrame) -> dict:
    scored = predictions.select(models.positive_probability(predictions).alias("p"), F.col(LABEL).alias("y")).cache()
    try:
        m = metrics.rank_metrics(scored, "p", "y")
        c = metrics.confusion(scored, (F.col("p") > 0.5).cast("int"), F.col("y").cast("int"))
    finally:
        scored.unpersist()
    m["f1"] = metrics.f1_from_counts(c["tp"], c["fp"], c["fn"])["f1"]
    return m


def _baseline_training_rows(data: DataFrame) -> DataFrame:
    train = data.where(F.col("split") == "train")
    sub = sampling.stratified_subsample(train, KEY, LABEL, SUBSAMPLE_SIZE, seed=SEED)
    counts = sampling.label_counts(sub, LABEL)
    return _weighted(sub, sampling.balanced_weights(counts))


def _boosting_rows(data: DataFrame) -> DataFrame:
    """All rows, positives weighted by negatives over positives of the training split."""
    counts = sampling.label_counts(data.where(F.col("split") == "train"), LABEL)
    return _weighted(data, {0: 1.0, 1: sampling.scale_pos_weight(counts)})


def _logistic_row(data: DataFrame) -> tuple:
    rows = _baseline_training_rows(data).cache()
    try:
        n_fit = rows.count()
        model = models.fit_logistic(rows, LABEL, WEIGHT, c=1.0, max_iter=1000)
    finally:
        rows.unpersist()
    q = _validation_quality(model.transform(data.where(F.col("split") == "validation")))
    return n_fit, q


def _tree_row(data: DataFrame) -> tuple:
    rows = _baseline_training_rows(data).cache()
    try:
        n_fit = rows.count()
        model = models.fit_decision_tree(rows, LABEL, WEIGHT, max_depth=10, seed=SEED)
    finally:
        rows.unpersist()
    q = _validation_quality(model.transform(data.where(F.col("split") == "validation")))
    return n_fit, q


def _boosted(data: DataFrame, features: list, step: float = 0.05, depth: int = 5) -> models.Boosted:
    return models.boost(_boosting_rows(data), features, LABEL, WEIGHT, step=step, depth=depth, max_rounds=300, patience=30)


def _quality(scored: DataFrame) -> dict:
    """Rank metrics and F1 (at a probability above 0.5) of ``p`` against ``y``; 0 without positives."""
    m = metrics.rank_metrics(scored, "p", "y")
    c = metrics.confusion(scored, (F.col("p") > 0.5).cast("int"), F.col("y").cast("int"))
    return m | {"f1": metrics.f1_from_counts(c["tp"], c["fp"], c["fn"])["f1"]}


def _tree_quality(model: models.Boosted, features: list, rows: DataFrame) -> dict:
    ensemble = TreeEnsemble(model.nodes, features)
    return _quality(materialise(rows.select(sigmoid(ensemble.margin()).alias("p"), F.col(LABEL).alias("y")), "tree_scores"))


def train_logistic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class-balanced logistic regression on a stratified subsample; validation quality."""
    data, _features = prepared_splits(spark, table_dir, "research")
    n_fit, q = _logistic_row(data)
    return spark.createDataFrame([("logistic", n_fit, q["roc_auc"], q["average_precision"])], "model string, n_fit bigint, roc_auc double, pr_auc double")


def train_decision_tree(spark: SparkSession, table_dir: str) -> DataFrame:
    """Class-balanced depth-10 decision tree on a stratified subsample; validation quality."""
    data, _features = prepared_splits(spark, table_dir, "research")
    n_fit, q = _tree_row(data)
    return spark.createDataFrame([("decision_tree", n_fit, q["roc_auc"], q["average_precision"])], "model string, n_fit bigint, roc_auc double, pr_auc double")


def _gbt_job(spark: SparkSession, table_dir: str, name: str, step: float, depth: int) -> DataFrame:
    data, features = prepared_splits(spark, table_dir, "research")
    model = _boosted(data, features, step, depth)
    q = _tree_quality(model, features, data.where("split = 'validation'"))
    return spark.createDataFrame([(name, model.best, q["roc_auc"], q["average_precision"])], "model string, n_rounds int, roc_auc double, pr_auc double")


def train_gbt(spark: SparkSession, table_dir: str) -> DataFrame:
    """Boosted trees (rate 0.05, up to 300 rounds, patience 30), positives weighted; validation quality."""
    return _gbt_job(spark, table_dir, "gbt", step=0.05, depth=5)


def train_gbt_deep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deeper, faster-learning boosted trees (depth 6, rate 0.1) for comparison."""
    return _gbt_job(spark, table_dir, "gbt_deep", step=0.1, depth=6)


def train_gbt_early_stopping(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted validation log-loss after every boosting round and the round kept."""
    data, features = prepared_splits(spark, table_dir, "research")
    model = _boosted(data, features)
    rows = [(i + 1, float(v), i + 1 == model.best) for i, v in enumerate(model.losses)]
    return spark.createDataFrame(rows, "round int, val_logloss double, is_best boolean")


def compare_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """Four class-weighted classifiers ranked by validation average precision."""
    data, features = prepared_splits(spark, table_dir, "research")
    rows = []
    _n, q = _logistic_row(data)
    rows.append(("logistic", q))
    _n, q = _tree_row(data)
    rows.append(("decision_tree", q))
    boosted = models.boost_together(_boosting_rows(data), features, LABEL, WEIGHT, [BoostSetting(), BoostSetting(rate=0.1, depth=6)])
    for name, model in zip(("gbt", "gbt_deep"), boosted, strict=True):
        rows.append((name, _tree_quality(model, features, data.where("split = 'validation'"))))
    rows.sort(key=lambda r: -(r[1]["average_precision"] or 0.0))
    out = [(name, q["roc_auc"], q["average_precision"], q["f1"]) for name, q in rows]
    return spark.createDataFrame(out, "model string, roc_auc double, pr_auc double, f1 double")


NODE_SCHEMA = "tree_id int, node_id int, feature string, threshold double, left_child int, right_child int, missing_left boolean, value double, cover double"


def _save_trained(
    spark: SparkSession, table: DataFrame, clips: DataFrame, dictionary: DataFrame, target: str, manifest: dict, train: Callable | None = None
) -> dict:
    """Boost on a stored table of features with ``split``, measure on its test rows and save the
    bundle. Returns the manifest. ``train`` makes the model from rows and feature names; without it
    the usual settings apply."""
    features = [c for c in table.columns if c not in (KEY, "split", LABEL)]
    model = (train or _boosted)(models.with_vector(table, features), features)
    test = _tree_quality(model, features, table.where("split = 'test'"))
    sizes = {r["split"]: r["count"] for r in table.groupBy("split").count().collect()}
    medians = preprocess.feature_medians_frame(table.where("split = 'train'"), features)
    trees = spark.createDataFrame([tuple(n[k.split()[0]] for k in NODE_SCHEMA.split(", ")) for n in model.nodes], NODE_SCHEMA)
    manifest = manifest | {
        "model": "gbt",
        "rounds": model.best,
        "features": features,
        "test_metrics": {"roc_auc": test["roc_auc"], "pr_auc": test["average_precision"], "f1": test["f1"]},
        "validation_logloss": model.losses,
        "split_sizes": {split: sizes.get(split, 0) for split in ("train", "validation", "test")},
    }
    save_bundle(spark, target, medians, clips, dictionary, trees, manifest)
    return manifest


def _dictionary(loans: DataFrame, features: list) -> DataFrame:
    return preprocess.category_dictionary_frame(loans, [c for c in string_columns(loans) if c in features])


def _clip_table(spark: SparkSession, limits: dict) -> DataFrame:
    return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in limits.items()], "feature string, lower double, upper double")


def build_preset_bundle(
    spark: SparkSession, split: DataFrame, preset: str, bundle_dir: str | None = None, train: Callable | None = None
) -> tuple[dict, str]:
    """Train on one preset and save a complete bundle, with the fitted cleaning and encoding.

    ``split`` holds raw loans with their label and split. All state is fitted on training rows.
    ``train`` makes the model from prepared rows and their feature names, if not the usual settings.
    """
    target = bundle_dir or output_path(spark, f"bundle_{preset}")
    table, state, _path = preprocess.fit_on_train(spark, split, preset)
    preprocess.save_state(state, spark, target)
    dictionary = _dictionary(split.where("split = 'train'").drop("split", LABEL), state.features)
    return _save_trained(spark, table, _clip_table(spark, state.clip_limits), dictionary, target, {"preset": preset}, train), target


def score_as_trained(loans: DataFrame, bundle_dir: str) -> DataFrame:
    """All columns of raw ``loans`` that name them (key, label, split) and ``pd``, from a reloaded
    bundle alone: loans are cleaned and encoded as its preset did in training."""
    spark = loans.sparkSession
    bundle, state = load_bundle(spark, bundle_dir), preprocess.load_state(spark, bundle_dir)
    keep = tuple(c for c in ("split",) if c in loans.columns)
    encoded = preprocess.transform(loans, state, keep)
    return encoded.select(KEY, *keep, LABEL, sigmoid(TreeEnsemble(bundle.trees, bundle.features).margin()).alias("pd"))


def build_bundle(spark: SparkSession, table_dir: str, bundle_dir: str | None = None) -> tuple[DataFrame, str]:
    """Clean with state fitted on the training split, boost with early stopping, measure on
    the test split and save a complete scoring bundle (trees, medians, clip limits, dictionary,
    encoders, manifest). Returns the one-row report and the bundle folder."""
    manifest, target = build_preset_bundle(spark, preprocess.split_book(spark, table_dir), "ordinal", bundle_dir)
    sizes, test = manifest["split_sizes"], manifest["test_metrics"]
    row = ("gbt", sizes["train"], sizes["validation"], sizes["test"], test["roc_auc"], test["pr_auc"])
    return spark.createDataFrame([row], "model string, n_train bigint, n_validation bigint, n_test bigint, roc_auc double, pr_auc double"), target


def train_and_bundle(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train the boosted default model on the loan book and save a scoring bundle; one report row."""
    report, _path = build_bundle(spark, table_dir)
    return report


def compare_presets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train on each cleaning preset with one split, save and reload a bundle of each, and rank
    the presets by how well it scores the raw test loans."""
    split = preprocess.split_book(spark, table_dir)
    test = split.where("split = 'test'").drop(LABEL)

    def one(preset: str) -> tuple:
        _manifest, folder = build_preset_bundle(spark, split, preset)
        q = _quality(materialise(score_as_trained(test, folder).select(F.col("pd").alias("p"), F.col(LABEL).alias("y")), "preset-scores"))
        return preset, q["n_pos"] + q["n_neg"], q["roc_auc"], q["average_precision"]

    # The presets train at the same time, since the small jobs of one leave most of a cluster idle. Each
    # thread needs its own copy of the session's local properties.
    ship_package(spark)
    tasks = [inheritable_thread_target(spark)(partial(one, preset)) for preset in preprocess.PRESETS]
    with ThreadPool(len(tasks)) as pool:
        found = pool.map(lambda task: task(), tasks, chunksize=1)
    found.sort(key=lambda r: (-(r[3] or 0.0), r[0]))
    rows = [(*r, i + 1) for i, r in enumerate(found)]
    return spark.createDataFrame(rows, "preset string, n_test bigint, roc_auc double, pr_auc double, rank int")


def split_by_year(loans: DataFrame) -> DataFrame:
    """Loans with a readable issue month ``issued_in``, their label and ``split``: the latest issue
    year is for testing, the one before it for validation, older ones for training."""
    dated = loans.withColumns({"issued_in": issue_month(F.col("issue_d")), LABEL: default_flag("loan_status")}).where("issued_in IS NOT NULL")
    year = F.year("issued_in")
    years = sorted((r[0] for r in dated.select(year).distinct().collect()), reverse=True)
    if len(years) < 3:
        raise ValueError(f"loans of three issue years are needed to train, validate and test; found {years}")
    return dated.withColumn("split", F.when(year == years[0], "test").when(year == years[1], "validation").otherwise("train"))


def out_of_time_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train on older loans and test on the newest issue year, month by month."""
    split = materialise(split_by_year(loan_book(spark, table_dir)), "loans_by_year")
    table, state, _path = preprocess.fit_on_train(spark, split, "ordinal", keep=("split", "issued_in"))
    features = [f for f in state.features if f != LABEL]
    model = _boosted(models.with_vector(table, features), features)
    pd = sigmoid(TreeEnsemble(model.nodes, features).margin()).alias("pd")
    scored = materialise(table.where("split = 'test'").select("issued_in", LABEL, pd), "newest_year_scores")
    auc = metrics.roc_auc_by_group(scored, "pd", LABEL, "issued_in")
    months = scored.groupBy("issued_in").agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("default_rate"), F.avg("pd").alias("mean_pd")).collect()
    rows = [(*r, auc.get(r["issued_in"])) for r in sorted(months)]
    return spark.createDataFrame(rows, "issued_in date, n bigint, default_rate double, mean_pd double, roc_auc double")


def train_from_processed_table(spark: SparkSession, processed: str, loans: DataFrame, bundle_dir: str | None = None) -> tuple[DataFrame, str]:
    """Train on the stored table ``processed`` (loan_id, features, is_default) without cleaning
    loans again. ``loans`` only give the category shares of the bundle that is saved."""
    table = sampling.stratified_split(spark.read.parquet(processed), KEY, LABEL, seed=SEED)
    table = materialise(table, "processed_split")
    target = bundle_dir or output_path(spark, "bundle")
    features = [c for c in table.columns if c not in (KEY, "split", LABEL)]
    clips = preprocess.clip_limits_frame(table.where("split = 'train'"), [c for c in preprocess.CLIP_COLUMNS if c in features])
    manifest = _save_trained(spark, table, clips, _dictionary(loans, features), target, {"processed": processed})
    sizes, test = manifest["split_sizes"], manifest["test_metrics"]
    row = ("gbt", len(features), sizes["train"], sizes["validation"], sizes["test"], test["roc_auc"], test["pr_auc"], test["f1"])
    schema = "model string, n_features bigint, n_train bigint, n_validation bigint, n_test bigint, roc_auc double, pr_auc double, f1 double"
    return spark.createDataFrame([row], schema), target


def retrain_and_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train on the loan book, save the bundle, reload it and score all applications with it alone."""
    _report, folder = build_bundle(spark, table_dir)
    scores = score_frame(applications(spark, table_dir), load_bundle(spark, folder))
    return spark.read.parquet(write_parquet(scores, output_path(spark, "retrained_scores")))


#: The usual setting first, then shallower and slower-growing trees, since deep ones soon fit noise.
BOOST_SETTINGS = (
    BoostSetting(),
    BoostSetting(depth=2),
    BoostSetting(depth=3),
    BoostSetting(depth=4, leaf_rows=100),
    BoostSetting(rate=0.1, depth=2),
    BoostSetting(rate=0.1, depth=3, leaf_rows=100),
    BoostSetting(rate=0.2, depth=2),
    BoostSetting(rate=0.2, depth=3, leaf_rows=100),
)

@dataclass
class Trial:
    """A setting, the model trained with it, and how well that ranks the validation rows."""

    setting: BoostSetting
    model: models.Boosted
    roc_auc: float | None
    pr_auc: float | None


def run_trials(data: DataFrame, features: list, settings: Sequence[BoostSetting], max_rounds: int = 300, patience: int = 30) -> list[Trial]:
    """Train all settings side by side on the training rows and measure them on the validation rows."""
    rows = _boosting_rows(data.where("split != 'test'"))
    found = models.boost_together(rows, features, LABEL, WEIGHT, settings, max_rounds, patience)
    quality = [_tree_quality(model, features, data.where("split = 'validation'")) for model in found]
    return [Trial(setting, model, q["roc_auc"], q["average_precision"]) for setting, model, q in zip(settings, found, quality, strict=True)]


def best_trial(trials: Sequence[Trial]) -> int:
    """The place of the trial with the highest average precision, the first of equal ones."""
    return max(range(len(trials)), key=lambda i: (-1.0 if trials[i].pr_auc is None else trials[i].pr_auc, -i))


def tune_boosting(spark: SparkSession, split: DataFrame, settings: Sequence[BoostSetting] = BOOST_SETTINGS, bundle_dir: str | None = None, **limits: int) -> tuple[DataFrame, str]:
    """Try ``settings`` on loans with their label and split, and save a bundle of the best.

    Returns one row per trial and the bundle's folder. Test rows only measure the model chosen.
    ``limits`` are the ``max_rounds`` and ``patience`` of each trial.
    """
    trials: list[Trial] = []

    def choose(data: DataFrame, features: list) -> models.Boosted:
        trials.extend(run_trials(data, features, settings, **limits))
        return trials[best_trial(trials)].model

    manifest, folder = build_preset_bundle(spark, split, "ordinal", bundle_dir, choose)
    best, test = best_trial(trials), manifest["test_metrics"]["pr_auc"]
    rows = [(i + 1, str(t.setting), t.model.best, t.roc_auc, t.pr_auc, i == best, test if i == best else None) for i, t in enumerate(trials)]
    return spark.createDataFrame(rows, "trial int, settings string, n_rounds int, roc_auc double, pr_auc double, chosen boolean, test_pr_auc double"), folder


def tune_gbt(spark: SparkSession, table_dir: str) -> DataFrame:
    """Search for better settings of the boosted default model and save the winner's bundle; one row per trial."""
    report, _folder = tune_boosting(spark, preprocess.split_book(spark, table_dir))
    return report
