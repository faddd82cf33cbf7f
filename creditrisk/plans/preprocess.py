"""Cleaning and encoding pipelines that turn raw loans into numeric model features.

Three presets share one fitted pipeline:

* ``ordinal``: both ratio features, fixed ordinal maps for grade, sub-grade and employment
  length, frequency shares for the other strings, no variance filter;
* ``frequency``: one ratio, every string as its frequency share, then a sample-variance
  filter that spares the label and the protected categoricals;
* ``research``: one ratio, learned ranks for grade and sub-grade, frequency shares for the
  rest, then a population-variance filter.

Order matters and is kept: ratios use raw values and are imputed themselves; percentiles
and shares are taken after imputation. ``fit`` runs a handful of aggregate jobs (one per
stage, all columns at once); ``transform`` is projections plus dictionary lookups.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.functions.columns import (
    LEAKAGE_COLUMNS,
    PROTECTED_CATEGORICALS,
    default_flag,
    income_to_loan_ratio,
    installment_to_income_ratio,
)
from creditrisk.operators import cleaning, profiling, sampling, stats
from creditrisk.session import output_path
from creditrisk.sources.bundle import bundle_table
from creditrisk.sources.sinks import materialise, write_parquet
from creditrisk.sources.tables import loan_book, numeric_columns, string_columns

LABEL = "is_default"
KEY = "loan_id"
CLIP_COLUMNS = ("annual_inc", "loan_amnt", "dti")
FIXED_ORDINAL_COLUMNS = ("grade", "sub_grade", "emp_length")
LEARNED_RANK_COLUMNS = ("grade", "sub_grade")
PRESETS = ("ordinal", "frequency", "research")
STATE_TABLES = ("preprocess_state", "encoders")


@dataclass
class PreprocessState:
    """Fitted state of a preprocessing pipeline, applied unchanged to new rows."""

    preset: str
    dropped: list = field(default_factory=list)
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    clip_limits: dict = field(default_factory=dict)
    rank_table: DataFrame | None = None
    frequency_table: DataFrame | None = None
    frequency_columns: list = field(default_factory=list)
    frequency_default: dict = field(default_factory=dict)
    variance_dropped: list = field(default_factory=list)
    features: list = field(default_factory=list)


def derive(df: DataFrame, preset: str) -> DataFrame:
    """Ratio features on raw values and the default label (an existing label is kept)."""
    out = df.withColumn("income_to_loan_ratio", income_to_loan_ratio())
    if preset == "ordinal":
        out = out.withColumn("installment_to_income_ratio", installment_to_income_ratio())
    if LABEL not in df.columns:
        out = out.withColumn(LABEL, default_flag("loan_status"))
    return out


def _encode(df: DataFrame, state: PreprocessState) -> DataFrame:
    out = df
    if state.preset == "ordinal":
        out = cleaning.apply_fixed_ordinals(out)
    elif state.preset == "research" and state.rank_table is not None:
        out = cleaning.apply_dictionary(out, state.rank_table, [c for c in LEARNED_RANK_COLUMNS if c in out.columns])
    if state.frequency_columns:
        out = cleaning.apply_dictionary(out, state.frequency_table, state.frequency_columns, default=state.frequency_default)
    return out


def fit(df: DataFrame, preset: str = "ordinal") -> PreprocessState:
    """Fit every stage on ``df`` (raw loans, NaN already read as null)."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset}")
    state = PreprocessState(preset=preset)
    stage = derive(df, preset)
    stage = stage.drop(*[c for c in LEAKAGE_COLUMNS if c in stage.columns])
    nums = numeric_columns(stage, exclude=(KEY,))
    # Null counts come with the medians' first pass; medians of columns that then go are left unused.
    missing = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"null{i}") for i, c in enumerate(stage.columns)]
    middle, counted = stats.quantiles_with_aggregates(stage, nums, [0.5], [F.count(F.lit(1)).alias("rows"), *missing])
    n_rows, nulls = counted["rows"], {c: counted[f"null{i}"] for i, c in enumerate(stage.columns)}
    sparse = [c for c in stage.columns if n_rows and nulls[c] / n_rows > 0.5 and c not in (KEY, LABEL)]
    state.dropped = [c for c in LEAKAGE_COLUMNS if c in df.columns] + sparse
    stage = stage.drop(*sparse)

    strs = string_columns(stage)
    state.medians = {c: middle[c][0.5] for c in nums if c not in sparse}
    # One counting pass over the text columns gives the modes and, with the null counts,
    # the shares after imputation.
    counts = materialise(stats.category_counts(stage, strs), "category_counts") if strs else None
    mode_n: dict = {}
    if strs:
        state.modes, mode_n = cleaning.modes_from_counts(counts, strs)
    stage = cleaning.apply_fill(cleaning.apply_fill(stage, state.medians, cast="double"), state.modes)

    clip_cols = [c for c in CLIP_COLUMNS if c in stage.columns]
    state.clip_limits = cleaning.fit_clip_limits(stage, clip_cols)
    stage = cleaning.apply_clip(stage, state.clip_limits)

    if preset == "ordinal":
        freq_cols = [c for c in strs if c not in FIXED_ORDINAL_COLUMNS]
    elif preset == "research":
        ranked = [c for c in LEARNED_RANK_COLUMNS if c in strs]
        state.rank_table = cleaning.learned_rank_table(stage, ranked) if ranked else None
        freq_cols = [c for c in strs if c not in LEARNED_RANK_COLUMNS]
    else:
        freq_cols = list(strs)
    state.frequency_columns = freq_cols
    if freq_cols:
        # A value unseen at fit time takes the mode's share.
        state.frequency_table = materialise(cleaning.imputed_frequency_table(counts, freq_cols, state.modes, nulls, n_rows), "frequency_table")
        state.frequency_default = {c: ((mode_n[c] + nulls[c]) / n_rows if mode_n[c] else 1.0) for c in freq_cols} if n_rows else {}

    if preset in ("frequency", "research"):
        candidates = [c for c in stage.columns if c not in (KEY, LABEL)]
        # Encoding texts for every row takes long, and the counts give the variances of their shares.
        others = _encode(stage.drop(*freq_cols), replace(state, frequency_columns=[]))
        variances = profiling.variances(others, [c for c in candidates if c not in freq_cols], sample=(preset == "frequency"))
        if freq_cols:
            variances |= profiling.code_variances(state.frequency_table, freq_cols, sample=(preset == "frequency"))
        if preset == "frequency":
            spared = set(PROTECTED_CATEGORICALS)
            state.variance_dropped = [c for c in candidates if c not in spared and variances[c] is not None and variances[c] < 0.01]
        else:
            state.variance_dropped = [c for c in candidates if not (variances[c] is not None and variances[c] > 0.01)]
    state.features = [c for c in stage.columns if c not in state.variance_dropped and c != KEY]
    return state


def transform(df: DataFrame, state: PreprocessState, keep: tuple = ()) -> DataFrame:
    """Apply fitted state: one wide row per input row (key, kept columns, features..., label)."""
    stage = derive(df, state.preset)
    stage = stage.drop(*[c for c in state.dropped if c in stage.columns])
    stage = cleaning.apply_fill(cleaning.apply_fill(stage, state.medians, cast="double"), state.modes)
    stage = cleaning.apply_clip(stage, state.clip_limits)
    return _encode(stage, state).select(KEY, *keep, *state.features)


def save_state(state: PreprocessState, spark: SparkSession, folder: str) -> None:
    """Store fitted state under ``folder``: its figures in one row, its encoders as a table of
    ``encoder`` (rank or share), ``column``, ``value`` and ``code``."""
    figures = {f.name: getattr(state, f.name) for f in fields(state) if f.name not in ("rank_table", "frequency_table")}
    write_parquet(spark.createDataFrame([(json.dumps(figures),)], "figures string"), f"{folder}/{STATE_TABLES[0]}.parquet")
    encoders = spark.createDataFrame([], "encoder string, column string, value string, code double")
    for name, table in (("rank", state.rank_table), ("share", state.frequency_table)):
        if table is not None:
            encoders = encoders.unionByName(table.select(F.lit(name).alias("encoder"), "column", "value", "code"))
    write_parquet(encoders, f"{folder}/{STATE_TABLES[1]}.parquet")


def load_state(spark: SparkSession, folder: str) -> PreprocessState:
    figures, encoders = (bundle_table(spark, folder, name) for name in STATE_TABLES)
    state = PreprocessState(**json.loads(figures.first()["figures"]))
    state.clip_limits = {c: tuple(limits) for c, limits in state.clip_limits.items()}
    state.rank_table, state.frequency_table = (encoders.where(F.col("encoder") == name).drop("encoder") for name in ("rank", "share"))
    return state


def to_long(wide: DataFrame, features: list, key: str = KEY, extra: tuple = ()) -> DataFrame:
    """(key, extra..., feature, value) with one row per input row and feature."""
    cast = wide.select(key, *extra, *[F.col(f"`{f}`").cast("double").alias(f) for f in features])
    return cast.unpivot([key, *extra], list(features), "feature", "value")


def processed_table(spark: SparkSession, table_dir: str, preset: str) -> tuple[DataFrame, PreprocessState]:
    """Fit on the whole loan book, transform it and write the processed table as Parquet;
    returns the table read back from storage (which also cuts the lineage)."""
    raw = loan_book(spark, table_dir)
    state = fit(raw, preset)
    path = write_parquet(transform(raw, state), output_path(spark, f"loans_processed_{preset}"))
    return spark.read.parquet(path), state


def preprocess_ordinal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw loans to numeric features with fixed ordinal maps and frequency shares (long form)."""
    table, state = processed_table(spark, table_dir, "ordinal")
    return to_long(table, state.features)


def preprocess_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw loans to frequency-encoded features after a sample-variance filter (long form)."""
    table, state = processed_table(spark, table_dir, "frequency")
    return to_long(table, state.features)


def preprocess_research(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw loans to features with learned grade ranks and a population-variance filter (long form)."""
    table, state = processed_table(spark, table_dir, "research")
    return to_long(table, state.features)


def split_loans(df: DataFrame, seed: int = 42) -> DataFrame:
    """Raw loans with the label and a train / validation / test split (exact per label)."""
    labelled = df.withColumn(LABEL, default_flag("loan_status")) if LABEL not in df.columns else df
    return sampling.stratified_split(labelled, KEY, LABEL, seed=seed)


def split_book(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw loan book with label and split, stored."""
    return materialise(split_loans(loan_book(spark, table_dir)), "loans_split")


def fit_on_train(spark: SparkSession, split: DataFrame, preset: str = "ordinal", keep: tuple = ("split",)) -> tuple[DataFrame, PreprocessState, str]:
    """Fit the pipeline on the training rows of ``split``, apply it to every row and write the
    result. Returns the processed table with the columns ``keep``, which aren't features, the
    state and its path."""
    state = fit(split.where(F.col("split") == "train").drop(*keep), preset)
    out = write_parquet(transform(split, state, keep), output_path(spark, f"loans_processed_{preset}_train_fit"))
    return spark.read.parquet(out), state, out


def preprocess_fit_on_train(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaning state fitted on training rows only and applied to every split (long form).

    The state is kept beside the processed table, for scoring (see ``load_state``).
    """
    table, state, path = fit_on_train(spark, split_book(spark, table_dir), "ordinal")
    save_state(state, spark, f"{path}_state")
    return to_long(table, state.features, extra=("split",)).select(KEY, "split", "feature", "value")


CATEGORY_FEATURES = (
    "term",
    "grade",
    "sub_grade",
    "emp_length",
    "home_ownership",
    "verification_status",
    "purpose",
    "title",
    "initial_list_status",
    "application_type",
    "disbursement_method",
)


def category_dictionary_frame(df: DataFrame, features) -> DataFrame:
    """(feature, category, n, freq, is_mode): counts with nulls added to the mode; freq over all rows."""
    features = list(features)
    n_rows, nulls = stats.null_counts(df, features)
    counts = stats.category_counts(df, features)
    modes = stats.category_modes(counts).select("column", "mode")
    mode_of = {r["column"]: r["mode"] for r in modes.collect()}
    spark = df.sparkSession
    empty = [f for f in features if f not in mode_of]
    null_add = F.create_map(*[x for f in features for x in (F.lit(f), F.lit(int(nulls[f])))])
    mode_map = F.create_map(*[x for f, m in mode_of.items() for x in (F.lit(f), F.lit(m))]) if mode_of else None
    is_mode = (F.try_element_at(mode_map, F.col("column")) == F.col("value")) if mode_map is not None else F.lit(False)
    table = counts.withColumn("is_mode", F.coalesce(is_mode, F.lit(False))).withColumn(
        "n", F.col("n") + F.when(F.col("is_mode"), F.try_element_at(null_add, F.col("column"))).otherwise(F.lit(0))
    )
    if empty:
        table = table.unionByName(spark.createDataFrame([(f, cleaning.UNKNOWN, n_rows, True) for f in empty], "column string, value string, n bigint, is_mode boolean"))
    return table.select(
        F.col("column").alias("feature"),
        F.col("value").alias("category"),
        F.col("n").cast("long").alias("n"),
        (F.col("n") / F.lit(float(n_rows))).alias("freq"),
        "is_mode",
    )


def category_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored category dictionary: counts (nulls added to the mode), shares and mode flags."""
    return category_dictionary_frame(loan_book(spark, table_dir), CATEGORY_FEATURES)


def feature_medians_frame(table: DataFrame, features: list) -> DataFrame:
    names = [f for f in features if f != LABEL]
    med = cleaning.fit_medians(table, names)
    rows = [(i, f, med[f]) for i, f in enumerate(names)]
    return table.sparkSession.createDataFrame(rows, "position int, feature string, median double")


def feature_medians(spark: SparkSession, table_dir: str) -> DataFrame:
    """Median of every feature of the ordinal preprocessing output, in processed-table order."""
    table, state = processed_table(spark, table_dir, "ordinal")
    return feature_medians_frame(table, state.features)


def prune_redundant_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which features of the ordinal preset stay when those that repeat an earlier one go.

    The smaller processed table (key, kept features, label) is written beside the full one.
    """
    table, state = processed_table(spark, table_dir, "ordinal")
    names = [f for f in state.features if f != LABEL]
    found = profiling.redundant_columns(table, names)
    kept = [f for f, (stays, _repeats, _r) in zip(names, found, strict=True) if stays]
    write_parquet(table.select(KEY, *kept, LABEL), output_path(spark, "loans_processed_pruned"))
    rows = [(i, f, *judged) for i, (f, judged) in enumerate(zip(names, found, strict=True))]
    return spark.createDataFrame(rows, "position int, feature string, kept boolean, repeats string, r double")


def clip_limits_frame(df: DataFrame, columns=CLIP_COLUMNS) -> DataFrame:
    cols = [c for c in columns if c in df.columns]
    filled = cleaning.apply_fill(df.select(*cols), cleaning.fit_medians(df, cols), cast="double")
    limits = cleaning.fit_clip_limits(filled, cols)
    rows = [(c, limits[c][0], limits[c][1]) for c in cols]
    return df.sparkSession.createDataFrame(rows, "feature string, lower double, upper double")


def clip_limits(spark: SparkSession, table_dir: str) -> DataFrame:
    """1st and 99th percentiles of median-filled income, amount and debt ratio."""
    return clip_limits_frame(loan_book(spark, table_dir))
