"""Sampling, splitting and weighting jobs over the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.functions.columns import default_flag
from creditrisk.operators import sampling
from creditrisk.operators.profiling import sample_n as draw_sample
from creditrisk.sources.tables import loan_book

_DEFAULTS_IN = "('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off', 'Late (31-120 days)')"


def _labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return loan_book(spark, table_dir).select("loan_id", default_flag("loan_status").alias("is_default"))


def sample_n(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exactly 20,000 loans (or all) drawn without replacement, repeatably with seed 42."""
    df = loan_book(spark, table_dir).select("loan_id", "grade", "loan_status", "annual_inc")
    return draw_sample(df, 20_000, key="loan_id", seed=42)


def stratified_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """60/20/20 train, validation and test with exact per-label sizes."""
    return sampling.stratified_split(_labels(spark, table_dir), "loan_id", "is_default", seed=42).select("loan_id", "is_default", "split")


def stratified_subsample(spark: SparkSession, table_dir: str) -> DataFrame:
    """A label-stratified subsample of 200,000 loans for slower baseline models."""
    return sampling.stratified_subsample(_labels(spark, table_dir), "loan_id", "is_default", 200_000, seed=42).select("loan_id", "is_default")


SCALE_POS_WEIGHT_SQL = f"""
WITH l AS (SELECT CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END AS y FROM loan_book)
SELECT CAST(count_if(y = 0) AS BIGINT) AS negatives, CAST(count_if(y = 1) AS BIGINT) AS positives,
       CASE WHEN count_if(y = 1) = 0 THEN 1.0 ELSE count_if(y = 0) / count_if(y = 1) END AS scale_pos_weight
FROM l
"""


def scale_pos_weight(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weight that makes defaulted loans count as much as repaid ones in boosting."""
    counts = sampling.label_counts(_labels(spark, table_dir), "is_default")
    row = (counts.get(0, 0), counts.get(1, 0), sampling.scale_pos_weight(counts))
    return spark.createDataFrame([row], "negatives bigint, positives bigint, scale_pos_weight double")


BALANCED_WEIGHTS_SQL = f"""
WITH l AS (SELECT CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END AS is_default FROM loan_book)
SELECT is_default, count(*) AS n_label, (SELECT count(*) FROM loan_book) / (2.0 * count(*)) AS weight FROM l GROUP BY is_default
"""


def balanced_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-label weight n / (2 n_label), so each label carries half the total weight."""
    counts = sampling.label_counts(_labels(spark, table_dir), "is_default")
    weights = sampling.balanced_weights(counts)
    rows = [(int(lab), counts[lab], weights[lab]) for lab in sorted(counts)]
    return spark.createDataFrame(rows, "is_default int, n_label bigint, weight double")
