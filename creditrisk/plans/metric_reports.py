"""Score-quality reports over the loan book, with the interest rate as the risk score.

The label is the four-status default flag. Copies count as separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.functions.columns import default_flag
from creditrisk.operators import metrics
from creditrisk.sources.tables import loan_book

SCORE_COLUMN = "int_rate"
# A loan is predicted to default when its rate is strictly above this many percent.
RATE_THRESHOLD = 20.0
_DEFAULTS_IN = "('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off', 'Late (31-120 days)')"


def _scored(spark: SparkSession, table_dir: str) -> DataFrame:
    return loan_book(spark, table_dir).select(F.col(SCORE_COLUMN).alias("score"), default_flag("loan_status").alias("is_default"))


ROC_AUC_SQL = f"""
WITH s AS (SELECT int_rate AS score, CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END AS y
           FROM loan_book WHERE int_rate IS NOT NULL AND NOT isnan(int_rate)),
g AS (SELECT score, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY score),
c AS (SELECT score, pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g)
SELECT CAST(p AS BIGINT) AS n_pos, CAST(n AS BIGINT) AS n_neg,
       CASE WHEN p > 0 AND n > 0 THEN (SELECT sum(pos * (neg_below + 0.5 * neg)) FROM c) / (p * n) END AS roc_auc
FROM t
"""


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Area under the ROC curve of the interest rate as a default score (ties count half)."""
    m = metrics.rank_metrics(_scored(spark, table_dir), "score", "is_default")
    return spark.createDataFrame([(m["n_pos"], m["n_neg"], m["roc_auc"])], "n_pos bigint, n_neg bigint, roc_auc double")


AVERAGE_PRECISION_SQL = f"""
WITH s AS (SELECT int_rate AS score, CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END AS y
           FROM loan_book WHERE int_rate IS NOT NULL AND NOT isnan(int_rate)),
g AS (SELECT score, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY score),
c AS (SELECT score, pos, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g),
t AS (SELECT sum(pos) AS p FROM g)
SELECT CAST(p AS BIGINT) AS n_pos, CASE WHEN p > 0 THEN (SELECT sum(pos * tp / (tp + fp)) FROM c) / p END AS average_precision FROM t
"""


def average_precision(spark: SparkSession, table_dir: str) -> DataFrame:
    """Average precision (reported as PR-AUC) of the interest rate as a default score."""
    m = metrics.rank_metrics(_scored(spark, table_dir), "score", "is_default")
    return spark.createDataFrame([(m["n_pos"], m["average_precision"])], "n_pos bigint, average_precision double")


F1_SCORE_SQL = f"""
WITH s AS (SELECT CASE WHEN int_rate > 20.0 THEN 1 ELSE 0 END AS p, CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END AS y FROM loan_book),
c AS (SELECT CAST(count_if(p = 1 AND y = 1) AS BIGINT) AS tp, CAST(count_if(p = 1 AND y = 0) AS BIGINT) AS fp,
             CAST(count_if(p = 0 AND y = 1) AS BIGINT) AS fn FROM s)
SELECT tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""


def _predicted(spark: SparkSession, table_dir: str) -> tuple[DataFrame, dict]:
    df = _scored(spark, table_dir)
    pred = F.coalesce((F.col("score") > F.lit(RATE_THRESHOLD)).cast("int"), F.lit(0))
    return df, metrics.confusion(df, pred, F.col("is_default"))


def f1_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """F1 of the default class when a rate above 20% predicts default."""
    _df, c = _predicted(spark, table_dir)
    f = metrics.f1_from_counts(c["tp"], c["fp"], c["fn"])
    row = (c["tp"], c["fp"], c["fn"], f["precision"], f["recall"], f["f1"])
    return spark.createDataFrame([row], "tp bigint, fp bigint, fn bigint, precision double, recall double, f1 double")


def classification_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    _df, c = _predicted(spark, table_dir)
    return spark.createDataFrame(metrics.classification_report_rows(c), "row_label string, precision double, recall double, f1 double, support bigint")
