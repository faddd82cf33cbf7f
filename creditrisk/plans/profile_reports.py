"""Profiling jobs over the loan book: each takes a session and the folder holding the tables.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables (DuckDB
dialect) and serve as expected answers in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.functions.columns import default_flag, to_inr
from creditrisk.operators import profiling
from creditrisk.operators.applications import decode_grades
from creditrisk.sources.bundle import load_categories
from creditrisk.sources.tables import loan_book, numeric_columns

_DEFAULTS_IN = "('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off', 'Late (31-120 days)')"
BOX_COLUMNS = ("loan_amnt", "int_rate", "annual_inc", "dti")
BOX_BY_LABEL_COLUMNS = ("int_rate", "loan_amnt", "dti", "annual_inc")
CLIP_COLUMNS = ("annual_inc", "loan_amnt", "dti")
FORM_FEATURES = (
    "term",
    "grade",
    "emp_length",
    "home_ownership",
    "verification_status",
    "purpose",
    "application_type",
    "initial_list_status",
    "disbursement_method",
    "title",
)
# Income above this many USD is left out of the income chart (a display cap).
INCOME_DISPLAY_CAP_USD = 270_000.0


def _labelled(spark: SparkSession, table_dir: str) -> DataFrame:
    return loan_book(spark, table_dir).withColumn("is_default", default_flag("loan_status"))


GRADE_DEFAULT_GAP_SQL = f"""
WITH g AS (
  SELECT grade, count(*) AS loans,
         CAST(sum(CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END) AS BIGINT) AS defaults
  FROM loan_book WHERE grade IS NOT NULL GROUP BY grade
)
SELECT grade, loans, defaults, defaults / loans AS default_rate,
       (defaults / loans) / NULLIF((SELECT defaults / loans FROM g WHERE grade = 'A'), 0) AS ratio_to_a
FROM g
"""


def grade_default_gap(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much more often each grade defaults than grade A (grade G against A is the headline)."""
    return profiling.default_rate_by_grade(_labelled(spark, table_dir).select("grade", "is_default"))


DEFAULT_RATE_BY_ISSUE_YEAR_SQL = f"""
SELECT CAST(year(try_strptime(issue_d, '%b-%Y')) AS INTEGER) AS issue_year, count(*) AS loans,
       CAST(sum(CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END) AS BIGINT) AS defaults,
       sum(CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END) / count(*) AS default_rate
FROM loan_book GROUP BY 1
"""


def default_rate_by_issue_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Default rate per issue year (vintage), which the grade view does not show."""
    return profiling.default_rate_by_year(_labelled(spark, table_dir).select("issue_d", "is_default"))


CLASS_BALANCE_SQL = f"""
SELECT CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END AS is_default, count(*) AS loans,
       count(*) / (SELECT count(*) FROM loan_book) AS share
FROM loan_book GROUP BY 1
"""


def class_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per default label and their share; the share of label 1 is the default rate."""
    return profiling.class_balance(_labelled(spark, table_dir).select("is_default"))


VALUE_COUNTS_SQL = """
WITH c AS (SELECT loan_status AS value, count(*) AS n FROM loan_book WHERE loan_status IS NOT NULL GROUP BY 1)
SELECT value, n, n / sum(n) OVER () AS share, 100 * n / sum(n) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c
"""


def value_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loans per loan status with share and percentage."""
    return profiling.value_counts(loan_book(spark, table_dir).select("loan_status"), "loan_status")


TOP_VALUES_SQL = """
WITH c AS (SELECT emp_title AS value, count(*) AS n FROM loan_book WHERE emp_title IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n, n / sum(n) OVER () AS share FROM c
) WHERE rank <= 15
"""


def top_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 15 most common employment titles, compared exactly."""
    return profiling.top_values(loan_book(spark, table_dir).select("emp_title"), "emp_title", k=15)


HISTOGRAM_SQL = """
WITH v AS (SELECT loan_amnt AS x FROM loan_book WHERE loan_amnt IS NOT NULL),
lim AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin FROM v, lim),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 30) AS lower, lo + bins.bin * ((hi - lo) / 30) AS upper,
       CAST(count(b.bin) AS BIGINT) AS n
FROM bins CROSS JOIN lim LEFT JOIN b ON b.bin = bins.bin
WHERE lo IS NOT NULL
GROUP BY bins.bin, lo, hi
"""


def histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loan amounts in 30 equal-width bins, empty bins included."""
    return profiling.histogram(loan_book(spark, table_dir).select("loan_amnt"), "loan_amnt", bins=30)


def kernel_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Smooth density of interest rates on a 200-point grid (Gaussian kernel, Scott bandwidth)."""
    return profiling.kernel_density(loan_book(spark, table_dir).select("int_rate"), "int_rate", points=200)


def table_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shape of the loan book and the type of each column."""
    return profiling.table_profile(loan_book(spark, table_dir))


def column_type_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each column classified as key, label source, numeric or text, from the schema alone."""
    return profiling.column_kinds(loan_book(spark, table_dir))


def sparse_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null share of every column; more than half missing marks it for dropping."""
    return profiling.null_shares(loan_book(spark, table_dir), threshold=0.5)


def all_null_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric columns and their non-null counts; all_null marks the empty ones."""
    return profiling.all_null_columns(loan_book(spark, table_dir))


def missing_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Columns with missing values, emptiest first, top 50."""
    return profiling.missing_profile(loan_book(spark, table_dir), top=50)


def missing_mask(spark: SparkSession, table_dir: str) -> DataFrame:
    """Null flags of the 30 emptiest columns over an exact random sample of 100,000 rows."""
    return profiling.missing_mask(loan_book(spark, table_dir), key="loan_id", top=30, sample_size=100_000, seed=42)


def describe_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column."""
    return profiling.describe_numeric(loan_book(spark, table_dir))


DEFAULT_RATE_BY_CATEGORY_SQL = f"""
WITH l AS (SELECT *, CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END AS y FROM loan_book),
u AS (
  SELECT 'grade' AS feature, grade AS category, y FROM l UNION ALL
  SELECT 'term', term, y FROM l UNION ALL
  SELECT 'home_ownership', home_ownership, y FROM l UNION ALL
  SELECT 'purpose', purpose, y FROM l
),
a AS (SELECT feature, category, count(*) AS loans, 100 * avg(y) AS default_pct FROM u
      WHERE category IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 1000)
SELECT feature, category, loans, default_pct,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY
            CASE WHEN feature = 'grade' THEN category END,
            CASE WHEN feature <> 'grade' THEN default_pct END DESC, category) AS INTEGER) AS rank
FROM a
"""


def default_rate_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    """Default percentage per grade, term, home ownership and purpose value with 1,000+ loans."""
    features = ["grade", "term", "home_ownership", "purpose"]
    df = _labelled(spark, table_dir).select("is_default", *features)
    return profiling.default_rate_by_category(df, features, min_count=1000)


def box_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Box-plot figures of loan amount, interest rate, income and debt-to-income ratio."""
    df = loan_book(spark, table_dir).select(*BOX_COLUMNS)
    rows = [
        (r["column"], r["q1"], r["median"], r["q3"], r["iqr"], r["whisker_low"], r["whisker_high"], r["n_low"], r["n_high"])
        for r in profiling.box_stats(df, BOX_COLUMNS)
    ]
    schema = "column string, q1 double, median double, q3 double, iqr double, whisker_low double, whisker_high double, n_low bigint, n_high bigint"
    return spark.createDataFrame(rows, schema)


def box_stats_by_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Box-plot figures per default label; income first trimmed below its 99th percentile."""
    df = _labelled(spark, table_dir).select("is_default", *BOX_BY_LABEL_COLUMNS)
    trimmed, _cut = profiling.trim_upper_quantile(df.select("is_default", "annual_inc"), "annual_inc", 0.99)
    others = [c for c in BOX_BY_LABEL_COLUMNS if c != "annual_inc"]
    stats_rows = profiling.box_stats(df, others, group_col="is_default") + profiling.box_stats(trimmed, ["annual_inc"], group_col="is_default")
    rows = [
        (r["column"], int(r["group"]), r["q1"], r["median"], r["q3"], r["iqr"], r["whisker_low"], r["whisker_high"])
        for r in stats_rows
    ]
    schema = "column string, is_default int, q1 double, median double, q3 double, iqr double, whisker_low double, whisker_high double"
    return spark.createDataFrame(rows, schema)


def iqr_outliers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loans whose income lies above the upper interquartile fence."""
    return profiling.upper_fence_outliers(loan_book(spark, table_dir).select("loan_id", "annual_inc"), "annual_inc")


def outlier_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upper-side outliers of amount, rate, income and debt ratio: fence, count, share, max, p99."""
    return profiling.outlier_report(loan_book(spark, table_dir).select(*BOX_COLUMNS), list(BOX_COLUMNS))


def _correlation_columns(df: DataFrame) -> list[str]:
    cols = numeric_columns(df, exclude=("loan_id",))
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).collect()[0]
    return [c for c in cols if counts[c] > 0]


def correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, each over its complete rows."""
    df = loan_book(spark, table_dir)
    cols = _correlation_columns(df)
    return profiling.correlation_matrix(df.select(*cols), cols)


def correlated_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of distinct numeric columns with |corr| above 0.8, strongest positive first."""
    df = loan_book(spark, table_dir)
    cols = _correlation_columns(df)
    matrix = profiling.correlation_matrix(df.select(*cols), cols)
    return profiling.correlated_pairs(matrix, df.columns, threshold=0.8)


def category_domain(spark: SparkSession, table_dir: str) -> DataFrame:
    """Choices the application form offers per categorical input, sub-grades under their grade."""
    df = loan_book(spark, table_dir)
    return profiling.category_domain(df.select(*FORM_FEATURES, "sub_grade"), FORM_FEATURES)


def feature_medians_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-pass approximate medians (rank error 0.1%) of every numeric column."""
    df = loan_book(spark, table_dir)
    return profiling.approx_medians(df, numeric_columns(df, exclude=("loan_id",)), rank_error=0.0005)


def clip_limits_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate 1st and 99th percentiles (rank error 0.1%) of income, amount and debt ratio."""
    return profiling.approx_clip_limits(loan_book(spark, table_dir).select(*CLIP_COLUMNS), list(CLIP_COLUMNS), rank_error=0.0005)


def variance_filter_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric columns whose sample variance is below 0.01 are marked for dropping."""
    df = loan_book(spark, table_dir)
    return profiling.variance_filter_sample(df, numeric_columns(df, exclude=("loan_id", "is_default")), threshold=0.01)


def variance_filter_population(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric columns whose population variance exceeds 0.01 are kept."""
    df = loan_book(spark, table_dir)
    return profiling.variance_filter_population(df, numeric_columns(df, exclude=("loan_id", "is_default")), threshold=0.01)


def trim_income_top_percentile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loans with income strictly below the 99th income percentile, with label and cut-off."""
    df = _labelled(spark, table_dir).select("loan_id", "annual_inc", "is_default")
    kept, cut = profiling.trim_upper_quantile(df, "annual_inc", 0.99)
    return kept.select("loan_id", "annual_inc", "is_default", F.lit(cut).cast("double").alias("p99"))


INCOME_CAP_FILTER_SQL = """
SELECT loan_id, annual_inc * 83.0 AS annual_inc_inr FROM loan_book
WHERE NOT isnan(annual_inc) AND annual_inc * 83.0 <= 270000 * 83.0
"""


def income_cap_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loans whose income in INR is at most the display cap of 270,000 USD x 83."""
    df = loan_book(spark, table_dir).select("loan_id", to_inr(F.col("annual_inc")).alias("annual_inc_inr"))
    return df.where(F.col("annual_inc_inr") <= to_inr(F.lit(INCOME_DISPLAY_CAP_USD)))


MIN_SUPPORT_FILTER_SQL = """
WITH c AS (SELECT purpose, count(*) AS purpose_count FROM loan_book WHERE purpose IS NOT NULL GROUP BY 1)
SELECT l.loan_id, l.purpose, c.purpose_count FROM loan_book l JOIN c ON l.purpose = c.purpose
WHERE c.purpose_count >= 1000
"""


def min_support_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loans whose purpose occurs at least 1,000 times, with that count."""
    df = loan_book(spark, table_dir).select("loan_id", "purpose")
    return profiling.min_support_filter(df, "purpose", min_count=1000).select("loan_id", "purpose", "purpose_count")


def portfolio_insights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dashboard tables in one long frame (panel, label, x, y, n).

    ``grade_default_rate``: default rate (y) and loans (n) per grade decoded from its stored
    frequency share; ``dti_vs_rate``: an exact random sample of 2,000 loans with debt ratio (x)
    and interest rate (y), labelled by default; ``income_histogram``: 30 bins of incomes in INR
    up to the display cap, with bin edges (x, y) and counts. Rates and counts use every loan.
    """
    df = _labelled(spark, table_dir)
    rates = (
        decode_grades(df.select("loan_id", "grade", "is_default"), load_categories(spark, table_dir))
        .select(F.col("grade_decoded").alias("label"), "is_default")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("is_default").alias("y"))
        .select(F.lit("grade_default_rate").alias("panel"), "label", F.lit(None).cast("double").alias("x"), "y", "n")
    )
    points = profiling.sample_n(df.select("loan_id", "dti", "int_rate", "is_default"), 2000, key="loan_id", seed=42).select(
        F.lit("dti_vs_rate").alias("panel"),
        F.col("is_default").cast("string").alias("label"),
        F.col("dti").cast("double").alias("x"),
        F.col("int_rate").cast("double").alias("y"),
        F.lit(1).cast("long").alias("n"),
    )
    incomes = df.select(to_inr(F.col("annual_inc")).alias("income_inr")).where(F.col("income_inr") <= to_inr(F.lit(INCOME_DISPLAY_CAP_USD)))
    hist = profiling.histogram(incomes, "income_inr", bins=30).select(
        F.lit("income_histogram").alias("panel"), F.col("bin").cast("string").alias("label"), F.col("lower").alias("x"), F.col("upper").alias("y"), "n"
    )
    return rates.unionByName(points).unionByName(hist)
