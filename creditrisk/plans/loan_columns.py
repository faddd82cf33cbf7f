"""Row-level jobs over the loan book: labels, ratios, column drops, imputation, clipping,
encodings and storage types. Each returns one row per loan_book row, copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditrisk.functions.columns import (
    LEAKAGE_COLUMNS,
    broad_default_flag,
    default_flag,
    income_to_loan_ratio as income_ratio_expr,
    installment_to_income_ratio as installment_ratio_expr,
)
from creditrisk.operators import cleaning
from creditrisk.sources.sinks import choose_storage_types, materialise, write_parquet
from creditrisk.sources.tables import loan_book, numeric_columns, string_columns
from creditrisk.session import output_path

_DEFAULTS_IN = "('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off', 'Late (31-120 days)')"
_BROAD_IN = "('Charged Off', 'Default', 'Does not meet the credit policy. Status:Charged Off', 'Late (31-120 days)', 'In Grace Period', 'Late (16-30 days)')"
CLIP_COLUMNS = ("annual_inc", "loan_amnt", "dti")

DEFAULT_LABEL_SQL = f"""
SELECT loan_id, loan_status, CASE WHEN loan_status IN {_DEFAULTS_IN} THEN 1 ELSE 0 END AS is_default FROM loan_book
"""


def default_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """0/1 default label from the four default statuses; an existing label would be kept."""
    df = loan_book(spark, table_dir)
    label = F.col("is_default") if "is_default" in df.columns else default_flag("loan_status")
    return df.select("loan_id", "loan_status", label.alias("is_default"))


BROAD_DEFAULT_LABEL_SQL = f"""
SELECT loan_id, loan_status, CASE WHEN loan_status IN {_BROAD_IN} THEN 1 ELSE 0 END AS is_default_broad FROM loan_book
"""


def broad_default_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wider label that also counts grace-period and 16-30 days late loans."""
    return loan_book(spark, table_dir).select("loan_id", "loan_status", broad_default_flag("loan_status").alias("is_default_broad"))


INCOME_TO_LOAN_RATIO_SQL = """
SELECT loan_id, annual_inc / (loan_amnt + 0.00001) AS income_to_loan_ratio FROM loan_book
"""


def income_to_loan_ratio(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annual income over requested amount, on raw values."""
    return loan_book(spark, table_dir).select("loan_id", income_ratio_expr().alias("income_to_loan_ratio"))


INSTALLMENT_TO_INCOME_RATIO_SQL = """
SELECT loan_id, installment / (annual_inc / 12 + 0.00001) AS installment_to_income_ratio FROM loan_book
"""


def installment_to_income_ratio(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly installment over monthly income, on raw values."""
    return loan_book(spark, table_dir).select("loan_id", installment_ratio_expr().alias("installment_to_income_ratio"))


DROP_LEAKAGE_SQL = """
SELECT loan_id, loan_amnt, grade, annual_inc, dti, policy_code FROM loan_book
"""


def drop_leakage(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loan book without post-origination columns and the status; absent names are skipped."""
    df = loan_book(spark, table_dir)
    return df.drop(*[c for c in LEAKAGE_COLUMNS if c in df.columns])


def impute_median(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric nulls replaced by the column's exact median, numerics as double."""
    df = loan_book(spark, table_dir)
    cols = numeric_columns(df, exclude=("loan_id",))
    fills = cleaning.fit_medians(df, cols)
    return cleaning.apply_fill(df, fills, cast="double").select(
        *[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def impute_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text nulls replaced by the column's most frequent value (ties: smallest), or 'Unknown'."""
    df = loan_book(spark, table_dir)
    cols = string_columns(df)
    return cleaning.apply_fill(df, cleaning.fit_modes(df, cols))


def winsorize(spark: SparkSession, table_dir: str) -> DataFrame:
    """Income, amount and debt ratio clipped to their exact 1st and 99th percentiles."""
    df = loan_book(spark, table_dir)
    limits = cleaning.fit_clip_limits(df, CLIP_COLUMNS)
    return cleaning.apply_clip(df, limits).select("loan_id", *CLIP_COLUMNS, *[c for c in df.columns if c not in ("loan_id", *CLIP_COLUMNS)])


ORDINAL_ENCODE_FIXED_SQL = """
SELECT loan_id,
  CAST(coalesce(CASE grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 END, 4) AS DOUBLE) AS grade,
  CAST(CASE WHEN regexp_full_match(sub_grade, '[A-G][1-5]')
       THEN (instr('ABCDEFG', substr(sub_grade, 1, 1)) - 1) * 5 + CAST(substr(sub_grade, 2, 1) AS INTEGER) ELSE 17 END AS DOUBLE) AS sub_grade,
  CAST(CASE WHEN emp_length = '< 1 year' THEN 0 WHEN emp_length = '1 year' THEN 1 WHEN emp_length = '10+ years' THEN 10
            WHEN emp_length = 'Unknown' THEN 0 WHEN regexp_full_match(emp_length, '[2-9] years') THEN CAST(substr(emp_length, 1, 1) AS INTEGER)
            ELSE 5 END AS DOUBLE) AS emp_length
FROM loan_book
"""


def ordinal_encode_fixed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Grade 1..7, sub-grade 1..35 and employment length 0..10 by the fixed ordinal maps."""
    df = loan_book(spark, table_dir).select("loan_id", "grade", "sub_grade", "emp_length")
    return cleaning.apply_fixed_ordinals(df)


ORDINAL_ENCODE_LEARNED_SQL = """
WITH g AS (SELECT grade AS v, CAST(row_number() OVER (ORDER BY grade) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT grade FROM loan_book WHERE grade IS NOT NULL)),
s AS (SELECT sub_grade AS v, CAST(row_number() OVER (ORDER BY sub_grade) - 1 AS DOUBLE) AS code FROM (SELECT DISTINCT sub_grade FROM loan_book WHERE sub_grade IS NOT NULL))
SELECT l.loan_id, g.code AS grade, s.code AS sub_grade
FROM loan_book l LEFT JOIN g ON l.grade = g.v LEFT JOIN s ON l.sub_grade = s.v
"""


def ordinal_encode_learned(spark: SparkSession, table_dir: str) -> DataFrame:
    """Grade and sub-grade as their zero-based rank among the sorted distinct values."""
    df = loan_book(spark, table_dir).select("loan_id", "grade", "sub_grade")
    ranks = cleaning.learned_rank_table(df, ["grade", "sub_grade"])
    return cleaning.apply_dictionary(df, ranks, ["grade", "sub_grade"])


FREQUENCY_ENCODE_CHECKED = ("term", "home_ownership", "purpose", "emp_title", "title", "addr_state", "issue_d")


def frequency_encode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every text column except the status replaced by its value's share of non-null rows."""
    df = loan_book(spark, table_dir)
    cols = string_columns(df, exclude=("loan_status",))
    # Written once: the size check, the literal maps and the joins all read it.
    table = materialise(cleaning.frequency_table(df, cols), "frequency_table")
    encoded = cleaning.apply_dictionary(df, table, cols)
    return encoded.select("loan_id", *FREQUENCY_ENCODE_CHECKED, *[c for c in encoded.columns if c not in ("loan_id", *FREQUENCY_ENCODE_CHECKED)])


def narrow_loan_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Smallest storage type holding each numeric column's whole range; writes the narrowed table."""
    df = loan_book(spark, table_dir)
    report, casts = choose_storage_types(df)
    narrowed = df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])
    write_parquet(narrowed, output_path(spark, "loan_book_narrow"))
    return report
