"""Reading the loan tables.

Every table is Parquet, one folder (or file) per table under a table directory. Readers
return lazy DataFrames so that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditrisk.session import keep_methods_compiled

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)

#: Columns of the loan book, in order.
LOAN_BOOK_SCHEMA = """
loan_id bigint, loan_amnt double, funded_amnt double, funded_amnt_inv double, term string, int_rate double,
installment double, grade string, sub_grade string, emp_title string, emp_length string, home_ownership string,
annual_inc double, verification_status string, issue_d string, loan_status string, purpose string, title string,
desc string, zip_code string, addr_state string, dti double, dti_joint double, annual_inc_joint double,
delinq_2yrs double, inq_last_6mths double, mths_since_last_delinq double, open_acc double, pub_rec double,
revol_bal double, revol_util double, total_acc double, initial_list_status string, out_prncp double,
out_prncp_inv double, total_pymnt double, total_pymnt_inv double, total_rec_prncp double, total_rec_int double,
total_rec_late_fee double, recoveries double, collection_recovery_fee double, last_pymnt_d string,
last_pymnt_amnt double, last_credit_pull_d string, policy_code double, application_type string, tot_cur_bal double,
tot_hi_cred_lim double, num_sats double, pub_rec_bankruptcies double, tax_liens double, disbursement_method string,
debt_settlement_flag string
"""


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name``: ``<dir>/<name>.parquet`` when present, else ``<dir>/<name>``."""
    base = table_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", base) or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    keep_methods_compiled(spark)
    return spark.read.parquet(table_path(table_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in float columns into NULL so every statistic treats it as missing."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, FLOAT_TYPES):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def loan_book(spark: SparkSession, table_dir: str) -> DataFrame:
    """The historical loan book with NaN read as missing."""
    return nan_to_null(read_table(spark, table_dir, "loan_book"))


def applications(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loan applications to score, money in INR."""
    return nan_to_null(read_table(spark, table_dir, "applications"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def type_name(data_type: T.DataType) -> str:
    """Lower-case SQL name of a column type (bigint, double, string, ...)."""
    return data_type.simpleString().lower()
