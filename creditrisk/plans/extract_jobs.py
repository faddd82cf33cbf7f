"""Jobs over the raw CSV extracts of newer loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditrisk.plans.scoring import score_loans
from creditrisk.session import output_path
from creditrisk.sources import extracts
from creditrisk.sources.bundle import load_bundle
from creditrisk.sources.csv_files import read_csv_files
from creditrisk.sources.sinks import write_parquet
from creditrisk.sources.tables import LOAN_BOOK_SCHEMA, loan_book, nan_to_null

HEAD_COLUMNS = ("loan_id", "grade", "int_rate", "term")


def ingest(spark: SparkSession, table_dir: str, loans_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every extract file, write typed loans and quarantined records as Parquet tables."""
    loans, quarantine = extracts.parse(extracts.extract_lines(spark, table_dir), numbered=False)
    write_parquet(loans.drop("record_no", "first_line"), loans_path)
    write_parquet(quarantine, quarantine_path)
    return spark.read.parquet(loans_path), spark.read.parquet(quarantine_path)


def ingest_loan_extracts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed loan rows from the raw extract lines (explicit schema); malformed records quarantined."""
    loans, _quarantine = ingest(spark, table_dir, output_path(spark, "extract_loans"), output_path(spark, "extract_quarantine"))
    return loans


def csv_head_rows(spark: SparkSession, table_dir: str, n: int = 5) -> DataFrame:
    """The first n data records of each extract file (malformed ones counted, then skipped)."""
    loans, _quarantine = extracts.parse(extracts.extract_lines(spark, table_dir))
    return loans.where(F.col("record_no") <= n).select("file_name", F.col("record_no").cast("int").alias("record_no"), *HEAD_COLUMNS)


def load_loan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All loan CSV files under ``folder`` as a typed table; malformed records go to a quarantine table."""
    loans, rejected = read_csv_files(spark, folder, StructType.fromDDL(LOAN_BOOK_SCHEMA))
    write_parquet(rejected, output_path(spark, "loan_csv_quarantine"))
    return spark.read.parquet(write_parquet(loans, output_path(spark, "loans_loaded")))


def score_loan_extracts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the newly ingested extract loans with the stored bundle, so a new vintage can be
    checked before it joins the book: pd, predicted class (pd above 0.5) and, where the
    status is already known, the default label."""
    loans, _quarantine = ingest(spark, table_dir, output_path(spark, "extract_loans"), output_path(spark, "extract_quarantine"))
    scored = score_loans(loans, load_bundle(spark, table_dir), keep=("file_name", "loan_status"))
    known = F.when(F.col("loan_status").isNotNull(), F.col("is_default"))
    return scored.select("file_name", "loan_id", "pd", (F.col("pd") > 0.5).cast("int").alias("predicted"), known.alias("is_default"))


def merge_records(book: DataFrame, records: DataFrame) -> DataFrame:
    """One row per loan of ``book`` and ``records``, with the book's columns.

    A record's values, nulls included, replace the book's in every column that records have. Of
    several records for a loan the one in the last file counts, then the one furthest down
    (``file_name``, ``first_line``). Copies in the book become one row. Both sides are reduced
    to one row per loan before they are joined, so no loan is a hot key.
    """
    carried = [c for c in book.columns if c in records.columns and c != "loan_id"]
    newest = F.max_by(F.struct(*carried), F.struct("file_name", "first_line")).alias("new")
    new = records.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(newest)
    old = book.groupBy("loan_id").agg(F.max(F.struct(*[c for c in book.columns if c != "loan_id"])).alias("old"))

    def value(name: str) -> Column:
        kept = F.col(f"old.`{name}`")
        if name not in carried:
            return kept
        return F.when(F.col("new").isNotNull(), F.col(f"new.`{name}`").cast(book.schema[name].dataType)).otherwise(kept)

    return old.join(new, "loan_id", "full").select(*[F.col(c) if c == "loan_id" else value(c).alias(c) for c in book.columns])


def merge_extracts_into_book(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loan book with the loans of all extracts brought in, written as a table; malformed
    records go to a quarantine table."""
    records, quarantine = extracts.parse(extracts.extract_lines(spark, table_dir), numbered=False)
    write_parquet(quarantine, output_path(spark, "extract_quarantine"))
    merged = merge_records(loan_book(spark, table_dir), nan_to_null(records))
    return spark.read.parquet(write_parquet(merged, output_path(spark, "loan_book_merged")))
