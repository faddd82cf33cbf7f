"""Structured Streaming over arriving loan applications.

Scoring and validation are stateless per row: every arriving row, late or not, is treated
exactly like the batch jobs do it. Daily totals keep two kinds of state: the applications seen,
so that a double submission adds nothing, and the sums of each day. Neither expires, since an
application counts on its day however late it comes; ``build_session`` keeps such state in
RocksDB, on disk. Progress lives in a checkpoint folder, so a stopped job resumes where it left off:

* scores go to a file sink, which commits each micro-batch atomically through its log
  (exactly once);
* validation writes each micro-batch with ``foreachBatch`` into a folder named after the
  batch id, overwriting it when a batch is replayed after a failure, so outputs stay exact;
* daily totals do the same with the days that a batch changed, and a day's last row counts.

Results are kept apart by table folder and stored model, so a new model starts a new table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from creditrisk.operators import applications as apps
from creditrisk.plans.scoring import score_frame
from creditrisk.session import resumable_path
from creditrisk.sources.bundle import load_bundle, load_categories
from creditrisk.sources.tables import nan_to_null, read_table, table_path


def application_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Applications arriving as Parquet files under the folder ``source``; a single file is
    watched through its folder with a file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in source and os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return nan_to_null(reader.parquet(source))


def start_scoring(stream: DataFrame, bundle, output: str, checkpoint: str, available_now: bool = True):
    """Append pd, expected loss, decision and risk class of every arriving application."""
    writer = score_frame(stream, bundle).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_validation(stream: DataFrame, categories, output: str, quarantine: str, valid: str, checkpoint: str, available_now: bool = True):
    """Validate arriving applications: all verdicts, invalid rows with reasons, valid rows."""
    checked = apps.with_violations(stream, categories)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.select("application_id", "violations", "is_valid").write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
            batch.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            batch.where(F.col("is_valid")).drop("violations", "is_valid").write.mode("overwrite").parquet(f"{valid}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def utc_date(moment: Column, kind: DataType) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    if isinstance(kind, TimestampNTZType):
        return F.to_date(moment)
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def daily_scores(applications: DataFrame, bundle) -> DataFrame:
    """Totals of each day on which applications were submitted, each application once.

    Sums are decimal, so they don't depend on the order in which applications arrive.
    """
    day = utc_date(F.col("submitted_at"), applications.schema["submitted_at"].dataType)
    once = applications.dropDuplicates(["application_id"]).withColumn("submitted_on", day)
    exact = lambda column, digits: F.sum(F.col(column).cast(f"decimal(28,{digits})"))
    return score_frame(once, bundle, keep=("submitted_on",)).groupBy("submitted_on").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("decision") == "Approved").alias("approved"),
        exact("pd", 20).alias("total_pd"),
        F.count("pd").alias("n_pd"),
        exact("expected_loss", 10).alias("total_loss"),
    )


def start_daily_scores(stream: DataFrame, bundle, output: str, checkpoint: str, available_now: bool = True):
    """Write the new totals of every day that a batch of applications changes."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = daily_scores(stream, bundle).writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_daily_scores(spark: SparkSession, output: str) -> DataFrame:
    """The totals as the last batch left them: one row per day."""
    changes = spark.read.parquet(output)
    totals = [c for c in changes.columns if c not in ("submitted_on", "batch")]
    last = changes.groupBy("submitted_on").agg(F.max_by(F.struct(*totals), "batch").alias("t")).select("submitted_on", "t.*")
    mean = F.try_divide(F.col("total_pd").cast("double"), F.col("n_pd"))
    return last.select("submitted_on", "n", "approved", mean.alias("mean_pd"), F.col("total_loss").cast("double").alias("expected_loss_inr"))


def _applications_schema(spark: SparkSession, table_dir: str):
    return read_table(spark, table_dir, "applications").schema


def score_applications_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score applications as a stream into an appended table; returns that table once caught up."""
    bundle = load_bundle(spark, table_dir)
    stream = application_stream(spark, table_path(table_dir, "applications"), _applications_schema(spark, table_dir))
    source = f"{table_dir} {bundle.identity()}"
    out, ckpt = resumable_path(spark, "stream_scores", source), resumable_path(spark, "stream_scores_checkpoint", source)
    query = start_scoring(stream, bundle, out, ckpt)
    query.awaitTermination()
    return spark.read.parquet(out)


def validate_applications_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validate applications as a stream, quarantining invalid ones; returns all verdicts."""
    categories = load_categories(spark, table_dir)
    stream = application_stream(spark, table_path(table_dir, "applications"), _applications_schema(spark, table_dir))
    out, quarantine, valid = resumable_path(spark, "stream_verdicts", table_dir), resumable_path(spark, "stream_quarantine", table_dir), resumable_path(spark, "stream_valid", table_dir)
    query = start_validation(stream, categories, out, quarantine, valid, resumable_path(spark, "stream_verdicts_checkpoint", table_dir))
    query.awaitTermination()
    return spark.read.parquet(out).select("application_id", "violations", "is_valid")


def daily_scores_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running totals of applications per day submitted; returns them once the stream has caught up."""
    bundle = load_bundle(spark, table_dir)
    stream = application_stream(spark, table_path(table_dir, "applications"), _applications_schema(spark, table_dir))
    source = f"{table_dir} {bundle.identity()}"
    out = resumable_path(spark, "daily_scores", source)
    start_daily_scores(stream, bundle, out, resumable_path(spark, "daily_scores_checkpoint", source)).awaitTermination()
    return current_daily_scores(spark, out)
