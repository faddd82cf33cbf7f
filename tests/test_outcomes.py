"""Back-tests, calibration, merging of extracts, and dictionaries of any size."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from creditrisk.operators.applications import frequency_code, with_shares
from creditrisk.plans.extract_jobs import merge_extracts_into_book, merge_records
from creditrisk.plans.scoring import score_applications
from creditrisk.sources.bundle import CategoryShares
from creditrisk.sources.tables import loan_book


def test_large_dictionary_with_and_without_broadcast(spark):
    # Made-up titles, more than would fit a literal; a third of the rows have none.
    titles = spark.range(250_000).select(F.lit("title").alias("feature"), F.concat(F.lit("t"), "id").alias("category"), (F.col("id") / 1e6).alias("freq"))
    rows = spark.range(3000).select(F.col("id").alias("loan_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("t"), F.col("id") * 100)).alias("title"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in (before, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        categories = CategoryShares(titles, {"title": 0.5})
        got = with_shares(rows, categories, ["title"], "loan_id").select("loan_id", frequency_code("title", categories).alias("f")).collect()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        want = {i: i * 100 / 1e6 if i % 3 and i * 100 < 250_000 else 0.5 for i in range(3000)}
        assert {r.loan_id: r.f for r in got} == want and len(got) == 3000


BACKTEST_SQL = """
WITH s AS (SELECT DISTINCT application_id, pd, expected_loss, risk_class FROM scores),
o AS (SELECT * FROM outcomes QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY reported_at DESC, outcome_id DESC) = 1)
SELECT risk_class, count(*), avg(CASE WHEN loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)',
         'Does not meet the credit policy. Status:Charged Off') THEN 1 ELSE 0 END),
       avg(pd), sum(coalesce(expected_loss, 0)), sum(coalesce(loss_amnt, 0))
FROM s JOIN o USING (application_id) GROUP BY risk_class ORDER BY risk_class
"""


def test_newest_record_replaces_the_loan(spark):
    book = spark.createDataFrame([(1, 5.0, "a", 9.0), (1, 5.0, "a", 9.0), (2, 6.0, "b", 8.0)], "loan_id long, open_acc double, title string, recoveries double")
    records = spark.createDataFrame(
        [("f1", 9, 1, 1, "old"), ("f2", 2, 1, 2, "mid"), ("f2", 3, 1, None, " New "), ("f1", 2, 3, 4, None), ("f1", 5, None, 4, "x")],
        "file_name string, first_line long, loan_id long, open_acc long, title string",
    )
    merged = merge_records(book, records)
    assert merged.dtypes == book.dtypes
    want = [(1, None, " New ", 9.0), (2, 6.0, "b", 8.0), (3, 4.0, None, None)]
    assert [tuple(r) for r in merged.orderBy("loan_id").collect()] == want
    assert [tuple(r) for r in merge_records(merged, records).orderBy("loan_id").collect()] == want


def test_merged_book_has_each_loan_once(spark, sf_small):
    merged = merge_extracts_into_book(spark, sf_small)
    assert merged.columns == loan_book(spark, sf_small).columns
    assert merged.count() == merged.select("loan_id").distinct().count() > loan_book(spark, sf_small).select("loan_id").distinct().count()
