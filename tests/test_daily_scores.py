"""Daily totals of a stream against the same totals of the whole table."""

import datetime
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditrisk.plans.scoring import score_applications
from creditrisk.sources.bundle import load_bundle
from creditrisk.sources.tables import read_table
from creditrisk.streaming.applications import application_stream, current_daily_scores, daily_scores_stream, start_daily_scores


@pytest.fixture(scope="module")
def expected(spark, sf_small):
    """Totals in pandas, from the batch scores and the raw table."""
    scores = score_applications(spark, sf_small).toPandas().drop_duplicates("application_id").set_index("application_id")
    days = pd.read_parquet(os.path.join(sf_small, "applications.parquet")).drop_duplicates("application_id").set_index("application_id")
    scores["day"] = pd.to_datetime(days.submitted_at, utc=True).dt.date
    groups = scores.groupby("day")
    table = pd.DataFrame({"n": groups.size(), "approved": groups.decision.apply(lambda d: (d == "Approved").sum()), "pd": groups.pd.mean(), "loss": groups.expected_loss.sum(min_count=1)})
    return {day: tuple(row) for day, row in zip(table.index, table.itertuples(index=False))}


def check(found, expected):
    rows = {r.submitted_on: (r.n, r.approved, r.mean_pd, r.expected_loss_inr) for r in found.collect()}
    assert set(rows) == set(expected) and all(isinstance(d, datetime.date) for d in rows)
    for day, row in rows.items():
        assert row[:2] == expected[day][:2]
        assert [math.nan if v is None else v for v in row[2:]] == pytest.approx(expected[day][2:], rel=1e-9, nan_ok=True)


def test_late_and_double_submissions_across_batches_and_a_restart(spark, sf_small, tmp_path, expected):
    bundle, table = load_bundle(spark, sf_small), read_table(spark, sf_small, "applications")
    source, out, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
    # Parts that mix all days, so each later one holds late rows; the last repeats rows of the others.
    parts = [table.where(F.pmod(F.xxhash64("application_id"), F.lit(3)) == i) for i in range(3)]
    for arriving in (parts[:2], [parts[2], table.where("application_id % 2 = 0")]):
        for part in arriving:
            part.coalesce(1).write.mode("append").parquet(source)
        start_daily_scores(application_stream(spark, source, table.schema, max_files_per_trigger=1), bundle, out, progress).awaitTermination()
    assert len([name for name in os.listdir(out) if name.startswith("batch=")]) == 4
    check(current_daily_scores(spark, out), expected)


def test_registered_job_resumes(spark, sf_small, expected):
    for _ in range(2):
        check(daily_scores_stream(spark, sf_small), expected)
