"""CSV extract parsing, bundle checks and streaming restarts, on inputs the tests build."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from creditrisk.plans.scoring import score_frame
from creditrisk.sources import extracts
from creditrisk.sources.bundle import integrity_violations, load_bundle
from creditrisk.sources.tables import read_table
from creditrisk.streaming.applications import application_stream, start_scoring

HEADER = ",".join(name for name, _t in extracts.EXTRACT_SCHEMA)


def _record(loan_id, desc='"plain"', rate="12.5%", income="50000"):
    fields = [str(loan_id), "1000", "1000", " 36 months", rate, "33.1", "B", "B2", "Teacher", "2 years", "RENT", income]
    fields += ["Verified", "Jan-2018", "Current", "car", "Car", "945xx", "CA", "10.5", "0", "5", "0", "100", "NA", "10", "w", "Individual", desc]
    return ",".join(fields)


def test_extract_records_span_lines(spark):
    # Made-up extract file: a quoted note with a line break and doubled quotes, a blank line,
    # a truncated record and a number that does not parse.
    text = [HEADER, _record(1, desc='"first line, ""quoted""'), 'second line"', "", _record(2), "3,1000,1000", _record(4, income="lots")]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no bigint, line string")
    loans, quarantine = extracts.parse(lines.repartition(3))
    got = {r["loan_id"]: r for r in loans.collect()}
    assert set(got) == {1, 2}
    assert got[1]["desc"] == 'first line, "quoted"\nsecond line'
    assert got[1]["int_rate"] == 12.5 and got[1]["revol_util"] is None and got[1]["term"] == " 36 months"
    bad = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert bad == {6: "field_count:3", 7: "unparsable_number"}


def test_extract_parse_matches_python_csv(spark, sf_mid):
    import csv
    import io

    lines = read_table(spark, sf_mid, "loan_extract_lines").toPandas().sort_values(["file_name", "line_no"])
    good = 0
    for _f, g in lines.groupby("file_name"):
        for row in list(csv.reader(io.StringIO("\n".join(g.line))))[1:]:
            good += len(row) == 29
    loans, _q = extracts.parse(extracts.extract_lines(spark, sf_mid))
    assert loans.count() == good


def test_stored_bundle_is_sound(spark, sf_small):
    assert integrity_violations(spark, sf_small).count() == 0


def test_broken_bundle_is_reported(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="bundle-test-")
    for name in ("bundle_features", "bundle_clip_limits", "bundle_categories"):
        read_table(spark, sf_small, name).write.parquet(os.path.join(folder, name))
    trees = read_table(spark, sf_small, "bundle_trees")
    trees.where(~((F.col("tree_id") == 1) & (F.col("node_id") == 2))).write.parquet(os.path.join(folder, "bundle_trees"))
    problems = {r["problem"] for r in integrity_violations(spark, folder).collect()}
    assert "missing_left_child" in problems or "missing_right_child" in problems


def test_stream_restart_neither_loses_nor_repeats(spark, sf_small):
    bundle = load_bundle(spark, sf_small)
    apps = read_table(spark, sf_small, "applications")
    folder = tempfile.mkdtemp(prefix="stream-test-")
    source, out, ckpt = (os.path.join(folder, x) for x in ("in", "out", "ckpt"))
    first, second = apps.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(os.path.join(source, "part1"))
    q = start_scoring(application_stream(spark, os.path.join(source, "*"), apps.schema), bundle, out, ckpt)
    q.awaitTermination()
    second.write.parquet(os.path.join(source, "part2"))
    q = start_scoring(application_stream(spark, os.path.join(source, "*"), apps.schema), bundle, out, ckpt)
    q.awaitTermination()
    streamed = sorted((r["application_id"], round(r["pd"], 12)) for r in spark.read.parquet(out).collect())
    batch = sorted((r["application_id"], round(r["pd"], 12)) for r in score_frame(apps, bundle).collect())
    assert streamed == batch


def test_malformed_trees_refuse_to_score(spark, data_root):
    from creditrisk.plans.extract_jobs import score_loan_extracts
    from creditrisk.sources.bundle import BundleError

    # The odd tables carry a bundle with leaves lacking values and splits lacking children.
    with pytest.raises(BundleError, match="bundle_trees is malformed"):
        score_loan_extracts(spark, os.path.join(data_root, "odd"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_extract_loans_scored_once_each(spark, data_root, folder):
    from creditrisk.plans.extract_jobs import score_loan_extracts
    from creditrisk.plans.scoring import score_loans

    table_dir = os.path.join(data_root, folder)
    scored = score_loan_extracts(spark, table_dir)
    loans, _quarantine = extracts.parse(extracts.extract_lines(spark, table_dir), numbered=False)
    got = scored.select("file_name", "loan_id", "pd", "is_default").collect()
    assert len(got) == loans.count()
    assert all(0.0 < r["pd"] < 1.0 for r in got)
    status = {(r["file_name"], r["loan_id"]): r["loan_status"] for r in loans.select("file_name", "loan_id", "loan_status").collect()}
    for r in got:
        assert (r["is_default"] is None) == (status[(r["file_name"], r["loan_id"])] is None)
    # The same loans scored through the loan-book path give the same probabilities.
    direct = score_loans(loans, load_bundle(spark, table_dir), keep=("file_name",))
    want = {(r["file_name"], r["loan_id"]): r["pd"] for r in direct.collect()}
    for r in got:
        assert r["pd"] == pytest.approx(want[(r["file_name"], r["loan_id"])], rel=1e-12)


def test_long_quoted_fields(spark):
    # A made-up note of about 80,000 characters with commas, doubled quotes and a line break.
    note = 'said ""twice"", then ' * 4000 + '\nand ""more""'
    text = "\n".join([HEADER, _record(1, desc=f'"{note}"'), _record(2)]).split("\n")
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no bigint, line string")
    loans, quarantine = extracts.parse(lines)
    assert {r["desc"] for r in loans.collect()} == {note.replace('""', '"'), "plain"}
    assert quarantine.count() == 0


def test_malformed_records_of_any_size_cost_one_quarantine_row(spark):
    # Made-up files: one holds a record of 30,001 fields, the other a quote that is never closed.
    wide = [HEADER, _record(1), "x," * 30_000 + "x", _record(2)]
    torn = [HEADER, _record(3, desc='"two\nlines"').split("\n")[0], 'lines"', _record(4, desc='"never closed'), *(_record(i, desc="plain") for i in range(5, 300))]
    rows = [(name, i + 1, t) for name, text in (("wide.csv", wide), ("torn.csv", torn)) for i, t in enumerate(text)]
    loans, quarantine = extracts.parse(spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(5))
    assert sorted(r["loan_id"] for r in loans.collect()) == [1, 2, 3]
    assert {(r["file_name"], r["line_no"], r["reason"]) for r in quarantine.collect()} == {("wide.csv", 3, "field_count:30001"), ("torn.csv", 4, "unmatched_quote")}
