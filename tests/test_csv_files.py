"""CSV folders read in splits of a few bytes against the values that were written."""

import csv
import os
import random

import pytest

from creditrisk.sources.csv_files import HeaderError, read_csv_files
from creditrisk.sources.extracts import NULL_TOKENS

SCHEMA = "loan_id bigint, amount double, title string, note string"
# Pieces of made-up notes that are hard to read back.
PIECES = ["plain", ",", '"', "\n", "\r\n", "\\", " ", "é漢", "#", "''", "\t", '""', "\n\n", "NA"]


def made_up_rows(seed, count=400):
    rng = random.Random(seed)
    text = lambda: rng.choice(["", "NA", "N/A", None, "".join(rng.choices(PIECES, k=rng.randrange(1, 12)))])
    return [(i, rng.choice([None, rng.random() * 10 ** rng.randrange(-5, 12)]), text(), text()) for i in range(count)]


def expected(rows):
    return sorted(((i, a, *(None if t in (None, *NULL_TOKENS) else t for t in texts)) for i, a, *texts in rows), key=repr)


def write(folder, name, rows, columns=("loan_id", "amount", "title", "note"), end="\n", head=""):
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
        out.write(head)
        writer = csv.DictWriter(out, columns, lineterminator=end, extrasaction="ignore")
        writer.writeheader()
        for row in rows:
            writer.writerow(dict(zip(("loan_id", "amount", "title", "note"), row)) | {"other": "x,y"})


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("700", "1")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_rows_come_back_whatever_the_files(spark, small_splits, tmp_path):
    from pyspark.sql.types import StructType

    rows = made_up_rows(1)
    write(tmp_path, "a.csv", rows[:250])
    write(tmp_path, "b.csv", rows[250:390], ("note", "other", "loan_id", "title", "amount"), "\r\n", "\ufeff")
    write(tmp_path, "c.csv", rows[390:])
    write(tmp_path, "empty.csv", [])
    found, rejected = read_csv_files(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert found.dtypes == [tuple(c.split(" ")) for c in SCHEMA.split(", ")]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)
    assert rejected.count() == 0


def test_malformed_records_are_rejected(spark, small_splits, tmp_path):
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(SCHEMA)
    (tmp_path / "good.csv").write_text("loan_id,amount,title,note\n1,2.5,a,b\n\n2,x,a,b\n3,1,a\n" + "," * 30_000 + "\n4,1,a,b\n")
    (tmp_path / "torn.csv").write_text("loan_id,title\n5,fine\n6,\"never closed\n" + "7,lost\n" * 900)
    found, rejected = read_csv_files(spark, str(tmp_path), schema)
    assert sorted(r.loan_id for r in found.collect()) == [1, 4, 5]
    assert sorted((os.path.basename(r.path), r.reason) for r in rejected.collect()) == [
        ("good.csv", "field_count:3"),
        ("good.csv", "field_count:30001"),
        ("good.csv", "unparsable_number"),
        ("torn.csv", "unmatched_quote"),
    ]
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(HeaderError):
        read_csv_files(spark, str(tmp_path), schema)


def test_each_record_is_split_once(spark, tmp_path, capsys):
    from pyspark.sql.types import StructType

    write(tmp_path, "a.csv", made_up_rows(2, 20))
    found, rejected = read_csv_files(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    for read in (found, rejected):
        capsys.readouterr()
        read.explain()
        assert capsys.readouterr().out.count("from_csv(") == 1
