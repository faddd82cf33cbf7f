"""The fitted preprocessing pipeline checked against pandas on whole tables."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditrisk.functions.columns import string_lookup
from creditrisk.operators import cleaning
from creditrisk.operators.cleaning import apply_dictionary, frequency_table
from creditrisk.operators.profiling import code_variances, variances
from creditrisk.plans import preprocess as prep
from creditrisk.sources.tables import loan_book
from creditrisk.sources.tables import read_table


def _mode(series: pd.Series) -> str:
    counts = series.dropna().value_counts()
    if counts.empty:
        return cleaning.UNKNOWN
    top = counts.max()
    return min(v for v, k in counts.items() if k == top)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequency_shares_after_imputation(spark, data_root, folder):
    raw = loan_book(spark, os.path.join(data_root, folder))
    state = prep.fit(raw, "ordinal")
    pdf = raw.toPandas()
    n = len(pdf)
    for c in state.frequency_columns:
        mode = _mode(pdf[c])
        assert state.modes[c] == mode, c
        shares = pdf[c].fillna(mode).value_counts() / n
        assert state.frequency_default[c] == pytest.approx(shares[mode]), c

    out = prep.transform(raw, state).toPandas().set_index("loan_id")
    # Copies share a loan_id and carry equal values, so one row per key is enough to compare.
    first = pdf.drop_duplicates("loan_id").set_index("loan_id")
    for c in state.frequency_columns:
        if c not in out.columns:
            continue
        imputed = pdf[c].fillna(state.modes[c])
        shares = imputed.value_counts() / n
        expected = first[c].fillna(state.modes[c]).map(shares)
        got = out[c].groupby(level=0).first()
        assert got.loc[expected.index].to_numpy() == pytest.approx(expected.to_numpy()), c


def test_reading_tables_keeps_wide_methods_compiled(spark, tmp_path):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    spark.range(3).write.parquet(str(tmp_path / "numbers.parquet"))
    try:
        spark.conf.unset(limit)
        assert read_table(spark, str(tmp_path), "numbers").count() == 3
        assert spark.conf.get(limit) == "8000"
        spark.conf.set(limit, "5000")
        read_table(spark, str(tmp_path), "numbers")
        assert spark.conf.get(limit) == "5000"
    finally:
        spark.conf.set(limit, before)


def test_lookups_in_a_large_dictionary_go_by_checksum(spark):
    codes = {f"é{i}": float(i) for i in range(1500)} | {"": 7.5}
    keys = spark.createDataFrame([(k,) for k in [*codes, None, "é", "é1500"]], "k string")
    found = string_lookup(codes, F.col("k"))
    assert {r.k: r.v for r in keys.select("k", found.alias("v")).collect()} == codes | {None: None, "é": None, "é1500": None}
    plan = keys.select(found.alias("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "crc32" in plan


def test_variances_of_codes_from_their_counts(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), ("a", "y"), ("c", "y")], "p string, q string")
    table = frequency_table(rows, ["p", "q"])
    encoded = apply_dictionary(rows, table, ["p", "q"])
    for sample in (True, False):
        assert code_variances(table, ["p", "q"], sample) == pytest.approx(variances(encoded, ["p", "q"], sample))
    one = frequency_table(rows.limit(1), ["p"])
    assert code_variances(one, ["p"], True) == {"p": None} and code_variances(one, ["p"], False) == {"p": 0.0}
