"""Jobs compared with the expected-result SQL stated beside them, evaluated by DuckDB."""

import os

import pytest

from conftest import duck_for, rows_equal
from creditrisk.plans import loan_columns as cols
from creditrisk.plans import metric_reports as mets
from creditrisk.plans import profile_reports as prof
from creditrisk.plans import sampling_jobs as samp
from creditrisk.plans import scoring as score

CASES = [
    (prof.grade_default_gap, prof.GRADE_DEFAULT_GAP_SQL),
    (prof.class_balance, prof.CLASS_BALANCE_SQL),
    (prof.default_rate_by_issue_year, prof.DEFAULT_RATE_BY_ISSUE_YEAR_SQL),
    (prof.value_counts, prof.VALUE_COUNTS_SQL),
    (prof.top_values, prof.TOP_VALUES_SQL),
    (prof.histogram, prof.HISTOGRAM_SQL),
    (prof.default_rate_by_category, prof.DEFAULT_RATE_BY_CATEGORY_SQL),
    (prof.income_cap_filter, prof.INCOME_CAP_FILTER_SQL),
    (prof.min_support_filter, prof.MIN_SUPPORT_FILTER_SQL),
    (cols.default_label, cols.DEFAULT_LABEL_SQL),
    (cols.broad_default_label, cols.BROAD_DEFAULT_LABEL_SQL),
    (cols.income_to_loan_ratio, cols.INCOME_TO_LOAN_RATIO_SQL),
    (cols.installment_to_income_ratio, cols.INSTALLMENT_TO_INCOME_RATIO_SQL),
    (cols.ordinal_encode_fixed, cols.ORDINAL_ENCODE_FIXED_SQL),
    (cols.ordinal_encode_learned, cols.ORDINAL_ENCODE_LEARNED_SQL),
    (mets.roc_auc, mets.ROC_AUC_SQL),
    (mets.average_precision, mets.AVERAGE_PRECISION_SQL),
    (mets.f1_score, mets.F1_SCORE_SQL),
    (score.convert_currency, score.CONVERT_CURRENCY_SQL),
    (score.monthly_installment, score.MONTHLY_INSTALLMENT_SQL),
    (score.frequency_lookup, score.FREQUENCY_LOOKUP_SQL),
    (score.frequency_decode, score.FREQUENCY_DECODE_SQL),
    (samp.scale_pos_weight, samp.SCALE_POS_WEIGHT_SQL),
    (samp.balanced_weights, samp.BALANCED_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_expected_sql(spark, data_root, job, sql, folder):
    table_dir = os.path.join(data_root, folder)
    if not os.path.exists(table_dir):
        pytest.skip(f"no {folder} tables")
    got = [tuple(r) for r in job(spark, table_dir).collect()]
    want = duck_for(table_dir).execute(sql).fetchall()
    ok, why = rows_equal(got, want)
    assert ok, why


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_describe_matches_duckdb(spark, data_root, folder):
    table_dir = os.path.join(data_root, folder)
    got = {r["column"]: r for r in prof.describe_numeric(spark, table_dir).collect()}
    con = duck_for(table_dir)
    assert len(got) > 20
    for c, r in got.items():
        x = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        want = con.execute(
            f"SELECT count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5), "
            f"quantile_cont(x, 0.75), max(x) FROM (SELECT {x} AS x FROM loan_book)"
        ).fetchone()
        assert r["count"] == want[0], c
        for key, w in zip(("mean", "std", "min", "q25", "median", "q75", "max"), want[1:]):
            if w is None:
                assert r[key] is None, (c, key)
            else:
                assert r[key] == pytest.approx(w, rel=1e-9, abs=1e-9), (c, key)


def test_correlations_match_duckdb(spark, sf_small):
    got = {(r["feature_a"], r["feature_b"]): r for r in prof.correlation_matrix(spark, sf_small).collect()}
    con = duck_for(sf_small)
    for a, b in (("loan_amnt", "installment"), ("open_acc", "num_sats"), ("tot_cur_bal", "tot_hi_cred_lim"), ("dti", "revol_util")):
        n, corr = con.execute(
            f"SELECT count(*), corr(x, y) FROM (SELECT CASE WHEN isnan({a}) THEN NULL ELSE {a} END AS x, "
            f"CASE WHEN isnan({b}) THEN NULL ELSE {b} END AS y FROM loan_book) WHERE x IS NOT NULL AND y IS NOT NULL"
        ).fetchone()
        assert got[(a, b)]["n_pairs"] == n
        assert got[(a, b)]["corr"] == pytest.approx(corr, rel=1e-9)
        assert got[(b, a)]["corr"] == pytest.approx(corr, rel=1e-9)
    assert got[("policy_code", "loan_amnt")]["corr"] is None
