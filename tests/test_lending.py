"""Cut-offs and counter-offers against plain versions that try every possibility."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditrisk.plans.lending import best_approval_threshold, best_cutoff, counter_offers, smaller_offers
from creditrisk.plans.scoring import predict_default_probability, score_applications, score_frame
from creditrisk.sources.bundle import load_bundle
from creditrisk.sources.tables import applications

FINISHED = ["Fully Paid", "Charged Off", "Does not meet the credit policy. Status:Fully Paid", "Does not meet the credit policy. Status:Charged Off"]


def test_cutoff_matches_a_scan_of_all_candidates(spark, sf_small):
    book = pd.read_parquet(f"{sf_small}/loan_book.parquet").drop_duplicates("loan_id")
    book = book[book.loan_status.isin(FINISHED)]
    risk = predict_default_probability(spark, sf_small).toPandas().drop_duplicates("loan_id").set_index("loan_id").pd
    money = book[["total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries", "collection_recovery_fee", "funded_amnt"]].fillna(0)
    profit = (money @ [1, 1, 1, 1, -1, -1]).to_numpy()
    risk = risk.loc[book.loan_id].round(6).to_numpy()
    totals = {c: profit[risk <= c].sum() for c in np.unique(risk)}
    cutoff = max(totals, key=totals.get)
    row = best_approval_threshold(spark, sf_small).first()
    if totals[cutoff] > 0:
        assert row.best_cutoff == pytest.approx(cutoff, abs=1e-9) and row.n_approved == (risk <= cutoff).sum()
        assert row.profit == pytest.approx(totals[cutoff], abs=0.01)
    else:
        assert (row.best_cutoff, row.n_approved, row.profit) == (None, 0, 0.0)
    assert row.n_loans == len(book)
    assert (row.profit_in_use, row.profit_all) == pytest.approx((profit[risk < 0.2].sum(), profit.sum()), abs=0.01)


@pytest.mark.parametrize(
    "loans,want",
    [
        ([(0.1, "5.1"), (0.3, "-0.1"), (0.4, "0.1"), (0.5, "-9")], (0.1, 4, 1, 5.1, 5.1, -3.9)),
        ([(0.1, "-1"), (0.2, "1")], (None, 2, 0, 0.0, -1.0, 0.0)),
        ([], (None, 0, 0, 0.0, 0.0, 0.0)),
    ],
)
def test_ties_take_the_lowest_cutoff(spark, loans, want):
    frame = spark.createDataFrame([(p, Decimal(v)) for p, v in loans], "pd double, profit decimal(28,8)")
    assert tuple(best_cutoff(frame).first()) == want


def test_offers_match_scoring_each_amount(spark, sf_small):
    bundle = load_bundle(spark, sf_small)
    submitted = applications(spark, sf_small)
    scores = score_applications(spark, sf_small)
    rejected = submitted.join(scores.where("decision = 'Rejected'").select("application_id").distinct().orderBy("application_id").limit(60), "application_id")
    # A copy, and an application that names no amount.
    one = rejected.limit(1)
    none = rejected.orderBy("application_id").limit(20).withColumns({"application_id": -F.col("application_id"), "loan_amnt": F.lit(None).cast("double")})
    rows = spark.createDataFrame(rejected.unionByName(one).unionByName(none).collect(), submitted.schema)
    still = {r.application_id for r in score_frame(rows, bundle).where("decision = 'Rejected'").collect()}
    want = {i: (None, None) for i in still}
    amounts = spark.createDataFrame([(float(a),) for a in range(50_000, 3_500_001, 25_000)], "amount double")
    every = rows.join(amounts, F.col("amount") < F.col("loan_amnt")).withColumns({"loan_amnt": F.col("amount"), "installment": F.lit(None).cast("double")})
    for r in score_frame(every, bundle, keep=("amount",)).where("pd < 0.2").collect():
        if r.application_id in still and (want[r.application_id][0] or 0) < r.amount:
            want[r.application_id] = (r.amount, r.pd)
    got = smaller_offers(rows, bundle).collect()
    assert {r.application_id: (r.offered_amnt, r.offered_pd) for r in got} == want
    assert len(got) == sum(r.application_id in still for r in rows.collect())
    assert any(r.offered_amnt for r in got) and all(r.expected_loss is None or r.expected_loss == pytest.approx(r.offered_pd * 0.5 * r.offered_amnt) for r in got)


def test_every_rejected_row_is_answered(spark, sf_small):
    assert counter_offers(spark, sf_small).count() == score_applications(spark, sf_small).where("decision = 'Rejected'").count()
