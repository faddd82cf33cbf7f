"""Lending decisions taken from the stored model's scores: where to approve, and what to offer instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditrisk.functions.columns import DEFAULT_APPROVAL_THRESHOLD, FINISHED_STATUSES, amortised_installment, expected_loss
from creditrisk.operators.applications import FORM_RANGES, feature_columns
from creditrisk.operators.ranking import collapse_copies, expand_copies, running_totals_by_value
from creditrisk.plans.scoring import score_loans, with_probability
from creditrisk.sources.bundle import Bundle, load_bundle
from creditrisk.sources.sinks import materialise
from creditrisk.sources.tables import applications, loan_book

RECEIVED = ("total_rec_prncp", "total_rec_int", "total_rec_late_fee", "recoveries")
PAID = ("collection_recovery_fee", "funded_amnt")
#: Decimals of a cut-off, which bound the number of candidates to a million.
CUTOFF_DECIMALS = 6
#: Step between the amounts tried for a counter-offer, in INR.
OFFER_STEP = 25_000


def _money(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0)).cast("decimal(24,8)")


def loan_profit() -> Column:
    """What a finished loan earned in USD, as a decimal: sums are then exact, so equal totals tie."""
    profit = F.lit(0).cast("decimal(24,8)")
    for name in RECEIVED:
        profit = profit + _money(name)
    for name in PAID:
        profit = profit - _money(name)
    return profit.cast("decimal(28,8)")


def best_cutoff(loans: DataFrame, in_use: float = DEFAULT_APPROVAL_THRESHOLD) -> DataFrame:
    """One row: the risk up to which approving ``loans`` (pd, profit) would have earned most.

    Loans are first added up by rounded risk; running totals over those candidates give the
    profit of each cut-off. Without a profitable one, ``best_cutoff`` is null and nothing is approved.
    """
    by_risk = loans.groupBy(F.round("pd", CUTOFF_DECIMALS).alias("risk"))
    candidates = materialise(by_risk.agg(F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("n")), "cutoff_candidates")
    ranked = running_totals_by_value(candidates, "risk", ["profit", "n"])
    # The greatest profit; among equals, the lowest risk.
    reached = F.struct((F.col("profit_below") + F.col("profit")).alias("profit"), (-F.col("risk")).alias("minus_risk"), (F.col("n_below") + F.col("n")).alias("n"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    found = ranked.agg(
        F.max(reached).alias("best"), total(F.col("n")).alias("n_loans"), total(F.when(F.col("risk") < in_use, F.col("profit"))).alias("in_use"), total(F.col("profit")).alias("all")
    )
    earns = F.col("best.profit") > 0
    return found.select(
        F.when(earns, -F.col("best.minus_risk")).alias("best_cutoff"),
        F.col("n_loans").cast("long").alias("n_loans"),
        F.when(earns, F.col("best.n")).otherwise(0).cast("long").alias("n_approved"),
        F.when(earns, F.col("best.profit")).otherwise(0).cast("double").alias("profit"),
        F.col("in_use").cast("double").alias("profit_in_use"),
        F.col("all").cast("double").alias("profit_all"),
    )


def best_approval_threshold(spark: SparkSession, table_dir: str) -> DataFrame:
    """The most profitable risk cut-off on the book's finished loans, against the threshold in use."""
    finished = loan_book(spark, table_dir).where(F.col("loan_status").isin(*FINISHED_STATUSES)).withColumn("profit", loan_profit())
    scored = score_loans(finished, load_bundle(spark, table_dir), keep=("profit",))
    return best_cutoff(scored.select("loan_id", "pd", "profit").dropDuplicates(["loan_id"]))


def smaller_offers(submitted: DataFrame, bundle: Bundle, threshold: float = DEFAULT_APPROVAL_THRESHOLD) -> DataFrame:
    """For every rejected application, the largest smaller amount on the form that would be approved.

    Risk doesn't always fall with the amount, so every amount is scored, with the installment
    that it would have. Copies of an application are scored once. Category shares are joined
    before the amounts are laid out, and all amounts of an application stay in one task.
    """
    key = "application_id"
    low, high = next((lo, hi) for name, lo, hi in FORM_RANGES if name == "loan_amnt")
    rows, features = feature_columns(submitted, bundle, key)
    rejected = collapse_copies(with_probability(rows, features, bundle, rows.columns), key).where(F.col("pd") >= threshold).drop("pd")
    amounts = F.array(*[F.lit(float(a)) for a in range(low, high + 1, OFFER_STEP)])
    smaller = rejected.withColumn("_offer", F.explode_outer(F.filter(amounts, lambda a: a < F.col("loan_amnt"))))
    tried = smaller.withColumns({"loan_amnt": F.col("_offer"), "installment": F.lit(None).cast("double")})
    priced = with_probability(tried, features, bundle, [key, "_copies", "loan_amnt", "int_rate", "term"])
    payment = amortised_installment(F.col("loan_amnt"), F.col("int_rate"), F.col("term"))
    offer = F.struct(F.col("loan_amnt").alias("amount"), payment.alias("installment"), "pd")
    best = priced.groupBy(key, "_copies").agg(F.max(F.when(F.col("loan_amnt").isNotNull() & (F.col("pd") < threshold), offer)).alias("best"))
    return expand_copies(best, "_copies").select(
        key,
        F.col("best.amount").alias("offered_amnt"),
        "best.installment",
        F.col("best.pd").alias("offered_pd"),
        expected_loss(F.col("best.pd"), F.col("best.amount")).alias("expected_loss"),
    )


def counter_offers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The largest smaller loan that each rejected applicant could have, if any."""
    return smaller_offers(applications(spark, table_dir), load_bundle(spark, table_dir))
