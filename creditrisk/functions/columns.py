"""Column expressions: labels, ratios, ordinal maps, currency and the scoring rules.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation and needs no Python worker.
"""

from __future__ import annotations

import json
import re
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses counted as a default (the four-status rule).
DEFAULT_STATUSES = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
    "Late (31-120 days)",
)

# Statuses of loans that are over, repaid or written off.
FINISHED_STATUSES = (
    "Charged Off",
    "Does not meet the credit policy. Status:Charged Off",
    "Does not meet the credit policy. Status:Fully Paid",
    "Fully Paid",
)

# The wider rule also counts loans in grace period or 16-30 days late.
BROAD_DEFAULT_STATUSES = DEFAULT_STATUSES + ("In Grace Period", "Late (16-30 days)")

# Post-origination columns that reveal the outcome, dropped before modelling, plus the status.
LEAKAGE_COLUMNS = (
    "collection_recovery_fee",
    "debt_settlement_flag",
    "last_credit_pull_d",
    "last_pymnt_amnt",
    "last_pymnt_d",
    "out_prncp",
    "out_prncp_inv",
    "recoveries",
    "total_pymnt",
    "total_pymnt_inv",
    "total_rec_int",
    "total_rec_late_fee",
    "total_rec_prncp",
    "loan_status",
)

# Categorical features kept through the sample-variance filter once they are encoded.
PROTECTED_CATEGORICALS = (
    "term",
    "grade",
    "sub_grade",
    "emp_length",
    "home_ownership",
    "verification_status",
    "purpose",
    "title",
    "initial_list_status",
    "application_type",
    "disbursement_method",
)

# INR per USD: applications arrive in rupees, the model was trained in dollars.
INR_PER_USD = 83.0

# Small constant added to denominators of the ratio features.
RATIO_EPSILON = 1e-5

# Loss given default used for expected loss.
LOSS_GIVEN_DEFAULT = 0.5

# Approval threshold on the probability of default, and its allowed range.
DEFAULT_APPROVAL_THRESHOLD = 0.20
APPROVAL_THRESHOLD_RANGE = (0.05, 0.50)

# Risk classes: upper bounds (exclusive) of Low, Medium and High; anything else is Critical.
RISK_CLASS_BOUNDS = (("Low", 0.10), ("Medium", 0.20), ("High", 0.35))

GRADES = "ABCDEFG"
GRADE_DEFAULT_CODE = 4.0
SUB_GRADE_DEFAULT_CODE = 17.0

# Employment length codes: '< 1 year' 0, '1 year' 1, 'k years' k, '10+ years' 10; 'Unknown' 0; else 5.
EMP_LENGTH_CODES = {"< 1 year": 0.0, "1 year": 1.0, **{f"{k} years": float(k) for k in range(2, 10)}, "10+ years": 10.0, "Unknown": 0.0}
EMP_LENGTH_DEFAULT_CODE = 5.0


def _status_flag(status: Column, statuses: tuple[str, ...]) -> Column:
    # NULL IN (...) is NULL, so a missing status is mapped to 0 explicitly.
    return F.coalesce(status.isin(*statuses), F.lit(False)).cast("int")


def default_flag(status: Column | str = "loan_status") -> Column:
    """1 when the status is one of the four default statuses, else 0 (null status too)."""
    return _status_flag(F.col(status) if isinstance(status, str) else status, DEFAULT_STATUSES)


def broad_default_flag(status: Column | str = "loan_status") -> Column:
    return _status_flag(F.col(status) if isinstance(status, str) else status, BROAD_DEFAULT_STATUSES)


def issue_month(issued: Column) -> Column:
    """First day of the month that a text like ``Dec-2018`` names; null for any other form."""
    months = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
    return F.when(issued.rlike(rf"\A({months})-[0-9]{{4}}\z"), F.try_to_date(issued, "MMM-yyyy"))


def income_to_loan_ratio(annual_inc: Column | str = "annual_inc", loan_amnt: Column | str = "loan_amnt") -> Column:
    a = F.col(annual_inc) if isinstance(annual_inc, str) else annual_inc
    b = F.col(loan_amnt) if isinstance(loan_amnt, str) else loan_amnt
    return F.try_divide(a.cast("double"), b.cast("double") + F.lit(RATIO_EPSILON))


def installment_to_income_ratio(installment: Column | str = "installment", annual_inc: Column | str = "annual_inc") -> Column:
    a = F.col(installment) if isinstance(installment, str) else installment
    b = F.col(annual_inc) if isinstance(annual_inc, str) else annual_inc
    return F.try_divide(a.cast("double"), b.cast("double") / F.lit(12.0) + F.lit(RATIO_EPSILON))


def string_lookup(mapping: dict, key: Column) -> Column:
    """The number that ``mapping`` has for the text ``key``, null without one.

    Spark compares a map's keys one after the other, so entries are dealt by the checksum of their key
    over maps of about two, and a lookup takes as long in a dictionary of thousands as in a small one.
    The maps are passed as one JSON text, which Catalyst folds into a constant.
    """
    maps: list[dict] = [{} for _ in range(len(mapping) // 2 + 1)]
    for k, v in mapping.items():
        maps[zlib.crc32(str(k).encode(errors="replace")) % len(maps)][str(k)] = float(v)
    constant = F.from_json(F.lit(json.dumps(maps)), "array<map<string,double>>")
    return F.try_element_at(F.get(constant, (F.crc32(key) % len(maps)).cast("int")), key)


def grade_codes() -> dict[str, float]:
    return {g: float(i + 1) for i, g in enumerate(GRADES)}


def sub_grade_codes() -> dict[str, float]:
    """A1..A5 are 1..5, B1 is 6, and so on to G5 = 35."""
    return {f"{g}{k}": float(5 * i + k) for i, g in enumerate(GRADES) for k in range(1, 6)}


def lookup_code(value: Column, mapping: dict[str, float], default: float) -> Column:
    """Exact-match lookup in a small literal map; unknown and null values take ``default``."""
    return F.coalesce(string_lookup(mapping, value), F.lit(float(default))).cast("double")


def grade_code(value: Column) -> Column:
    return lookup_code(value, grade_codes(), GRADE_DEFAULT_CODE)


def sub_grade_code(value: Column) -> Column:
    return lookup_code(value, sub_grade_codes(), SUB_GRADE_DEFAULT_CODE)


def emp_length_code(value: Column) -> Column:
    return lookup_code(value, EMP_LENGTH_CODES, EMP_LENGTH_DEFAULT_CODE)


def to_usd(value: Column) -> Column:
    return value.cast("double") / F.lit(INR_PER_USD)


def to_inr(value: Column) -> Column:
    return value.cast("double") * F.lit(INR_PER_USD)


def term_months(term: Column) -> Column:
    """36 when the term text contains '36', else 60 (a null term too)."""
    return F.when(F.coalesce(term.contains("36"), F.lit(False)), F.lit(36)).otherwise(F.lit(60))


def amortised_installment(principal: Column, int_rate: Column, term: Column) -> Column:
    """Monthly payment P r (1+r)^n / ((1+r)^n - 1), r = rate / 1200, rounded to cents; P / n at r = 0."""
    r = int_rate.cast("double") / F.lit(1200.0)
    n = term_months(term).cast("double")
    growth = F.pow(F.lit(1.0) + r, n)
    payment = F.when(r == 0, principal / n).otherwise(principal * r * growth / (growth - F.lit(1.0)))
    return F.when(principal.isNull() | int_rate.isNull(), F.lit(None).cast("double")).otherwise(F.round(payment, 2))


def expected_loss(pd: Column, exposure: Column) -> Column:
    return pd * F.lit(LOSS_GIVEN_DEFAULT) * exposure.cast("double")


def approval_decision(pd: Column, threshold: float = DEFAULT_APPROVAL_THRESHOLD) -> Column:
    return F.when(pd.isNull(), F.lit(None).cast("string")).when(pd < F.lit(threshold), F.lit("Approved")).otherwise(F.lit("Rejected"))


def risk_class(pd: Column) -> Column:
    expr = F.when(pd.isNull(), F.lit(None).cast("string"))
    for name, bound in RISK_CLASS_BOUNDS:
        expr = expr.when(pd < F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit("Critical"))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def readable_label(feature: str) -> str:
    """Display name of a feature: '_' becomes a space, a letter after a non-letter is upper-cased.

    delinq_2yrs gives 'Delinq 2Yrs', the same as Python's str.title().
    """
    text = feature.replace("_", " ")
    return re.sub(r"[A-Za-z]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), text)
