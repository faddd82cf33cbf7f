"""Turning loan applications (or loans) into the feature rows a stored bundle expects, and
checking applications against the form rules.

Medians and clip limits are inlined as literals. The category dictionary is joined, one text
feature at a time, so it can be of any size; Spark broadcasts those parts that are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditrisk.functions.columns import (
    INR_PER_USD,
    amortised_installment,
    emp_length_code,
    grade_code,
    income_to_loan_ratio,
    installment_to_income_ratio,
    sub_grade_code,
)
from creditrisk.operators.cleaning import clip
from creditrisk.sources.bundle import Bundle, CategoryShares

FIXED_ORDINALS = {"grade": grade_code, "sub_grade": sub_grade_code, "emp_length": emp_length_code}
MONEY_COLUMNS = ("loan_amnt", "annual_inc", "installment", "revol_bal")
RATIO_FEATURES = ("income_to_loan_ratio", "installment_to_income_ratio")

# Application form limits (inclusive), in INR and percent, checked in this order.
FORM_RANGES = (
    ("loan_amnt", 50_000, 3_500_000),
    ("annual_inc", 100_000, 30_000_000),
    ("installment", 500, 250_000),
    ("revol_bal", 0, 50_000_000),
    ("int_rate", 5, 35),
    ("dti", 0, 100),
    ("revol_util", 0, 150),
    ("open_acc", 0, 100),
    ("total_acc", 0, 150),
    ("delinq_2yrs", 0, 30),
    ("inq_last_6mths", 0, 10),
    ("pub_rec_bankruptcies", 0, 10),
    ("pub_rec", 0, 20),
    ("tax_liens", 0, 20),
)
# Fields an application must carry.
FORM_REQUIRED = ("loan_amnt", "annual_inc", "int_rate", "term", "grade", "sub_grade")
# Categorical fields whose value must be a known category of the stored dictionary.
FORM_CATEGORICALS = (
    "term",
    "grade",
    "emp_length",
    "home_ownership",
    "verification_status",
    "purpose",
    "application_type",
    "disbursement_method",
    "initial_list_status",
)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _share(feature: str) -> str:
    return f"_share_{feature}"


def with_shares(df: DataFrame, categories: CategoryShares, features: Sequence[str], key: str) -> DataFrame:
    """Add ``_share_<feature>``: the stored share of exactly this category, null when null or unseen.

    In a shuffled join all nulls would meet in one task, so each gets a join key made from the
    row's ``key`` instead, which is never looked at.
    """
    for f in features:
        if f not in df.columns or f not in categories.mode_share:
            df = df.withColumn(_share(f), F.lit(None).cast("double"))
            continue
        known = categories.table.where(F.col("feature") == f).select(F.col("category").alias("_category"), F.col("freq").cast("double").alias("_freq"))
        spread = F.coalesce(_c(f), F.xxhash64(_c(key)).cast("string"))
        share = F.when(_c(f).isNotNull(), F.col("_freq"))
        df = df.join(known, spread == F.col("_category"), "left").withColumn(_share(f), share).drop("_category", "_freq")
    return df


def frequency_code(feature: str, categories: CategoryShares) -> Column:
    """The joined share; the mode's where the category is null or unseen (0.0 without a mode)."""
    return F.coalesce(F.col(_share(feature)), F.lit(float(categories.mode_share.get(feature) or 0.0)))


def decode_grades(loans: DataFrame, categories: CategoryShares, key: str = "loan_id") -> DataFrame:
    """Add ``grade_share`` and ``grade_decoded``: the first grade with exactly that share, else Unknown."""
    decoded = categories.table.where(F.col("feature") == "grade").groupBy(F.col("freq").cast("double").alias("grade_share")).agg(F.min("category").alias("_grade"))
    shared = with_shares(loans, categories, ["grade"], key).withColumn("grade_share", frequency_code("grade", categories))
    return shared.join(decoded, "grade_share", "left").withColumn("grade_decoded", F.coalesce("_grade", F.lit("Unknown"))).drop("_grade", _share("grade"))


def installment_inr(df: DataFrame) -> Column:
    """The given installment, or the amortised one computed from amount, rate and term."""
    return F.coalesce(_c("installment").cast("double"), amortised_installment(_c("loan_amnt").cast("double"), _c("int_rate").cast("double"), _c("term")))


def feature_columns(df: DataFrame, bundle: Bundle, key: str, from_applications: bool = True) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with its category shares joined, and expressions over it for every bundle feature.

    Applications: money is INR and is divided by the rate, a missing installment is computed,
    and funded amounts equal the requested amount. Loans (``from_applications=False``): money
    is already USD and the loan's own funded amounts and installment are used.
    """
    present = set(df.columns)
    med = bundle.medians
    encoded = bundle.categories.mode_share
    raw: dict[str, Column] = {}

    def source(name: str) -> Column:
        if name == "installment" and from_applications:
            v = installment_inr(df) if "installment" in present else None
        else:
            v = _c(name).cast("double") if name in present else None
        if v is None:
            return F.lit(None).cast("double")
        if from_applications and name in MONEY_COLUMNS:
            v = v / F.lit(INR_PER_USD)
        return v

    for f in bundle.features:
        if f in FIXED_ORDINALS or f in RATIO_FEATURES:
            continue
        if f in encoded:
            continue
        raw[f] = source(f)
    if from_applications:
        for f in ("funded_amnt", "funded_amnt_inv"):
            if f in raw:
                raw[f] = source("loan_amnt")
    filled = {f: (F.coalesce(v, F.lit(float(med[f]))) if med.get(f) is not None else v) for f, v in raw.items()}

    def num(name: str) -> Column:
        if name in filled:
            return filled[name]
        v = source(name)
        return F.coalesce(v, F.lit(float(med[name]))) if med.get(name) is not None else v

    exprs: dict[str, Column] = {}
    for f in bundle.features:
        if f == "income_to_loan_ratio":
            e = income_to_loan_ratio(num("annual_inc"), num("loan_amnt"))
        elif f == "installment_to_income_ratio":
            e = installment_to_income_ratio(num("installment"), num("annual_inc"))
        elif f in FIXED_ORDINALS:
            e = FIXED_ORDINALS[f](_c(f) if f in present else F.lit(None).cast("string"))
        elif f in filled:
            e = filled[f]
        else:
            e = frequency_code(f, bundle.categories)
        if f in bundle.clip_limits:
            lo, hi = bundle.clip_limits[f]
            e = clip(e, lo, hi)
        exprs[f] = e.cast("double")
    looked_up = [f for f in bundle.features if f in encoded and f not in FIXED_ORDINALS]
    return with_shares(df, bundle.categories, looked_up, key), exprs


def assemble(df: DataFrame, bundle: Bundle, key: str, keep: Sequence[str] = (), from_applications: bool = True) -> DataFrame:
    """Wide feature rows: the key, any kept columns, then every bundle feature in model order."""
    df, exprs = feature_columns(df, bundle, key, from_applications)
    return df.select(_c(key), *[_c(k) for k in keep], *[exprs[f].alias(f) for f in bundle.features])


def to_long(wide: DataFrame, bundle: Bundle, key: str) -> DataFrame:
    """(key, position, feature, value) from a wide feature table."""
    items = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), _c(f).alias("value")) for i, f in enumerate(bundle.features)])
    return wide.select(_c(key), F.explode(items).alias("x")).select(key, "x.position", "x.feature", "x.value")


def with_violations(df: DataFrame, categories: CategoryShares, key: str = "application_id") -> DataFrame:
    """Add ``violations``, the codes of the rules an application breaks in rule order, and ``is_valid``."""
    checks: list[Column] = []
    for f in FORM_REQUIRED:
        checks.append(F.when(_c(f).isNull(), F.lit(f"{f}:missing")))
    for f, lo, hi in FORM_RANGES:
        v = _c(f).cast("double")
        checks.append(F.when(v.isNotNull() & ((v < F.lit(float(lo))) | (v > F.lit(float(hi)))), F.lit(f"{f}:range")))
    for f in FORM_CATEGORICALS:
        checks.append(F.when(_c(f).isNotNull() & F.col(_share(f)).isNull(), F.lit(f"{f}:unknown")))
    sub, grade = _c("sub_grade"), _c("grade")
    matches = (F.length(sub) == F.length(grade) + 1) & F.startswith(sub, grade) & F.substring(sub, -1, 1).isin("1", "2", "3", "4", "5")
    checks.append(F.when(sub.isNotNull() & ~F.coalesce(matches, F.lit(False)), F.lit("sub_grade:mismatch")))
    checked = with_shares(df, categories, FORM_CATEGORICALS, key).withColumn("violations", F.array_compact(F.array(*checks)))
    return checked.drop(*map(_share, FORM_CATEGORICALS)).withColumn("is_valid", F.size("violations") == 0)
