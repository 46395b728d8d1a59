"""Column expressions shared by every job.

Each function returns a ``Column``; none of them triggers a job or a Python worker. Rules that
compare categories use the text as stored unless the function says it canonicalises.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwatch import spec

__all__ = [
    "strip_ws",
    "flag_text",
    "is_matured",
    "is_pending",
    "strict_iso_date",
    "nan_to_null",
    "safe_divide",
    "loan_to_income",
    "default_label",
    "canonical_category",
    "score_bucket",
    "SCORE_BUCKETS",
    "ratio_band",
    "RATIO_BANDS",
    "decision_band",
    "binary_label",
    "round_half_up_units",
    "risk_factors",
    "top_reasons",
    "RISK_FACTOR_TEXTS",
    "NO_RISK_FACTOR_TEXT",
    "expected_label_date",
    "date_lit",
    "col_or_null",
]


def col_or_null(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(value: _dt.date | str) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(col_or_null(c), r"^\s+|\s+$", "")


def flag_text(c: str | Column = "label_is_mature") -> Column:
    """A text flag stripped and lower-cased, as the maturity rules read it."""
    return F.lower(strip_ws(c))


def is_matured(c: str | Column = "label_is_mature") -> Column:
    """True only when the stored flag reads 'true' in any case or padding; null never matures."""
    return F.coalesce(flag_text(c) == F.lit("true"), F.lit(False))


def is_pending(c: str | Column = "label_is_mature") -> Column:
    return F.coalesce(flag_text(c) == F.lit("false"), F.lit(False))


def strict_iso_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly; blank, malformed or impossible dates become null."""
    text = strip_ws(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def nan_to_null(c: str | Column) -> Column:
    x = col_or_null(c)
    return F.when(~F.isnan(x), x)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """Quotient that is null for a null input, a zero divisor or a non-finite result."""
    q = F.try_divide(col_or_null(num).cast("double"), col_or_null(den).cast("double"))
    return F.when(~F.isnan(q) & (F.abs(q) != F.lit(float("inf"))), q)


def loan_to_income(cost: str | Column = "loan_asset_cost", income: str | Column = "total_income") -> Column:
    """Asset cost over monthly income; null for zero or null income."""
    return safe_divide(cost, income)


def default_label(dpd: str | Column = "days_past_due", threshold: int = spec.DEFAULT_DPD) -> Column:
    """1 when days past due reach the default threshold, 0 below it, null when unknown."""
    return (col_or_null(dpd) >= F.lit(threshold)).cast("int")


def _domain_map(column: str) -> Column:
    pairs = []
    for value in spec.CATEGORY_DOMAINS[column]:
        pairs += [F.lit(value.lower()), F.lit(value)]
    return F.create_map(*pairs)


def canonical_category(column: str, c: str | Column | None = None) -> Column:
    """Strip, lower-case and map to the official spelling of the column's domain; no match is null."""
    src = F.col(column) if c is None else col_or_null(c)
    return F.try_element_at(_domain_map(column), F.lower(strip_ws(src)))


# Bureau-score reporting buckets: label and upper bound (exclusive), after the no-history bucket.
SCORE_BUCKETS: tuple[tuple[str, int | None], ...] = (
    ("No history (-1)", None),
    ("550–599", 600),
    ("600–649", 650),
    ("650–699", 700),
    ("700–749", 750),
    ("750–780", None),
)


def score_bucket(score: str | Column = "bureau_score") -> Column:
    s = col_or_null(score)
    expr = F.when(s == -1, F.lit(SCORE_BUCKETS[0][0]))
    for label, upper in SCORE_BUCKETS[1:-1]:
        expr = expr.when(s < upper, F.lit(label))
    return expr.when(s.isNotNull(), F.lit(SCORE_BUCKETS[-1][0]))


# Loan-to-income bands, right-closed: label and upper bound (inclusive); the last is open.
RATIO_BANDS: tuple[tuple[str, float | None], ...] = (
    ("≤3×", 3.0),
    ("3–5×", 5.0),
    ("5–7×", 7.0),
    ("7–10×", 10.0),
    (">10×", None),
)


def ratio_band(ratio: str | Column = spec.RATIO) -> Column:
    r = col_or_null(ratio)
    expr = F.when(r.isNull() | (r <= 0), F.lit(None).cast("string"))
    for label, upper in RATIO_BANDS[:-1]:
        expr = expr.when(r <= upper, F.lit(label))
    return expr.otherwise(F.lit(RATIO_BANDS[-1][0]))


def decision_band(p: str | Column = "default_probability", approve_below: float = spec.APPROVE_BELOW, review_below: float = spec.REVIEW_BELOW) -> Column:
    """Three-way decision on the raw score; a null or NaN score has no decision."""
    x = nan_to_null(p)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < approve_below, F.lit("APPROVED"))
        .when(x < review_below, F.lit("NEEDS_MANUAL_REVIEW"))
        .otherwise(F.lit("HIGH_RISK_MANUAL_REVIEW"))
    )


def binary_label(p: str | Column = "default_probability", threshold: float = spec.DECISION_THRESHOLD) -> Column:
    """1 when the score reaches the threshold, else 0; null or NaN stays null."""
    x = nan_to_null(p)
    return (x >= F.lit(threshold)).cast("int")


def round_half_up_units(x: str | Column, scale: int) -> Column:
    """``x * 10**scale`` rounded half-up on the exact binary value of the double, as a long.

    Spark's ``round`` rounds the shortest decimal text of a double, so 0.123449999... stored as
    0.12345 rounds up. Here the product is split error-free (Dekker) so a stored value just below
    a tie rounds down. Valid while ``|x| * 10**scale`` stays below 2**52.
    """
    v = nan_to_null(x).cast("double")
    factor = float(10**scale)
    c = v * F.lit(134217729.0)
    hi = c - (c - v)
    lo = v - hi
    prod = v * F.lit(factor)
    err = (hi * F.lit(factor) - prod) + lo * F.lit(factor)
    whole = F.floor(prod)
    frac = prod - whole
    up = (frac - F.lit(0.5)) >= -err
    return (whole + F.when(up, 1).otherwise(0)).cast("long")


# Rule-based risk factors in priority order; the first one present explains a review decision.
RISK_FACTOR_TEXTS: tuple[str, ...] = (
    "No bureau history",
    "Low bureau score",
    "Low declared monthly income",
    "High number of dependents",
    "Has existing loan obligation",
    "High loan-to-income ratio",
    "Rented residence",
    "Young borrower profile",
    "Low down payment ratio",
)
NO_RISK_FACTOR_TEXT = "No major rule-based risk factor detected"


def risk_factors(prefix: str = "") -> Column:
    """Ordered list of rule-based risk factors; a null input makes its rule false."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    score, income, deps = c("bureau_score"), c("total_income"), c("number_of_dependents")
    cost, down = c("loan_asset_cost"), c("down_payment_amount")
    conds = [
        score == -1,
        (score != -1) & (score < 600),
        income < 12000,
        deps >= 4,
        c("has_existing_loan") == "Yes",
        F.when(cost.isNotNull() & income.isNotNull(), cost / F.greatest(income, F.lit(1.0)) > 6),
        c("res_resident_status") == "Rented",
        c("age") < 22,
        F.when(cost.isNotNull() & down.isNotNull(), down / F.greatest(cost, F.lit(1.0)) < 0.12),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(t)) for cond, t in zip(conds, RISK_FACTOR_TEXTS)]))
    return F.when(F.size(flags) > 0, flags).otherwise(F.array(F.lit(NO_RISK_FACTOR_TEXT)))


# Decision reasons per band; the review bands end with the first risk factor.
APPROVED_REASONS = (
    "Low predicted default probability",
    "Application is within acceptable risk range",
    "Proceed with normal document verification",
)
REVIEW_REASONS = ("Moderate predicted default probability", "Manual review recommended before approval")
HIGH_RISK_REASONS = ("High predicted default probability", "Manual review required before decision")


def top_reasons(p: str | Column = "default_probability", factors: str | Column = "risk_factors") -> Column:
    x = nan_to_null(p)
    first = F.element_at(col_or_null(factors), 1)
    return (
        F.when(x.isNull(), F.lit(None).cast("array<string>"))
        .when(x < spec.APPROVE_BELOW, F.array(*[F.lit(t) for t in APPROVED_REASONS]))
        .when(x < spec.REVIEW_BELOW, F.array(F.lit(REVIEW_REASONS[0]), F.lit(REVIEW_REASONS[1]), first))
        .otherwise(F.array(F.lit(HIGH_RISK_REASONS[0]), F.lit(HIGH_RISK_REASONS[1]), first))
    )


def expected_label_date(origination: str | Column, run_date: Column, delay_days: int = spec.LABEL_DELAY_DAYS) -> Column:
    """Origination plus the label delay, or the run date plus the delay when origination is unknown."""
    return F.date_add(F.coalesce(col_or_null(origination), run_date), delay_days)
