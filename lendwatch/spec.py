"""Schemas, feature lists, category domains and policy constants, declared once."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 11 numeric model inputs, in loan-book column order.
NUMERIC_INPUTS: tuple[str, ...] = (
    "bureau_score",
    "down_payment_amount",
    "res_years_at_current_city",
    "res_years_at_current_address",
    "interest_rate",
    "loan_asset_cost",
    "age",
    "number_of_installments",
    "total_income",
    "years_in_occupation",
    "number_of_dependents",
)
RATIO = "loan_to_income_ratio"
NUMERIC_FEATURES: tuple[str, ...] = NUMERIC_INPUTS + (RATIO,)

# The 7 categorical model inputs, in model order.
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "gender",
    "channel",
    "marital_status",
    "manufacturer",
    "occupation_type",
    "res_resident_status",
    "has_existing_loan",
)
MODEL_FEATURES: tuple[str, ...] = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Columns that carry the outcome or its timing; never model features.
LEAKAGE_COLUMNS: tuple[str, ...] = (
    "TARGET",
    "days_past_due",
    "loan_origination_date",
    "label_determination_date",
    "label_is_mature",
)
METADATA_COLUMNS: tuple[str, ...] = (
    "loan_account_no",
    "loan_origination_date",
    "label_determination_date",
    "label_is_mature",
)

# Official spelling of each category domain, in the order the business lists them.
CATEGORY_DOMAINS: dict[str, tuple[str, ...]] = {
    "gender": ("Male", "Female"),
    "channel": ("DEALER", "DIRECT", "ONLINE"),
    "marital_status": ("Single", "Married", "Live-in", "Widowed/Separated"),
    "manufacturer": ("Honda", "Yamaha", "Suzuki", "Kawasaki", "Rusi", "TMX"),
    "occupation_type": (
        "Tricycle/Jeepney Driver",
        "Sari-sari Store Owner",
        "Construction Worker",
        "Employed",
        "OFW Dependent",
        "Other Self Employed",
    ),
    "res_resident_status": ("Owned", "Rented", "Living with Parents"),
    "has_existing_loan": ("Yes", "No"),
}
INSTALLMENT_TERMS: tuple[int, ...] = (12, 18, 24, 36)

PROBE_ACCOUNT = "LN-PROBE-000001"
PENDING_STATUS = "PENDING, outcome observable after 90+ days"
MATURED_STATUS = "MATURED"
UNKNOWN_APPLICANT = "Unknown Applicant"
MISSING = "MISSING"

# Decision policy: score bands and the binary cut.
APPROVE_BELOW = 0.20
REVIEW_BELOW = 0.35
DECISION_THRESHOLD = 0.35
LABEL_DELAY_DAYS = 90
DEFAULT_DPD = 90

# Dates the book and the log are evaluated at, unless a caller passes its own.
BOOK_AS_OF = _dt.date(2026, 6, 4)
LOG_AS_OF = _dt.date(2026, 10, 15)


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds of the PSI status ladder and the distance and test choice."""

    bins: int = 10
    min_rows: int = 30
    moderate: float = 0.10
    significant: float = 0.25
    share_floor: float = 0.0001
    max_categorical_distinct: int = 5
    large_reference_rows: int = 1000
    distance_threshold: float = 0.1
    p_value_threshold: float = 0.05


@dataclass(frozen=True)
class RetrainPolicy:
    """Delayed-performance floors below which retraining is recommended."""

    min_auc: float = 0.65
    min_f1: float = 0.45
    min_recall: float = 0.50
    min_rows: int = 30
    promotion_tolerance: float = 0.02


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings of the default model."""

    n_trees: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.9
    feature_fraction: float = 0.9
    seed: int = 42


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings of the fallback model."""

    n_trees: int = 300
    max_depth: int = 8
    min_rows_per_leaf: int = 10
    seed: int = 42


@dataclass(frozen=True)
class ScenarioShock:
    """One what-if stress scenario; the defaults are the standard adverse scenario."""

    income_factor: tuple[float, float] = (0.55, 0.80)
    income_bounds: tuple[float, float] = (5000.0, 200000.0)
    cost_factor: tuple[float, float] = (1.10, 1.30)
    cost_bounds: tuple[float, float] = (30000.0, 200000.0)
    down_payment_factor: tuple[float, float] = (0.45, 0.75)
    min_down_payment_share: float = 0.05
    score_drop: tuple[int, int] = (80, 180)
    min_score: int = 300
    dependents_add: tuple[int, int] = (1, 4)
    max_dependents: int = 10
    rate_add: tuple[float, float] = (1.0, 4.0)
    rate_bounds: tuple[float, float] = (5.0, 30.0)
    # Redraw shares of the shocked categories, in the order they are drawn.
    has_existing_loan: tuple[tuple[str, float], ...] = (("Yes", 0.75), ("No", 0.25))
    res_resident_status: tuple[tuple[str, float], ...] = (
        ("Rented", 0.60),
        ("Living with Parents", 0.25),
        ("Owned", 0.15),
    )
    channel: tuple[tuple[str, float], ...] = (("ONLINE", 0.65), ("DEALER", 0.25), ("DIRECT", 0.10))
    manufacturer: tuple[tuple[str, float], ...] = (
        ("Rusi", 0.35),
        ("TMX", 0.25),
        ("Honda", 0.15),
        ("Yamaha", 0.10),
        ("Suzuki", 0.10),
        ("Kawasaki", 0.05),
    )


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the model; checked against leakage before any projection."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    leakage: tuple[str, ...] = field(default=LEAKAGE_COLUMNS)

    @property
    def all(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


LOAN_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("loan_account_no", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("loan_origination_date", T.StringType()),
        T.StructField("bureau_score", T.IntegerType()),
        T.StructField("down_payment_amount", T.DoubleType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("res_years_at_current_city", T.IntegerType()),
        T.StructField("res_years_at_current_address", T.IntegerType()),
        T.StructField("interest_rate", T.DoubleType()),
        T.StructField("loan_asset_cost", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("number_of_installments", T.IntegerType()),
        T.StructField("res_city", T.StringType()),
        T.StructField("res_province", T.StringType()),
        T.StructField("total_income", T.DoubleType()),
        T.StructField("asset_model", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("nature_of_business", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("occupation_type", T.StringType()),
        T.StructField("res_resident_status", T.StringType()),
        T.StructField("years_in_occupation", T.IntegerType()),
        T.StructField("has_existing_loan", T.StringType()),
        T.StructField("number_of_dependents", T.IntegerType()),
        T.StructField("days_past_due", T.IntegerType()),
        T.StructField("label_determination_date", T.StringType()),
        T.StructField("label_is_mature", T.StringType()),
        T.StructField("TARGET", T.IntegerType()),
    ]
)
LOAN_BOOK_COLUMNS: tuple[str, ...] = tuple(f.name for f in LOAN_BOOK_SCHEMA.fields)

APPLICATIONS_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("loan_account_no", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("loan_account_no", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("default_probability", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

_LOG_FEATURE_FIELDS = [
    T.StructField(c, T.IntegerType() if c not in ("down_payment_amount", "interest_rate", "loan_asset_cost", "total_income") else T.DoubleType())
    for c in NUMERIC_INPUTS
] + [T.StructField(RATIO, T.DoubleType())] + [T.StructField(c, T.StringType()) for c in CATEGORICAL_FEATURES]

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.StringType()),
        T.StructField("prediction_timestamp", T.TimestampNTZType()),
        T.StructField("applicant_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("default_probability", T.DoubleType()),
        T.StructField("default_probability_percent", T.StringType()),
        T.StructField("approval_confidence", T.DoubleType()),
        T.StructField("top_reasons", T.ArrayType(T.StringType())),
        T.StructField("risk_factors", T.ArrayType(T.StringType())),
        T.StructField("label_status", T.StringType()),
        T.StructField("expected_label_date", T.DateType()),
        T.StructField("label_is_mature_at_prediction", T.BooleanType()),
        T.StructField("actual_TARGET", T.IntegerType()),
        T.StructField("actual_days_past_due", T.IntegerType()),
        T.StructField("actual_label_arrival_date", T.DateType()),
        T.StructField("loan_origination_date", T.DateType()),
    ]
    + _LOG_FEATURE_FIELDS
    + [
        T.StructField("input_payload_json", T.StringType()),
        T.StructField("loan_account_no", T.StringType()),
        T.StructField("application_id", T.LongType()),
    ]
)

LOAN_OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("outcome_id", T.LongType()),
        T.StructField("loan_account_no", T.StringType()),
        T.StructField("days_past_due", T.IntegerType()),
        T.StructField("arrival_date", T.DateType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("servicer", T.StringType()),
    ]
)

MODEL_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("trained_at", T.TimestampNTZType()),
        T.StructField("holdout_auc", T.DoubleType()),
        T.StructField("decision_threshold", T.DoubleType()),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("n_trees", T.IntegerType()),
                    T.StructField("max_depth", T.IntegerType()),
                    T.StructField("learning_rate", T.DoubleType()),
                ]
            ),
        ),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "loan_book": LOAN_BOOK_SCHEMA,
    "applications": APPLICATIONS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "loan_outcomes": LOAN_OUTCOMES_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
}

# Application payload fields: 18 required inputs plus two optional ones.
APPLICATION_INTEGER_FIELDS: tuple[str, ...] = (
    "bureau_score",
    "res_years_at_current_city",
    "res_years_at_current_address",
    "age",
    "number_of_installments",
    "years_in_occupation",
    "number_of_dependents",
)
APPLICATION_DOUBLE_FIELDS: tuple[str, ...] = (
    "down_payment_amount",
    "interest_rate",
    "loan_asset_cost",
    "total_income",
)
APPLICATION_REQUIRED: tuple[str, ...] = NUMERIC_INPUTS + CATEGORICAL_FEATURES
APPLICATION_OPTIONAL: tuple[str, ...] = ("applicant_name", "loan_origination_date")

# Inclusive bounds of the request validator; None means unbounded.
APPLICATION_BOUNDS: dict[str, tuple[float | None, float | None]] = {
    "down_payment_amount": (0, None),
    "res_years_at_current_city": (0, 70),
    "res_years_at_current_address": (0, 70),
    "interest_rate": (5, 30),
    "loan_asset_cost": (30000, 200000),
    "age": (18, 70),
    "total_income": (5000, 200000),
    "years_in_occupation": (0, 60),
    "number_of_dependents": (0, 10),
}
