"""Score-level jobs: decisions, display text, reasons, label dates and prediction-log records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators import features as FE
from lendwatch.operators import intake as I
from lendwatch.operators import model as MD
from lendwatch.session import output_path
from lendwatch.sources import read_loan_book, read_model_scores, read_prediction_log
from lendwatch.sources.sinks import append_new


def decision_band(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_model_scores(spark, data_dir)
    return s.select("score_id", "default_probability", C.decision_band().alias("decision"))


def binary_decision(spark: SparkSession, data_dir: str, threshold: float = spec.DECISION_THRESHOLD) -> DataFrame:
    s = read_model_scores(spark, data_dir)
    lab = C.binary_label("default_probability", threshold)
    text = F.when(lab == 1, F.lit("NEEDS REVIEW")).when(lab == 0, F.lit("APPROVED"))
    return s.select("score_id", lab.alias("predicted_label"), text.alias("review_text"))


def display_columns(p: str | Column = "default_probability") -> dict[str, Column]:
    """Rounded probability, approval confidence and percent text, rounded half-up on the exact double."""
    units = C.round_half_up_units(p, 4)
    # Confidence rounds the exact 1 - p: 10**4 - ceil(p * 10**4 - 0.5) units.
    x = C.nan_to_null(p).cast("double")
    down_units = F.when(x.isNotNull(), 10000 - (C.round_half_up_units(x, 4) - F.when(_is_exact_tie(x), 1).otherwise(0)))
    pct_int = F.floor(units / 100).cast("long")
    pct_frac = F.lpad(F.pmod(units, F.lit(100)).cast("string"), 2, "0")
    return {
        "default_probability_rounded": (units / 10000.0),
        "approval_confidence": (down_units / 10000.0),
        "default_probability_percent": F.when(units.isNotNull(), F.concat(pct_int.cast("string"), F.lit("."), pct_frac, F.lit("%"))),
    }


def _is_exact_tie(x: Column) -> Column:
    """Whether ``x * 10**4`` is exactly halfway between integers (1 - p then rounds the other way)."""
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    prod = x * F.lit(10000.0)
    err = (hi * F.lit(10000.0) - prod) + lo * F.lit(10000.0)
    return ((prod - F.floor(prod)) == F.lit(0.5)) & (err == 0)


def score_display(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_model_scores(spark, data_dir)
    cols = display_columns()
    return s.select("score_id", *[c.alias(k) for k, c in cols.items()])


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loan_book(spark, data_dir).select("loan_account_no", C.risk_factors().alias("risk_factors"))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision reasons for each score paired with the book rows of its account."""
    s = read_model_scores(spark, data_dir)
    book = read_loan_book(spark, data_dir).select("loan_account_no", C.risk_factors().alias("risk_factors"))
    j = s.join(book, "loan_account_no")
    return j.select("score_id", "loan_account_no", C.top_reasons("default_probability", "risk_factors").alias("top_reasons"))


def expected_label_date(spark: SparkSession, data_dir: str, run_date=spec.BOOK_AS_OF) -> DataFrame:
    run = C.date_lit(run_date if isinstance(run_date, _dt.date) else _dt.date.fromisoformat(str(run_date)))
    book = read_loan_book(spark, data_dir)
    return book.select(
        "loan_account_no",
        C.expected_label_date(C.strict_iso_date("loan_origination_date"), run).alias("expected_label_date"),
        F.lit(spec.PENDING_STATUS).alias("label_status"),
    )


def uuid_from(*cols: Column) -> Column:
    """Deterministic UUID-formatted id from the SHA-256 of the given values."""
    h = F.sha2(F.concat_ws("\u001f", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def payload_json(prefix: str = "") -> Column:
    """The 19 model inputs as a JSON object, nulls written as null."""
    return F.to_json(F.struct(*[F.col(prefix + c).alias(c) for c in spec.MODEL_FEATURES]), {"ignoreNullFields": "false"})


def prediction_records(spark: SparkSession, data_dir: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Prediction-log records for scored pending loans, appended to the log unless they are there already."""
    scores = read_model_scores(spark, data_dir).filter(C.nan_to_null("default_probability").isNotNull())
    book = FE.with_ratio(read_loan_book(spark, data_dir).filter(C.is_pending()))
    j = scores.join(book, "loan_account_no")
    run = F.to_date("scored_at")
    factors = C.risk_factors()
    rec = j.select(
        uuid_from(F.col("score_id"), F.to_json(F.struct(*[F.col(c) for c in spec.LOAN_BOOK_COLUMNS]))).alias("prediction_id"),
        "score_id",
        "loan_account_no",
        F.col("scored_at").alias("prediction_timestamp"),
        "model_version",
        C.decision_band().alias("decision"),
        factors.alias("risk_factors"),
        C.top_reasons("default_probability", factors).alias("top_reasons"),
        C.expected_label_date(C.strict_iso_date("loan_origination_date"), run).alias("expected_label_date"),
        F.lit(None).cast("int").alias("actual_TARGET"),
        payload_json().alias("input_payload_json"),
        F.col("default_probability"),
        F.lit(spec.UNKNOWN_APPLICANT).alias("applicant_name"),
        F.lit(spec.PENDING_STATUS).alias("label_status"),
        F.lit(False).alias("label_is_mature_at_prediction"),
        F.lit(None).cast("int").alias("actual_days_past_due"),
        F.lit(None).cast("date").alias("actual_label_arrival_date"),
    )
    if write:
        rec = rec.persist()  # read for the comparison with the log, the append and the result
        append_new(spark, rec.withColumn("prediction_date", F.to_date("prediction_timestamp")), output_path(spark, "prediction_log", out_dir, data_dir), "prediction_id", "prediction_date")
    return rec.select(
        "prediction_id",
        "score_id",
        "loan_account_no",
        "prediction_timestamp",
        "model_version",
        "decision",
        "risk_factors",
        "top_reasons",
        "expected_label_date",
        "actual_TARGET",
        "input_payload_json",
    )


def application_records(parsed: DataFrame, bundle: MD.Bundle) -> DataFrame:
    """Prediction-log rows for accepted applications: the same plan in batch and streaming."""
    accepted = I.accepted_features(parsed)
    scored = MD.score(bundle, accepted)
    version = F.lit(bundle.manifest.model_version)
    factors = C.risk_factors()
    shown = display_columns("default_probability")
    return scored.select(
        uuid_from(F.col("application_id"), version).alias("prediction_id"),
        F.col("received_at").alias("prediction_timestamp"),
        "applicant_name",
        version.alias("model_version"),
        C.decision_band("default_probability").alias("decision"),
        "default_probability",
        shown["default_probability_percent"].alias("default_probability_percent"),
        shown["approval_confidence"].alias("approval_confidence"),
        C.top_reasons("default_probability", factors).alias("top_reasons"),
        factors.alias("risk_factors"),
        F.lit(spec.PENDING_STATUS).alias("label_status"),
        C.expected_label_date("loan_origination_date", F.to_date("received_at")).alias("expected_label_date"),
        F.lit(False).alias("label_is_mature_at_prediction"),
        F.lit(None).cast("int").alias("actual_TARGET"),
        F.lit(None).cast("int").alias("actual_days_past_due"),
        F.lit(None).cast("date").alias("actual_label_arrival_date"),
        "loan_origination_date",
        *[F.col(c) for c in spec.NUMERIC_INPUTS],
        F.col(spec.RATIO),
        *[F.col(c) for c in spec.CATEGORICAL_FEATURES],
        payload_json().alias("input_payload_json"),
        "loan_account_no",
        "application_id",
    ).withColumn("prediction_date", F.to_date("prediction_timestamp"))


def score_parity(spark: SparkSession, data_dir: str, tolerance: float = 0.001) -> DataFrame:
    """Whether repeated scores of an account by one model version agree within the tolerance."""
    s = read_model_scores(spark, data_dir).withColumn("p", C.nan_to_null("default_probability")).filter(F.col("p").isNotNull())
    g = s.groupBy("loan_account_no", "model_version").agg(F.count(F.lit(1)).alias("scores"), (F.max("p") - F.min("p")).alias("max_abs_diff"))
    return g.filter(F.col("scores") >= 2).select(
        "loan_account_no", "model_version", F.col("scores").cast("long"), "max_abs_diff", (F.col("max_abs_diff") < tolerance).alias("parity_ok")
    )


def daily_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    log = FE.current_predictions(read_prediction_log(spark, data_dir))
    p = C.nan_to_null("default_probability")

    def share(cond: Column) -> Column:
        return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))

    return (
        log.groupBy(F.to_date("prediction_timestamp").alias("prediction_date"), "model_version")
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.avg(p).alias("mean_default_probability"),
            F.max(p).alias("max_default_probability"),
            share(F.col("decision") == "APPROVED").alias("approved_share"),
            share(F.col("decision") == "NEEDS_MANUAL_REVIEW").alias("review_share"),
            share(F.col("decision") == "HIGH_RISK_MANUAL_REVIEW").alias("high_risk_share"),
            share(F.col("loan_account_no") == spec.PROBE_ACCOUNT).alias("probe_share"),
        )
        .withColumn("predictions", F.col("predictions").cast("long"))
        .orderBy("prediction_date", "model_version")
    )
