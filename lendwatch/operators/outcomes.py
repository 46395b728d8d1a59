"""Delayed outcomes: the newest known report per account, and attaching it to predictions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators.joins import join_one_per_key


def latest_outcomes(outcomes: DataFrame, as_of: _dt.date | None = spec.LOG_AS_OF) -> DataFrame:
    """Newest report per account known by ``as_of``: latest arrival, then latest report time, then most days.

    Reports without days past due are ignored; exact copies collapse by construction (max of a struct).
    The aggregation is map-side combined, so an account with many reports costs one row per task.
    """
    known = outcomes.filter(F.col("days_past_due").isNotNull())
    if as_of is not None:
        known = known.filter(F.col("arrival_date") <= C.date_lit(as_of))
    newest = F.max(F.struct("arrival_date", "reported_at", "days_past_due"))
    return known.groupBy("loan_account_no").agg(newest.alias("_o")).select(
        "loan_account_no",
        F.col("_o.days_past_due").alias("outcome_days_past_due"),
        F.col("_o.arrival_date").alias("outcome_arrival_date"),
        F.col("_o.reported_at").alias("outcome_reported_at"),
    )


def attach_outcomes(predictions: DataFrame, outcomes: DataFrame, as_of: _dt.date = spec.LOG_AS_OF) -> DataFrame:
    """Add maturity and the newest known outcome to each prediction; immature rows get no outcome.

    A hot account (such as a probe) is dealt to several tasks.
    """
    latest = latest_outcomes(outcomes, as_of)
    mature = F.coalesce(F.col("expected_label_date") <= C.date_lit(as_of), F.lit(False))
    joined = join_one_per_key(predictions, latest, "loan_account_no")
    known = mature & F.col("outcome_days_past_due").isNotNull()
    return joined.withColumns(
        {
            "is_mature": mature,
            "known_days_past_due": F.when(known, F.col("outcome_days_past_due")),
            "known_TARGET": F.when(known, C.default_label("outcome_days_past_due")),
            "known_arrival_date": F.when(known, F.col("outcome_arrival_date")),
        }
    ).drop("outcome_days_past_due", "outcome_arrival_date", "outcome_reported_at")


def evaluated_rows(predictions: DataFrame, outcomes: DataFrame, as_of: _dt.date = spec.LOG_AS_OF) -> DataFrame:
    """Mature, scored predictions with a known outcome: ``p`` (score) and ``y`` (label) columns added."""
    att = attach_outcomes(predictions, outcomes, as_of)
    p = C.nan_to_null("default_probability")
    return att.filter(F.col("known_TARGET").isNotNull() & p.isNotNull()).withColumn("p", p).withColumn("y", F.col("known_TARGET"))


def merge_outcomes_into_log(log: DataFrame, outcomes: DataFrame, as_of: _dt.date = spec.LOG_AS_OF) -> DataFrame:
    """The log with matured outcomes filled in and their status set; other rows keep stored values."""
    att = attach_outcomes(log, outcomes, as_of)
    known = F.col("known_TARGET").isNotNull()
    out = att.withColumns(
        {
            "label_is_mature_at_evaluation": F.col("is_mature"),
            "actual_TARGET": F.when(known, F.col("known_TARGET")).otherwise(F.col("actual_TARGET")),
            "actual_days_past_due": F.when(known, F.col("known_days_past_due")).otherwise(F.col("actual_days_past_due")),
            "actual_label_arrival_date": F.when(known, F.col("known_arrival_date")).otherwise(F.col("actual_label_arrival_date")),
            "label_status": F.when(known, F.lit(spec.MATURED_STATUS)).otherwise(F.col("label_status")),
        }
    )
    return out.drop("is_mature", "known_TARGET", "known_days_past_due", "known_arrival_date")
