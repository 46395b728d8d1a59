"""The lending cycle: every stage from new applications to the retraining decision, on one prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.operators import features as FE
from lendwatch.operators import intake as I
from lendwatch.operators import model as MD
from lendwatch.operators import outcomes as O
from lendwatch.plans.evaluation import _as_date, evaluate_delayed_labels
from lendwatch.plans.intake import parsed_applications
from lendwatch.plans.models import trained_bundle
from lendwatch.plans.monitoring import monitor_prediction_drift
from lendwatch.plans.scores import application_records
from lendwatch.session import output_path
from lendwatch.sources import read_loan_outcomes, read_prediction_log
from lendwatch.sources.log import PredictionLog

RECORDED, SCORED = "record", "scoring"
OUTCOME_COLUMNS = ["label_is_mature_at_evaluation", "actual_TARGET", "actual_days_past_due", "actual_label_arrival_date", "label_status"]
ALERTS = ("MODERATE_SHIFT", "SIGNIFICANT_SHIFT")


def score_new_applications(log: PredictionLog, parsed: DataFrame, bundle: MD.Bundle) -> None:
    """Score the accepted applications that the log doesn't know and append them; a retrained model scores none again."""
    known = log.read().select("application_id").where("application_id is not null").distinct()
    fresh = parsed.where("accepted").join(known, "application_id", "left_anti")
    log.append(application_records(fresh, bundle), "application_id", SCORED)


def merge_outcomes(log: PredictionLog, outcomes: DataFrame, as_of) -> int:
    """Fill the newest known outcomes into the log; returns how many days were rewritten."""
    return log.merge(lambda rows: O.merge_outcomes_into_log(rows, outcomes, _as_date(as_of)), OUTCOME_COLUMNS)


def lending_cycle(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF, out_dir: str | None = None, bundle: MD.Bundle | None = None) -> DataFrame:
    """Run one cycle and say what it found; a rerun appends nothing and finds the same.

    The recorded decisions enter the log first. New applications are scored into it, outcomes merged into it, and
    drift and performance measured on it. Rejected applications, the drift reports, the performance report and the
    decision with its reasons are stored beside it.
    """
    base = output_path(spark, "lending_cycle", out_dir, data_dir)
    log = PredictionLog(spark, f"{base}/prediction_log")
    log.append(FE.current_predictions(read_prediction_log(spark, data_dir)), "prediction_id", RECORDED)
    parsed = parsed_applications(spark, data_dir).persist()
    parsed.where("not accepted").select("application_id", "loan_account_no", "source", "received_at", "payload", "errors").write.mode("overwrite").parquet(f"{base}/rejected")
    score_new_applications(log, parsed, bundle or trained_bundle(spark, data_dir)[0])
    accepted = parsed.where("accepted").count()
    parsed.unpersist()
    outcomes = read_loan_outcomes(spark, data_dir)
    merge_outcomes(log, outcomes, as_of)

    rows = log.read()
    sizes = rows.groupBy("logged_by").count().collect()
    stored, new = (sum(r["count"] for r in sizes if r["logged_by"] == by) for by in (RECORDED, SCORED))
    drift = monitor_prediction_drift(spark, data_dir, base, log=rows)
    alerts = drift.where(F.col("status").isin(*ALERTS)).count()
    evaluated, retrain = 0, alerts > 0
    if not O.evaluated_rows(rows, outcomes, _as_date(as_of)).isEmpty():
        report = evaluate_delayed_labels(spark, data_dir, as_of, out_dir=base, log=rows).first()
        evaluated, retrain = report["matured_rows_evaluated"], retrain or report["decision"] == "RETRAINING RECOMMENDED"
    return spark.createDataFrame(
        [(stored, accepted, new, stored + new, evaluated, alerts, retrain)],
        "stored_predictions bigint, accepted_applications bigint, new_predictions bigint, log_rows bigint, evaluated_predictions bigint, drift_alerts bigint, retraining_recommended boolean",
    )
