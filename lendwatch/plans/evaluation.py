"""Delayed-label evaluation: attach matured outcomes to logged predictions and measure them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators import features as FE
from lendwatch.operators import isotonic as ISO
from lendwatch.operators import metrics as M
from lendwatch.operators import outcomes as O
from lendwatch.session import output_path
from lendwatch.sources import read_loan_outcomes, read_prediction_log

RETRAIN = spec.RetrainPolicy()


def _as_date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def evaluation_rows(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF) -> DataFrame:
    """Distinct mature, scored predictions with their known outcome as ``p`` and ``y``."""
    log = FE.current_predictions(read_prediction_log(spark, data_dir))
    return O.evaluated_rows(log, read_loan_outcomes(spark, data_dir), _as_date(as_of))


def attach_outcomes(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF) -> DataFrame:
    log = FE.current_predictions(read_prediction_log(spark, data_dir))
    att = O.attach_outcomes(log, read_loan_outcomes(spark, data_dir), _as_date(as_of))
    return att.select(
        "prediction_id",
        "loan_account_no",
        "is_mature",
        F.col("known_TARGET").cast("int").alias("actual_TARGET"),
        F.col("known_days_past_due").cast("int").alias("actual_days_past_due"),
        F.col("known_arrival_date").alias("actual_label_arrival_date"),
    )


def confusion_counts(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF, threshold: float = spec.DECISION_THRESHOLD) -> DataFrame:
    return M.confusion_counts(evaluation_rows(spark, data_dir, as_of), threshold).select(
        *[F.col(c).cast("long") for c in ("true_negative", "false_positive", "false_negative", "true_positive")]
    )


def classification_metrics(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF, threshold: float = spec.DECISION_THRESHOLD) -> DataFrame:
    m = M.classification_metrics(evaluation_rows(spark, data_dir, as_of), threshold)
    return m.select("rows", "positive_rate", "precision", "recall", "f1", "accuracy")


def roc_auc(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF) -> DataFrame:
    return M.roc_auc(evaluation_rows(spark, data_dir, as_of), ["model_version"]).orderBy("model_version")


def threshold_sweep(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF) -> DataFrame:
    return M.threshold_sweep(evaluation_rows(spark, data_dir, as_of))


def retraining_reasons(auc, f1, recall, policy: spec.RetrainPolicy = RETRAIN):
    """Ordered reasons from metrics already rounded to 4 places; a null AUC is skipped."""
    return F.array_compact(
        F.array(
            F.when(auc < policy.min_auc, F.lit(f"AUC below {policy.min_auc:.2f}")),
            F.when(f1 < policy.min_f1, F.lit(f"F1 below {policy.min_f1:.2f}")),
            F.when(recall < policy.min_recall, F.lit(f"Recall below {policy.min_recall:.2f}")),
        )
    )


def retraining_verdict(reasons) -> F.Column:
    return F.when(F.size(reasons) > 0, F.lit("RETRAINING RECOMMENDED")).otherwise(F.lit("NO RETRAINING REQUIRED YET"))


def retraining_decision(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF, threshold: float = spec.DECISION_THRESHOLD) -> DataFrame:
    """Per model version: retrain when rounded AUC, F1 or recall fall below the policy floors."""
    rows = evaluation_rows(spark, data_dir, as_of).select("model_version", "p", "y").persist()
    m = M.classification_metrics(rows, threshold, ["model_version"])
    auc = M.roc_auc(rows, ["model_version"])
    j = m.join(auc, "model_version", "left")
    reasons = retraining_reasons(F.round("auc_roc", 4), F.round("f1", 4), F.round("recall", 4))
    return j.select(
        "model_version",
        "rows",
        retraining_verdict(reasons).alias("decision"),
        reasons.alias("reasons"),
        (F.col("rows") < RETRAIN.min_rows).alias("preliminary"),
    ).orderBy("model_version")


def performance_by_segment(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF, threshold: float = spec.DECISION_THRESHOLD) -> DataFrame:
    rows = evaluation_rows(spark, data_dir, as_of).select("model_version", "channel", "p", "y").persist()
    groups = ["model_version", "channel"]
    m = M.classification_metrics(rows, threshold, groups)
    auc = M.roc_auc(rows, groups)
    return (
        m.join(auc, [m[g].eqNullSafe(auc[g]) for g in groups], "left")
        .select(*[m[g] for g in groups], m["rows"], m["positive_rate"].alias("default_rate"), "auc_roc", "precision", "recall")
        .orderBy("model_version", F.asc_nulls_first("channel"))
    )


def delayed_performance(rows: DataFrame, as_of: _dt.date, threshold: float = spec.DECISION_THRESHOLD) -> DataFrame:
    """One-row report over evaluated rows, metrics rounded to 4 places, with the retraining verdict."""
    m = M.classification_metrics(rows, threshold)
    auc = M.roc_auc(rows)
    j = m.crossJoin(auc)
    r = {c: F.round(c, 4) for c in ("positive_rate", "auc_roc", "precision", "recall", "f1", "accuracy")}
    reasons = retraining_reasons(r["auc_roc"], r["f1"], r["recall"])
    return j.select(
        C.date_lit(as_of).alias("evaluation_date"),
        F.col("rows").alias("matured_rows_evaluated"),
        r["positive_rate"].alias("actual_default_rate"),
        r["auc_roc"].alias("auc_roc"),
        r["precision"].alias("precision"),
        r["recall"].alias("recall"),
        r["f1"].alias("f1"),
        r["accuracy"].alias("accuracy"),
        *[F.col(c).cast("long") for c in ("true_negative", "false_positive", "false_negative", "true_positive")],
        retraining_verdict(reasons).alias("decision"),
        (F.col("rows") < RETRAIN.min_rows).alias("preliminary"),
        reasons.alias("reasons"),
    )


def evaluate_delayed_labels(
    spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF, threshold: float = spec.DECISION_THRESHOLD, out_dir: str | None = None, write: bool = True, log: DataFrame | None = None
) -> DataFrame:
    """Evaluate matured predictions, write rows, report and decision, and return the report row.

    ``log`` has the predictions, one row each; without it they are read from the raw records.
    """
    as_of = _as_date(as_of)
    rows = evaluation_rows(spark, data_dir, as_of) if log is None else O.evaluated_rows(log, read_loan_outcomes(spark, data_dir), as_of)
    base = output_path(spark, "delayed_evaluation", out_dir, data_dir) if write else None
    if write:
        # Evaluated rows are written once and reread, which also cuts the lineage of the report.
        rows.withColumn("predicted_label", (F.col("p") >= threshold).cast("int")).write.mode("overwrite").parquet(f"{base}/evaluated_rows")
        rows = spark.read.parquet(f"{base}/evaluated_rows")
    if rows.isEmpty():
        raise ValueError(f"no matured, labelled prediction to evaluate as of {as_of}")
    report = delayed_performance(rows, as_of, threshold)
    if write:
        report.drop("reasons").write.mode("overwrite").parquet(f"{base}/performance_report")
        report.select("evaluation_date", "decision", "reasons", "preliminary").write.mode("overwrite").json(f"{base}/retraining_decision")
    return report.drop("reasons")


def merge_loan_outcomes(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Fill matured outcomes into the log by prediction id; rerunning with the same inputs changes nothing."""
    as_of = _as_date(as_of)
    log = FE.current_predictions(read_prediction_log(spark, data_dir))
    merged = O.merge_outcomes_into_log(log, read_loan_outcomes(spark, data_dir), as_of)
    if write:
        path = output_path(spark, "evaluated_log", out_dir, data_dir)
        merged.withColumn("prediction_date", F.to_date("prediction_timestamp")).write.mode("overwrite").partitionBy("prediction_date").parquet(path)
        merged = spark.read.parquet(path)
    return merged.select(
        "prediction_id",
        "loan_account_no",
        "label_is_mature_at_evaluation",
        F.col("actual_TARGET").cast("int"),
        F.col("actual_days_past_due").cast("int"),
        "actual_label_arrival_date",
        "label_status",
    )


def calibrate_scores(spark: SparkSession, data_dir: str, as_of=spec.LOG_AS_OF, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """The default rate to expect at each logged probability, per model version; stored for later scoring."""
    rows = evaluation_rows(spark, data_dir, as_of)
    counts = rows.groupBy("model_version", F.col("p").alias("default_probability")).agg(F.count("*").alias("predictions"), F.sum("y").cast("long").alias("defaults"))
    table = ISO.calibrate(counts, "model_version", "default_probability", "predictions", "defaults")
    table = table.select("model_version", "default_probability", "predictions", "defaults", F.col("calibrated").alias("calibrated_probability"))
    if write:
        path = output_path(spark, "calibration", out_dir, data_dir)
        table.write.mode("overwrite").parquet(path)
        table = spark.read.parquet(path)
    return table


def label_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the first outcome report arrives after the expected label date, per prediction month."""
    log = FE.current_predictions(read_prediction_log(spark, data_dir))
    first = read_loan_outcomes(spark, data_dir).groupBy("loan_account_no").agg(F.min("arrival_date").alias("first_arrival"))
    j = log.join(first, "loan_account_no", "left").select(
        F.trunc(F.to_date("prediction_timestamp"), "month").alias("prediction_month"),
        F.datediff("first_arrival", "expected_label_date").alias("latency_days"),
        F.col("first_arrival").isNotNull().alias("_reported"),
    )
    return (
        j.groupBy("prediction_month")
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.count(F.when(F.col("_reported"), 1)).alias("reported"),
            F.percentile(F.col("latency_days").cast("double"), F.lit(0.5)).alias("median_latency_days"),
            F.avg(F.when(F.col("_reported"), (F.col("latency_days") > 30).cast("double"))).alias("late_share"),
        )
        .select("prediction_month", F.col("predictions").cast("long"), F.col("reported").cast("long"), "median_latency_days", "late_share")
        .orderBy("prediction_month")
    )
