"""Classification metrics over ``(p, y)`` rows, optionally per group.

All counts are conditional aggregates in one pass. AUC is exact: rows are first collapsed to one
row per distinct score (positives and negatives counted), then a rank sum over scores in order
(Hanley and McNeil): ``AUC = sum(pos * (neg_below + neg / 2)) / (P * N)``. The prefix sum runs
through ``ordered.running_sums``, so no window spans a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.operators.joins import join_null_safe
from lendwatch.operators.ordered import running_sums


def _div0(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0 (precision and recall conventions)."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def confusion_aggs(threshold: float = spec.DECISION_THRESHOLD, p: str = "p", y: str = "y", suffix: str = "") -> list[Column]:
    pred = F.col(p) >= F.lit(threshold)
    pos = F.col(y) == 1
    return [
        F.count(F.when(~pred & ~pos, 1)).alias("true_negative" + suffix),
        F.count(F.when(pred & ~pos, 1)).alias("false_positive" + suffix),
        F.count(F.when(~pred & pos, 1)).alias("false_negative" + suffix),
        F.count(F.when(pred & pos, 1)).alias("true_positive" + suffix),
    ]


def confusion_counts(rows: DataFrame, threshold: float = spec.DECISION_THRESHOLD, groups: Sequence[str] = ()) -> DataFrame:
    aggs = confusion_aggs(threshold)
    return rows.groupBy(*groups).agg(*aggs) if groups else rows.agg(*aggs)


def metric_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Precision, recall, F1 (0 on zero denominators) and accuracy from confusion counts."""
    precision = _div0(tp, tp + fp)
    recall = _div0(tp, tp + fn)
    f1 = _div0(2 * precision * recall, precision + recall)
    rows = tn + fp + fn + tp
    return {
        "precision": precision,
        "recall": recall,
        "f1": f1,
        "accuracy": F.when(rows > 0, (tp + tn) / rows),
    }


def classification_metrics(rows: DataFrame, threshold: float = spec.DECISION_THRESHOLD, groups: Sequence[str] = ()) -> DataFrame:
    """rows, positive_rate, precision, recall, f1, accuracy (and the four counts) per group."""
    aggs = confusion_aggs(threshold) + [F.count(F.lit(1)).alias("rows"), F.avg(F.col("y").cast("double")).alias("positive_rate")]
    base = rows.groupBy(*groups).agg(*aggs) if groups else rows.agg(*aggs)
    m = metric_columns(F.col("true_negative"), F.col("false_positive"), F.col("false_negative"), F.col("true_positive"))
    empty = F.col("rows") == 0
    return base.select(
        *groups,
        F.col("rows").cast("long").alias("rows"),
        "positive_rate",
        *[F.when(~empty, c).alias(k) for k, c in m.items()],
        "true_negative",
        "false_positive",
        "false_negative",
        "true_positive",
    )


def roc_auc(rows: DataFrame, groups: Sequence[str] = (), p: str = "p", y: str = "y") -> DataFrame:
    """Exact ROC AUC per group (ties count one half): groups, positives, negatives, auc_roc."""
    groups = list(groups)
    by_score = rows.groupBy(*groups, F.col(p).alias("_s")).agg(
        F.count(F.when(F.col(y) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(y) == 0, 1)).alias("neg"),
    )
    rs = running_sums(by_score, groups, "_s", ["neg"])
    agg = rs.groupBy(*groups).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_u"),
    )
    return agg.select(
        *groups,
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc_roc"),
    )


SWEEP_THRESHOLDS: tuple[float, ...] = (0.25, 0.30, 0.35, 0.40, 0.45, 0.50)


def auc_with_variance(rows: DataFrame, group: str, p: str = "p", y: str = "y") -> DataFrame:
    """Per group: positives, negatives, auc and its variance, without comparing pairs.

    A positive's placement is the share of negatives scored below it, a negative's the share of positives above it,
    ties half. Both kinds average to the AUC; its variance is the sum of their sample variances over their numbers.
    Null where a class is empty (auc) or has one row (variance).
    """
    scores = rows.groupBy(group, p).agg(F.sum(F.col(y).cast("long")).alias("_pos"), F.sum(1 - F.col(y).cast("long")).alias("_neg"))
    scores = running_sums(scores, [group], p, ["_pos", "_neg"])
    totals = scores.groupBy(group).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    placed = join_null_safe(scores, totals, [group], "left").select(
        group, "_pos", "_neg", "positives", "negatives",
        F.try_divide(F.col("_neg_below") + F.col("_neg") / 2, F.col("negatives")).alias("_of_pos"),
        F.try_divide(F.col("positives") - F.col("_pos_below") - F.col("_pos") / 2, F.col("positives")).alias("_of_neg"),
    )
    auc = placed.groupBy(group).agg(F.try_divide(F.sum(F.col("_pos") * F.col("_of_pos")), F.max("positives")).alias("auc"))
    placed = join_null_safe(placed, auc, [group], "left")

    def part(count: str, placement: str, total: str) -> Column:
        spread = F.sum(F.col(count) * (F.col(placement) - F.col("auc")) ** 2)
        return F.try_divide(spread, F.max(F.col(total) * (F.col(total) - 1)).cast("double"))

    return placed.groupBy(group).agg(
        F.max("positives").alias("positives"), F.max("negatives").alias("negatives"), F.max("auc").alias("auc"),
        (part("_pos", "_of_pos", "positives") + part("_neg", "_of_neg", "negatives")).alias("variance"),
    )


def threshold_sweep(rows: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS, selected: float = spec.DECISION_THRESHOLD) -> DataFrame:
    """Precision, recall and F1 at each threshold, computed in a single aggregation pass."""
    aggs = [c for i, t in enumerate(thresholds) for c in confusion_aggs(t, suffix=f"_{i}")]
    wide = rows.agg(*aggs)
    items = []
    for i, t in enumerate(thresholds):
        m = metric_columns(F.col(f"true_negative_{i}"), F.col(f"false_positive_{i}"), F.col(f"false_negative_{i}"), F.col(f"true_positive_{i}"))
        items.append(
            F.struct(
                F.lit(float(t)).alias("threshold"),
                m["precision"].alias("precision"),
                m["recall"].alias("recall"),
                m["f1"].alias("f1"),
                F.lit(abs(t - selected) < 1e-12).alias("selected"),
            )
        )
    return wide.select(F.explode(F.array(*items)).alias("r")).select("r.*")
