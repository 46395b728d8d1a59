"""Row-level preparation of loan-book and log rows: maturity, labels, ratios and features."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators.ordered import exact_quantiles


class NoMaturedRows(ValueError):
    """Raised when a job that trains or monitors finds no matured loan."""


def with_ratio(df: DataFrame) -> DataFrame:
    """Add (or replace) the loan-to-income ratio computed from cost and income."""
    return df.withColumn(spec.RATIO, C.loan_to_income())


def matured_rows(book: DataFrame, flag: str = "label_is_mature", require: bool = False) -> DataFrame:
    """Loan-book rows whose stored flag reads 'true' (any case, any padding); repeats are kept.

    With ``require`` an empty result raises, so training never runs on nothing.
    """
    out = book.filter(C.is_matured(flag))
    if require and out.isEmpty():
        raise NoMaturedRows("no loan-book row is flagged as matured")
    return out


def reference_rows(book: DataFrame) -> DataFrame:
    """Matured loans with the derived ratio: the training set and the drift reference."""
    return with_ratio(matured_rows(book))


def pending_rows(book: DataFrame, max_rows: int | None = None, flag: str = "label_is_mature") -> DataFrame:
    """Label-pending rows ordered by key (then the other columns); the latest loans if none is pending.

    ``max_rows`` keeps the first rows of that order (a top-k, not a sample).
    """
    pending = book.filter(C.is_pending(flag))
    if pending.isEmpty():
        order = [C.strict_iso_date("loan_origination_date").desc_nulls_last(), F.col("loan_account_no").asc_nulls_last()]
        order += [F.col(c).asc_nulls_last() for c in book.columns if c != "loan_account_no"]
        chosen = book
    else:
        order = [F.col("loan_account_no").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in book.columns if c != "loan_account_no"]
        chosen = pending
    ordered = chosen.orderBy(*order)
    return ordered if max_rows is None else ordered.limit(max_rows)


def maturity_as_of(book: DataFrame, as_of: _dt.date = spec.BOOK_AS_OF) -> DataFrame:
    """Whether each loan's label is observable at ``as_of`` and whether the stored flag agrees."""
    det = C.strict_iso_date("label_determination_date")
    flag = C.flag_text("label_is_mature")
    stored = F.when(flag == "true", F.lit(True)).when(flag == "false", F.lit(False))
    return book.select(
        "loan_account_no",
        det.alias("determination_date"),
        F.coalesce(det <= C.date_lit(as_of), F.lit(False)).alias("is_mature"),
        stored.alias("stored_flag"),
    ).withColumn("flag_agrees", F.coalesce(F.col("stored_flag") == F.col("is_mature"), F.lit(False)))


def default_label_check(book: DataFrame) -> DataFrame:
    lab = C.default_label("days_past_due")
    return book.select(
        "loan_account_no",
        "days_past_due",
        "TARGET",
        lab.alias("default_label"),
        (F.col("TARGET") == lab).alias("target_agrees"),
    )


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with the exact median of a column (null when it has no value)."""
    q = exact_quantiles(df.select(F.col(column).cast("double").alias("_v")), [], "_v", [0.5])
    return df.sparkSession.range(1).join(q.select(F.col("quantile").alias("_median")), how="left").select("_median")


def impute_median_ratio(book: DataFrame) -> DataFrame:
    """Fill null ratios with the exact median ratio of the same input, marking imputed rows."""
    rated = with_ratio(book)
    median = exact_median(rated, spec.RATIO)
    # The median frame has exactly one row, so the broadcast is bounded.
    out = rated.crossJoin(F.broadcast(median))
    return out.select(
        "loan_account_no",
        F.coalesce(F.col(spec.RATIO), F.col("_median")).alias(spec.RATIO),
        (F.col(spec.RATIO).isNull() & F.col("_median").isNotNull()).alias("imputed"),
    )


def select_features(df: DataFrame, features: Sequence[str] = spec.MODEL_FEATURES, metadata: Sequence[str] = spec.METADATA_COLUMNS) -> DataFrame:
    """Project available metadata and the model features; reject leakage or missing feature columns."""
    leaks = [f for f in features if f in spec.LEAKAGE_COLUMNS]
    if leaks:
        raise ValueError(f"leakage columns cannot be features: {leaks}")
    derived = spec.RATIO in features and spec.RATIO not in df.columns
    needed = [f for f in features if f != spec.RATIO] + (["loan_asset_cost", "total_income"] if derived else [])
    missing = sorted(set(needed) - set(df.columns))
    if missing:
        raise ValueError(f"feature columns missing from input: {missing}")
    frame = with_ratio(df) if derived else df
    meta = [m for m in metadata if m in frame.columns]
    return frame.select(*meta, *features)


def normalize_for_drift(log: DataFrame) -> DataFrame:
    """Numbers to doubles (NaN to null) and blank or null categories to MISSING; nothing else changes."""
    cols = []
    for c in log.columns:
        if c in spec.NUMERIC_FEATURES:
            cols.append(C.nan_to_null(F.col(c).cast("double")).alias(c))
        elif c in spec.CATEGORICAL_FEATURES:
            blank = F.col(c).isNull() | (C.strip_ws(c) == "")
            cols.append(F.when(blank, F.lit(spec.MISSING)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return log.select(*cols)


def complete_cases(log: DataFrame, extra: Sequence[str] = ("default_probability", "actual_TARGET")) -> DataFrame:
    """Rows whose 19 features, score and actual label are all present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in list(spec.MODEL_FEATURES) + list(extra):
        col = F.col(c)
        dtype = dict(log.dtypes).get(c)
        ok = col.isNotNull() & ~F.isnan(col) if dtype in ("double", "float") else col.isNotNull()
        cond = cond & ok
    return log.filter(cond)


def canonical_categories(book: DataFrame) -> DataFrame:
    mapped = [C.canonical_category(c).alias(c) for c in spec.CATEGORICAL_FEATURES]
    unknown = sum(F.when(C.canonical_category(c).isNull(), 1).otherwise(0) for c in spec.CATEGORICAL_FEATURES)
    return book.select("loan_account_no", *mapped, unknown.cast("int").alias("unknown_count"))


def current_predictions(log: DataFrame) -> DataFrame:
    """One row per prediction id; retried copies of a prediction are identical."""
    return log.dropDuplicates(["prediction_id"])
