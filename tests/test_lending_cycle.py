"""The shared prediction log and the lending cycle on it. All rows here are made up."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from lendwatch.plans import cycle
from lendwatch.sources.log import PredictionLog


def records(spark, rows):
    return spark.createDataFrame(rows, "prediction_id string, application_id long, prediction_timestamp timestamp, loan_account_no string, expected_label_date date, label_status string")


@pytest.fixture
def log(spark, tmp_path):
    log = PredictionLog(spark, str(tmp_path / "log"))
    day = dt.datetime(2026, 1, 1, 12)
    rows = [(f"p{k}", k, day + dt.timedelta(days=k), f"a{k}", dt.date(2026, 4, 1 + k), "PENDING") for k in range(4)]
    log.append(records(spark, rows + rows[:2]), "prediction_id", "record")
    return log


def test_append_adds_each_key_once(spark, log):
    again = [("other id", 1, dt.datetime(2026, 3, 3), "a1", None, "PENDING"), ("new", 9, dt.datetime(2026, 3, 3), "a9", None, "PENDING")]
    for _ in range(2):
        log.append(records(spark, again), "application_id", "scoring")
        assert sorted(r["prediction_id"] for r in log.read().collect()) == ["new", "p0", "p1", "p2", "p3"]


def test_merge_rewrites_only_changed_days(spark, log):
    outcomes = spark.createDataFrame(
        [(1, "a1", 95, dt.date(2026, 4, 5), dt.datetime(2026, 4, 5), "s"), (2, "a2", 10, dt.date(2026, 4, 5), dt.datetime(2026, 4, 5), "s")],
        "outcome_id long, loan_account_no string, days_past_due int, arrival_date date, reported_at timestamp, servicer string",
    )
    assert cycle.merge_outcomes(log, outcomes, "2026-04-02") == 4  # all labels get their first state
    files = set(log.read().inputFiles())
    assert cycle.merge_outcomes(log, outcomes, "2026-04-02") == 0
    assert cycle.merge_outcomes(log, outcomes, "2026-04-05") == 3 and len(files & set(log.read().inputFiles())) == 1
    got = {r["prediction_id"]: (r["actual_TARGET"], r["actual_days_past_due"], r["label_status"]) for r in log.read().collect()}
    assert got == {"p0": (None, None, "PENDING"), "p1": (1, 95, "MATURED"), "p2": (0, 10, "MATURED"), "p3": (None, None, "PENDING")}
