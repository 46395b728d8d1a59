"""An account with very many predictions. All rows here are made up."""

import datetime as dt

from pyspark.sql import functions as F

from lendwatch.operators import joins
from lendwatch.operators import outcomes as O


def test_a_hot_account_is_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_ROWS_PER_KEY", 50, raising=False)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    day = dt.date(2026, 1, 1)
    log = spark.createDataFrame([(f"p{i}", "hot" if i < 800 else f"a{i}", day) for i in range(1000)], "prediction_id string, loan_account_no string, expected_label_date date")
    reports = spark.createDataFrame([("hot", day, dt.datetime(2026, 1, 1), 95), ("a900", day, dt.datetime(2026, 1, 1), 5)], "loan_account_no string, arrival_date date, reported_at timestamp_ntz, days_past_due int")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = O.attach_outcomes(log, reports, day).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r["prediction_id"] for r in rows) == sorted(f"p{i}" for i in range(1000))
    assert {r["loan_account_no"]: r["known_TARGET"] for r in rows if r["known_TARGET"] is not None} == {"hot": 1, "a900": 0}
    tasks = [r["task"] for r in rows if r["loan_account_no"] == "hot"]
    assert len(tasks) == 800 and max(map(tasks.count, set(tasks))) < 400
