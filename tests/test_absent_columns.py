"""Tables that lack a column, and splits that keep an account together."""

import os

import pytest
from lendwatch.plans import book, monitoring


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """The loan book without age, and the prediction log without gender."""
    out = str(tmp_path_factory.mktemp("absent"))
    for name, column in (("loan_book", "age"), ("prediction_log", "gender")):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).drop(column).write.parquet(f"{out}/{name}.parquet")
    return out


def test_drift_reports_name_absent_features(spark, folder):
    numeric = {r["feature"]: r["status"] for r in monitoring.numeric_drift_report(spark, folder).collect()}
    categories = {r["feature"]: r["status"] for r in monitoring.categorical_drift_report(spark, folder).collect()}
    assert [f for f, s in numeric.items() if s == "MISSING_FEATURE"] == ["age"]
    assert [f for f, s in categories.items() if s == "MISSING_FEATURE"] == ["gender"]


def test_feature_frame_refuses_an_absent_feature(spark, folder):
    with pytest.raises(ValueError, match="age"):
        book.feature_frame(spark, folder)
