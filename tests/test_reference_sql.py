"""Spark jobs against their DuckDB statements, over the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from lendwatch.plans import book, evaluation, monitoring, scores
from lendwatch.plans.reference_sql import reference_sql

JOBS = {
    "decision_band": scores.decision_band,
    "binary_decision": scores.binary_decision,
    "loan_to_income": book.loan_to_income,
    "default_label": book.default_label,
    "maturity_summary": book.maturity_summary,
    "class_weights": book.class_weights,
    "class_balance": book.class_balance,
    "decision_mix": monitoring.decision_mix,
    "confusion_counts": evaluation.confusion_counts,
    "classification_metrics": evaluation.classification_metrics,
    "roc_auc": evaluation.roc_auc,
    "attach_outcomes": evaluation.attach_outcomes,
    "score_parity": scores.score_parity,
    "vintage_default_rates": book.vintage_default_rates,
    "daily_monitoring": scores.daily_monitoring,
    "label_latency": evaluation.label_latency,
    "default_rate_by_score": book.default_rate_by_score,
}
TABLES = ("loan_book", "applications", "model_scores", "prediction_log", "loan_outcomes", "model_registry")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


def test_every_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = duck.execute(reference_sql()[name])
    cols = [d[0] for d in res.description]
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (name, g, w)
            else:
                assert a == b, (name, g, w)
