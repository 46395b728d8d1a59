"""Known answers and boundaries on small rows built here (all values are made up for the tests)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators import drift as D
from lendwatch.operators import intake as I
from lendwatch.operators import metrics as M
from lendwatch.operators.ordered import exact_quantiles, running_sums
from lendwatch.operators.scenario import apply_shocks, resample
from lendwatch.plans.scores import display_columns


def _side_counts(spark, ref, cur):
    r = spark.createDataFrame([(float(v),) for v in ref], "x double")
    c = spark.createDataFrame([(float(v),) for v in cur], "x double")
    return D.numeric_side_counts(r, c, ["x"])


def _psi(spark, ref, cur):
    sc = _side_counts(spark, ref, cur)
    return D.numeric_psi_from_counts(sc, D.reference_edges(sc), ["x"]).first()


R = list(range(1, 101))


@pytest.mark.parametrize(
    "cur, expected",
    [(R, 0.0), ([v + 20 for v in R], 1.424798), ([v + 1000 for v in R], 6.900848), (R + [v + 1000 for v in R], 0.0)],
)
def test_numeric_psi_known_answers(spark, cur, expected):
    assert _psi(spark, R, cur)["psi"] == pytest.approx(expected, abs=1e-6)


def test_numeric_psi_out_of_range_and_null_cases(spark):
    row = _psi(spark, R, R + [v + 1000 for v in R])
    assert row["out_of_range_rows"] == 100
    assert _psi(spark, [5.0] * 10, R)["psi"] is None


def test_reference_edges_are_interpolated_deciles(spark):
    sc = _side_counts(spark, R, R)
    edges = D.reference_edges(sc).first()["edges"]
    assert edges == pytest.approx(list(np.quantile(R, np.linspace(0, 1, 11))))


def test_categorical_psi_known_answer(spark):
    r = spark.createDataFrame([("a",), ("b",)], "c string")
    c = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "c string")
    sc = D.category_side_counts(r, c, ["c"])
    assert D.categorical_psi_from_counts(sc, ["c"]).first()["psi"] == pytest.approx(4.604318, abs=1e-6)
    assert [(x["value"], x["current_rows"]) for x in D.unseen_values(sc).collect()] == [("c", 2)]


def test_psi_status_boundaries(spark):
    df = spark.createDataFrame([(0.10, 100), (0.25, 100), (0.5, 29), (None, 100), (0.0999, 30)], "psi double, n long")
    got = [r[0] for r in df.select(D.psi_status(F.col("psi"), F.col("n"))).collect()]
    assert got == ["MODERATE_SHIFT", "SIGNIFICANT_SHIFT", "TOO_FEW_ROWS_FOR_RELIABLE_DRIFT", "INSUFFICIENT_DATA", "STABLE"]


def test_decision_band_boundaries(spark):
    df = spark.createDataFrame([(0.1999,), (0.20,), (0.35,), (None,), (float("nan"),)], "p double")
    assert [r[0] for r in df.select(C.decision_band("p")).collect()] == ["APPROVED", "NEEDS_MANUAL_REVIEW", "HIGH_RISK_MANUAL_REVIEW", None, None]


def test_auc_known_answers(spark):
    rows = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "p double, y int")
    assert M.roc_auc(rows).first()["auc_roc"] == pytest.approx(0.875)
    one = spark.createDataFrame([(0.1, 1), (0.5, 1)], "p double, y int")
    assert M.roc_auc(one).first()["auc_roc"] is None


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    p = np.round(rng.random(400), 2)
    y = (rng.random(400) < p).astype(int)
    rows = spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, y)], "p double, y int").repartition(5)
    pos, neg = p[y == 1], p[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert M.roc_auc(rows).first()["auc_roc"] == pytest.approx(brute, abs=1e-12)


@pytest.mark.parametrize(
    "tn, fp, fn, tp, expected",
    [(151, 177, 38, 853, (0.8282, 0.9574, 0.8881, 0.8236)), (381, 176, 76, 154, (0.4667, 0.6696, 0.55, 0.6798))],
)
def test_classification_metrics_from_saved_counts(spark, tn, fp, fn, tp, expected):
    rows = [(0.1, 0)] * tn + [(0.9, 0)] * fp + [(0.1, 1)] * fn + [(0.9, 1)] * tp
    df = spark.createDataFrame(rows, "p double, y int")
    m = M.classification_metrics(df).first()
    assert (m["true_negative"], m["false_positive"], m["false_negative"], m["true_positive"]) == (tn, fp, fn, tp)
    assert tuple(round(m[k], 4) for k in ("precision", "recall", "f1", "accuracy")) == expected


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(50, 20, 1000), 1)
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)], "k int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.95, 1.0]
    for buckets in (None, 4):
        got = {(r["k"], r["prob"]): r["quantile"] for r in exact_quantiles(df, ["k"], "v", probs, buckets=buckets).collect()}
        for k in range(3):
            want = np.quantile(vals[np.arange(1000) % 3 == k], probs)
            assert [got[(k, q)] for q in probs] == pytest.approx(list(want))


def test_running_sums_bucketed_equals_single_window(spark):
    df = spark.createDataFrame([(i % 2, float(i % 37), 1) for i in range(500)], "k int, v double, n int").groupBy("k", "v").agg(F.sum("n").alias("n"))
    a = {(r["k"], r["v"]): r["n_below"] for r in running_sums(df, ["k"], "v", ["n"], buckets=1).collect()}
    b = {(r["k"], r["v"]): r["n_below"] for r in running_sums(df, ["k"], "v", ["n"], buckets=5).collect()}
    assert a == b


def test_score_display_rounds_half_up_on_the_exact_double(spark):
    df = spark.createDataFrame([(0.12345,), (0.5,), (0.03125,), (0.00015,), (None,)], "p double")
    cols = display_columns("p")
    got = df.select(*[c.alias(k) for k, c in cols.items()]).collect()
    assert got[0]["default_probability_rounded"] == 0.1235
    assert got[0]["default_probability_percent"] == "12.35%"
    # 0.00015 is stored as 0.000149999..., just below the tie, so it rounds down.
    assert got[3]["default_probability_rounded"] == 0.0001
    assert got[1]["default_probability_percent"] == "50.00%"
    assert got[2]["default_probability_rounded"] == 0.0313
    assert got[2]["approval_confidence"] == 0.9688
    assert got[4]["default_probability_percent"] is None


# Made up for these tests.
SAMPLE_A = {
    "applicant_name": "Invented Person", "bureau_score": 712, "down_payment_amount": 21500, "res_years_at_current_city": 14,
    "res_years_at_current_address": 6, "interest_rate": 21.25, "loan_asset_cost": 97300, "age": 44, "number_of_installments": 36,
    "total_income": 26400, "years_in_occupation": 11, "number_of_dependents": 1, "gender": "Female", "channel": "ONLINE",
    "marital_status": "Single", "manufacturer": "Yamaha", "occupation_type": "Employed", "res_resident_status": "Owned",
    "has_existing_loan": "No", "loan_origination_date": "2026-05-18",
}


def _apps(spark, payloads):
    import json

    rows = [(i, f"AP{i:012d}", dt.datetime(2026, 6, 10), "test", p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "application_id long, loan_account_no string, received_at timestamp_ntz, source string, payload string")


def test_intake_accepts_sample_and_rejects_bad_fields(spark):
    bad = dict(SAMPLE_A, age=16, bureau_score=100, gender="Unknown")
    padded = dict(SAMPLE_A, gender="  male\t", bureau_score="650")
    cross = dict(SAMPLE_A, res_years_at_current_address=20)
    # Truncated JSON, made up to exercise the malformed-payload path.
    out = I.parse_applications(_apps(spark, [SAMPLE_A, bad, padded, cross, '{"age": 3'])).orderBy("application_id").collect()
    assert out[0]["accepted"] and out[0]["errors"] == []
    assert out[1]["errors"] == ["age:range", "bureau_score:range", "gender:domain"]
    assert out[2]["accepted"] and out[2]["app_gender"] == "Male" and out[2]["app_bureau_score"] == 650
    assert out[3]["errors"] == ["cross:address_years"]
    assert out[4]["errors"] == ["payload:malformed"]


def test_risk_factors_and_label_date_of_samples(spark):
    df = spark.createDataFrame([SAMPLE_A]).select(*[F.col(c) for c in SAMPLE_A])
    r = df.select(C.risk_factors().alias("rf"), C.expected_label_date(C.strict_iso_date("loan_origination_date"), F.current_date()).alias("d")).first()
    assert r["rf"] == [C.NO_RISK_FACTOR_TEXT]
    assert r["d"] == dt.date(2026, 8, 16)
    b = dict(SAMPLE_A, bureau_score=-1, down_payment_amount=9000, loan_asset_cost=68500, total_income=22000, res_resident_status="Living with Parents")
    rb = spark.createDataFrame([b]).select(C.risk_factors().alias("rf"), C.loan_to_income().alias("r")).first()
    assert rb["rf"] == ["No bureau history"]
    assert round(rb["r"], 4) == 3.1136


def test_strict_dates_and_flags(spark):
    df = spark.createDataFrame([("2026-02-30", " TRUE\t"), ("2026-06-04", "yes"), ("", None)], "d string, f string")
    got = df.select(C.strict_iso_date("d").alias("d"), C.is_matured("f").alias("m")).collect()
    assert [r["d"] for r in got] == [None, dt.date(2026, 6, 4), None]
    assert [r["m"] for r in got] == [True, False, False]


def test_resample_draws_exactly_n_rows_deterministically(spark):
    pool = spark.createDataFrame([(f"L{i}", i) for i in range(50)], "k string, x int")
    a = resample(pool, 80, 42).orderBy("draw_index").collect()
    b = resample(pool.repartition(3), 80, 42).orderBy("draw_index").collect()
    assert [r["draw_index"] for r in a] == list(range(80))
    assert a == b


def test_shocks_respect_bounds_and_keep_nulls(spark):
    cols = ["loan_account_no", *spec.NUMERIC_INPUTS, *spec.CATEGORICAL_FEATURES]
    base = {c: SAMPLE_A.get(c) for c in cols}
    base["loan_account_no"] = "L1"
    nulls = dict(base, loan_account_no="L2", total_income=None, bureau_score=-1)
    df = spark.createDataFrame([base, nulls]).select(*cols)
    out = {r["loan_account_no"]: r for r in apply_shocks(df, 42).collect()}
    a = out["L1"]
    assert 5000 <= a["total_income"] <= SAMPLE_A["total_income"] * 0.8
    assert a["down_payment_amount"] >= round(0.05 * a["loan_asset_cost"], 2) - 0.01
    assert 300 <= a["bureau_score"] <= SAMPLE_A["bureau_score"] - 80
    assert out["L2"]["total_income"] is None and out["L2"]["bureau_score"] == -1
    assert out["L2"]["loan_to_income_ratio"] is None


def test_intake_gives_an_error_code_for_every_odd_payload(spark):
    import json

    # Deliberately odd payloads, made up for the test.
    odd = [dict(SAMPLE_A, age=3000000000), dict(SAMPLE_A, age="38d"), json.dumps(SAMPLE_A) + " and more", dict(SAMPLE_A, loan_asset_cost=0)]
    out = [r["errors"] for r in I.parse_applications(_apps(spark, odd)).orderBy("application_id").collect()]
    assert out[0] == ["age:range"] and out[1] == ["age:type"] and out[2] == ["payload:malformed"]
    assert out[3] and not out[3][0].endswith("malformed")


def test_quantiles_are_the_same_for_any_number_of_buckets(spark):
    from lendwatch.operators.ordered import exact_quantiles

    rows = [(g, float(v * v % 97)) for g in ("a", None) for v in range(60)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {(g, q): float(np.quantile([v for h, v in rows if h == g], q)) for g in ("a", None) for q in (0.1, 0.5, 0.75)}
    for buckets in (None, 1, 5):
        got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.75], buckets).collect()}
        assert got == pytest.approx(want)


def test_auc_of_a_null_group(spark):
    from lendwatch.operators.metrics import roc_auc

    df = spark.createDataFrame([(None, 0.9, 1), (None, 0.4, 0), (None, 0.3, 1), (None, 0.1, 0)], "g string, p double, y int")
    assert roc_auc(df, ["g"]).first()["auc_roc"] == pytest.approx(0.75)


def test_copies_of_a_row_get_their_own_shocks(spark):
    from lendwatch.operators.scenario import apply_shocks

    book = {"total_income": 20000.0, "loan_asset_cost": 90000.0, "down_payment_amount": 15000.0, "bureau_score": 640, "number_of_dependents": 2, "interest_rate": 20.0}
    book |= {"has_existing_loan": "No", "res_resident_status": "Owned", "channel": "DEALER", "manufacturer": "Honda"}
    rows = apply_shocks(spark.createDataFrame([book] * 3)).collect()
    assert len({r["total_income"] for r in rows}) == 3


def test_missing_numbers_stay_in_the_training_rows(spark):
    from lendwatch.operators.model import MISSING_NUMBER, mark_missing

    rows = mark_missing(spark.createDataFrame([(1, None), (2, float("nan")), (3, 7.5)], "k int, x double"), ["x"]).orderBy("k").collect()
    assert [r["x"] for r in rows] == [MISSING_NUMBER, MISSING_NUMBER, 7.5]
