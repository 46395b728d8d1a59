"""Calibration, the test between two models, and the cleaned loan book, against brute force. All rows here are made up."""

import itertools
import random
import statistics

import pytest
from lendwatch.operators import isotonic, metrics


def rising_fit(counts):
    """The isotonic fit by its definition: the least over later ends of the highest average from earlier starts."""
    def mean(a, b):
        return sum(d for _, _, d in counts[a : b + 1]) / sum(n for _, n, _ in counts[a : b + 1])

    last = len(counts)
    return [min(max(mean(a, b) for a in range(i + 1)) for b in range(i, last)) for i in range(last)]


def test_calibration_equals_its_definition_across_ranges(spark):
    rng = random.Random(3)
    groups = {"a": 60, "b": 1, "falling": 12}
    counts = {g: [(k / 100, n := rng.randint(1, 4), rng.randint(0, n) if g != "falling" else n * (k < 6)) for k in range(size)] for g, size in groups.items()}
    counts["example"] = [(0.1, 1, 1), (0.2, 1, 0), (0.3, 1, 1)]
    rows = [(g, *c) for g, own in counts.items() for c in own]
    df = spark.createDataFrame(rows, "g string, p double, n long, d long").repartition(5)
    for size in (8, 1000):
        got = {(r["g"], r["p"]): r["calibrated"] for r in isotonic.calibrate(df, "g", "p", "n", "d", size).collect()}
        assert len(got) == len(rows)
        for g, own in counts.items():
            assert [got[g, p] for p, _, _ in own] == pytest.approx(rising_fit(own)), (g, size)


def test_variance_of_auc_equals_all_pairs(spark):
    rng = random.Random(4)
    rows = [("m", rng.randint(0, 9) / 10, int(rng.random() < 0.4)) for _ in range(80)] + [("one", 0.5, 1), ("two", 0.5, 1), ("two", 0.4, 0)]
    got = {r["v"]: r for r in metrics.auc_with_variance(spark.createDataFrame(rows, "v string, p double, y int"), "v").collect()}
    pos, neg = ([p for v, p, y in rows if v == "m" and y == k] for k in (1, 0))
    wins = {(i, j): (a > b) + (a == b) / 2 for (i, a), (j, b) in itertools.product(enumerate(pos), enumerate(neg))}
    of_pos = [statistics.mean(wins[i, j] for j in range(len(neg))) for i in range(len(pos))]
    of_neg = [statistics.mean(wins[i, j] for i in range(len(pos))) for j in range(len(neg))]
    assert got["m"]["auc"] == pytest.approx(statistics.mean(of_pos))
    assert got["m"]["variance"] == pytest.approx(statistics.variance(of_pos) / len(pos) + statistics.variance(of_neg) / len(neg))
    assert got["one"]["auc"] is None and got["two"]["auc"] == 1 and got["two"]["variance"] is None


GOOD = {
    "loan_account_no": "LN1", "product_description": "x", "loan_origination_date": "2025-06-01", "bureau_score": 640, "down_payment_amount": 9000.0, "branch_name": "b",
    "res_years_at_current_city": 5, "res_years_at_current_address": 4, "interest_rate": 12.0, "loan_asset_cost": 80000.0, "gender": "Male", "channel": "DEALER", "age": 40,
    "number_of_installments": 24, "res_city": "c", "res_province": "p", "total_income": 20000.0, "asset_model": "m", "industry": "i", "nature_of_business": "n",
    "marital_status": "Single", "manufacturer": "Honda", "occupation_type": "Employed", "res_resident_status": "Owned", "years_in_occupation": 6, "has_existing_loan": "No",
    "number_of_dependents": 1, "days_past_due": 10, "label_determination_date": "2025-08-30", "label_is_mature": "True", "TARGET": 0,
}
DEFECTS = {
    "between:age": {"age": 71}, "between:total_income": {"total_income": 0.0}, "between:loan_asset_cost": {"loan_asset_cost": 29999.0}, "between:interest_rate": {"interest_rate": 31.0},
    "between:number_of_dependents": {"number_of_dependents": 11}, "between:down_payment_amount": {"down_payment_amount": -1.0},
    "between:res_years_at_current_address": {"res_years_at_current_address": -1}, "pair:age>=years_in_occupation": {"years_in_occupation": 41},
    "pair:res_years_at_current_city>=res_years_at_current_address": {"res_years_at_current_address": 6},
    "pair:label_determination_date>=loan_origination_date": {"label_determination_date": "2025-05-31"}, "in_set:number_of_installments": {"number_of_installments": 30},
    "bureau_score_range": {"bureau_score": 299}, "label_rule": {"days_past_due": 95}, "maturity_flag": {"label_is_mature": "FALSE "}, "not_null:branch_name": {"branch_name": None},
    "not_null:interest_rate": {"interest_rate": float("nan")}, "not_null:gender": {"gender": "unknown"},
}
