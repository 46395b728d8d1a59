"""Hand-worked rows for loan maturity and for the audit of the prediction log. All rows are made up."""

import datetime as dt

from lendwatch.operators.features import maturity_as_of


def test_maturity_follows_the_determination_date(spark):
    rows = [
        ("on the day", "2026-06-04", "True"),
        ("day after", "2026-06-05", "True"),
        ("stale flag", "2026-01-01", " false "),
        ("no date", None, "False"),
        ("bad date", "2026-02-30", "False"),
        ("no flag", "2026-01-01", None),
    ]
    book = spark.createDataFrame(rows, "loan_account_no string, label_determination_date string, label_is_mature string")
    got = {r["loan_account_no"]: (r["is_mature"], r["stored_flag"], r["flag_agrees"]) for r in maturity_as_of(book, dt.date(2026, 6, 4)).collect()}
    assert got == {
        "on the day": (True, True, True),
        "day after": (False, True, False),
        "stale flag": (True, False, False),
        "no date": (False, False, True),
        "bad date": (False, False, True),
        "no flag": (True, None, False),
    }
