"""Numbers and categories counted in one pass. All rows here are made up."""

from collections import Counter

from lendwatch.operators import drift as D


def test_one_pass_counts_what_two_passes_count(spark):
    rows = [(1.0, 3, "a", None), (1.0, None, None, "MISSING"), (float("nan"), 3, "MISSING", None), (-0.0, 4, "", "b"), (0.0, 4, "", "b")]
    ref = spark.createDataFrame(rows, "x double, k int, c string, d string")
    cur = spark.createDataFrame([*rows[:3], rows[0]], ref.schema).drop("d")
    numeric, categorical = ["x", "k"], ["c", "d"]
    mixed = D.mixed_side_counts(ref, cur, numeric, categorical)

    def counted(df):
        return Counter(map(tuple, df.select("side", "feature", "value", "n").collect()))

    assert counted(D.numbers_of(mixed)) == counted(D.numeric_side_counts(ref, cur, numeric))
    for label in ("MISSING", None):
        assert counted(D.texts_of(mixed, categorical, label)) == counted(D.category_side_counts(ref, cur, categorical, label))
    # Both tables come from one read of each side.
    assert mixed._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
