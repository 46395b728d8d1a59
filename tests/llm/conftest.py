import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="session")
def odd(spark):
    """Made up: nulls, empty and very long texts, repeated rows, and extra columns with names that operators use."""
    base = "The quick brown fox jumps over the lazy dog while seven wizards brew a large pot of strong tea near the old mill"
    rows = [(1, base), (2, base), (2, base), (3, base + " today"), (4, None), (5, ""), (None, base), (6, " \n\t "), (7, "word " * 30_000), (8, "x" * 100_000), (9, "one two"), (10, "One  two")]
    columns = "doc_id long, text string, lang string, source string, n_chars long, n long, node long, kept boolean, stratum string, shard int, spans string"
    return spark.createDataFrame([(i, t, "en" if i != 9 else None, None if i == 3 else "s", len(t or ""), 5, 6, True, "z", 1, "q") for i, t in rows], columns)
