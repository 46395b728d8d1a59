"""All stages of the corpus pipeline over one small made-up table with odd rows."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_one_clean_copy(spark, tmp_path):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("ba", "de", "ki", "lo", "mu") for b in ("ra", "ne", "ti", "so") for c in ("n", "l", "s", "m")]
    prose = ["\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(9)) for _ in range(8)]
    leak = " ".join(rng.choices(words, k=40))
    rows = [
        (1, prose[0]), (2, prose[0]), (2, prose[0]), (None, prose[0]),  # copies, with repeated and null ids
        (3, prose[1]), (3, prose[2]), (4, prose[2] + " And so on."),  # one id with two texts
        (None, prose[3]), (None, prose[3]),  # copies without any id
        (5, prose[4] + " " + leak), (None, prose[5] + " " + leak),  # a benchmark text
        (6, prose[6] + " Write to jo.doe@example.org today."),
        (7, None), (8, ""), (9, "too short"), (10, "spam " * 500),
    ]
    columns = "doc_id long, text string, lang string, source string, n_chars long, n long, node long, kept boolean"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 2, False) for i, t in rows], columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak), (None, "x"), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0), (10, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = seen[name] = spark.read.parquet(str(tmp_path / name))
    ids = {name: sorted((r["doc_id"] or 0 for r in df.select("doc_id").collect())) for name, df in seen.items()}
    assert ids["quality rules"] == [0, 0, 0, 0, 1, 2, 2, 3, 3, 4, 5, 6]
    assert ids["near duplicates"] == [0, 0, 1, 3, 3, 5, 6]
    assert ids["benchmark decontamination"] == ids["personal data"] == ids["tokens"] == [0, 1, 3, 3, 6]
    (masked,) = seen["personal data"].where("doc_id = 6").collect()
    assert "Write to <email> today." in masked["text"] and masked["node"] == 2
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 5
