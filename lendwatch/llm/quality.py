"""Reject poor documents with thresholds whose false rejections are bounded by labelled examples.

Each rule is a share between 0 and 1 that is high in poor text. For each stratum (language) and rule,
the cutoff moves down from 1 as long as an exact binomial test on the labelled good documents still
proves, at the next lower cutoff, that the rule rejects at most its part of the allowed share. Testing
in that fixed order needs no correction between cutoffs; the error level is divided by the number of
strata and rules (Bonferroni). So with probability ``1 - error`` the rules take no more than ``risk``
of any stratum's good documents. The cutoff then moves up again as far as no labelled poor document
escapes by it. A stratum with too few labels keeps everything the fixed base rule keeps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch.llm.common import few_rows_at_a_time, table, window_hashes, word_hashes, written

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!"
WINDOW = 8
RULES = ("symbol_share", "capital_share", "repeat_share", "line_share")
GRID = 200
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATS = T.StructType([*[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("base_failed", T.BooleanType()), *[T.StructField(r, T.DoubleType()) for r in RULES]])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more in the text, the first occurrence included."""
    if len(words) <= window:
        return 0
    hashes = window_hashes(word_hashes(words), window)
    _, index, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[index] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_stats(text: str | None) -> tuple:
    """Counts, the base verdict and the rule shares of one text; a null text has no words."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    blanks = len(data) - len(data.translate(None, SPACES))
    chars = len(text or "") - blanks
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    duplicates = len(lines) - len(set(lines))
    capitals = len(data) - len(data.translate(None, CAPITALS))
    shares = [min(1.0, symbols / max(chars, 1)), min(1.0, capitals / max(chars, 1)), repeats / max(n, 1), duplicates / max(len(lines), 1)]
    return (n, chars, symbols, duplicates, repeats, n < 20 or 100 * repeats > 30 * n, *shares)


@F.pandas_udf(STATS)
def stats_of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in texts:
        yield pd.DataFrame([text_stats(t) for t in series], columns=STATS.names)


# Otherwise a filter on the statistics would make Spark compute them a second time.
stats_of = stats_of.asNondeterministic()


def stratum() -> F.Column:
    """The language in lower case; a null one is a stratum of its own."""
    return F.coalesce(F.lower("lang"), F.lit(""))


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """P(at most ``hits`` of ``trials``) at the given rate, exactly summed."""
    k = np.arange(hits + 1)
    logs = np.array([math.lgamma(trials + 1) - math.lgamma(i + 1) - math.lgamma(trials - i + 1) for i in k])
    return float(np.exp(logs + k * math.log(rate) + (trials - k) * math.log1p(-rate)).sum())


def safe_cutoff(counts: np.ndarray, poor: np.ndarray, risk: float, error: float) -> float:
    """A cutoff proven to reject at most ``risk`` of the good documents; 2 turns the rule off.

    ``counts[b]`` and ``poor[b]``: good and poor documents with a share over (b - 1) / GRID and up to b / GRID.
    """
    total = int(counts.sum())
    best = len(counts) - 1
    above = 0
    for step in range(len(counts) - 1, -1, -1):  # above: documents in higher steps than this one
        if above > risk * total or binomial_tail(above, total, risk) > error:
            break
        best = step
        above += int(counts[step])
    if not poor[best + 1 :].any():
        return 2.0
    while not poor[best + 1]:
        best += 1
    return best / GRID


def learn_cutoffs(stats: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum with a cutoff per rule (2: the rule is off).

    Uses every labelled document that passes the base rule. Repeated labels of a document count once,
    with the lowest quality; null labels are left out. Only counts per stratum, rule and grid step meet
    in one task, at most ``8 * 201`` rows per stratum.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    steps = F.array(*[F.struct(F.lit(i).alias("rule"), F.ceil(F.col(r) * GRID).cast("int").alias("step")) for i, r in enumerate(RULES)])
    rows = stats.where("not base_failed").join(known, "doc_id").select("stratum", "good", F.explode(steps).alias("x"))
    counts = written(rows.groupBy("stratum", "good", "x.rule", "x.step").count(), "quality-counts")
    tests = max(1, counts.select("stratum").distinct().count()) * len(RULES)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        out = {"stratum": group["stratum"].iloc[0]}
        for i, rule in enumerate(RULES):
            seen = np.zeros((2, GRID + 1), np.int64)
            own = group[group["rule"] == i]
            np.add.at(seen, (own["good"].astype(int), own["step"]), own["count"])
            out[f"max_{rule}"] = safe_cutoff(seen[1], seen[0], risk / len(RULES), error / tests)
        return pd.DataFrame([out])

    return written(counts.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"max_{r} double" for r in RULES)), "quality-cutoffs")


def verdict(stats: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false for a failed base rule or a share above its stratum's cutoff."""
    joined = stats.join(cutoffs, "stratum", "left")
    over = F.lit(False)
    for rule in RULES:
        over = over | (F.col(rule) > F.coalesce(F.col(f"max_{rule}"), F.lit(2.0)))
    return joined.withColumn("kept", ~(F.col("base_failed") | over))


def measure(docs: DataFrame) -> DataFrame:
    return written(docs.select(F.col("doc_id").cast("long"), stratum().alias("stratum"), stats_of("text").alias("s")).select("doc_id", "stratum", "s.*"), "quality-stats")


def quality_verdicts(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Word statistics and the verdict of every document.

    One row per input row (repeated rows stay); null texts have no words and fail the base rule.
    ``docs`` needs doc_id, text and lang, ``labels`` doc_id and quality; other columns are ignored.
    Without labels only the base rule decides.
    """
    stats = measure(docs)
    return verdict(stats, learn_cutoffs(stats, labels, risk, error))


def reject_poor(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The documents that pass, with their own columns.

    The statistics are stored beside the documents, so each text is measured once. Rows are judged one by one:
    null and repeated ids make no difference to the verdict. Null texts are rejected.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d")
    with few_rows_at_a_time(docs.sparkSession):
        rows = written(docs.select(columns, stratum().alias("stratum"), stats_of("text").alias("s")).select("d", F.col("d.doc_id").cast("long").alias("doc_id"), "stratum", "s.*"), "quality-documents")
    cutoffs = learn_cutoffs(rows.drop("d"), labels, risk, error)
    return verdict(rows, cutoffs).where("kept").select(*[F.col(f"d.`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts of all documents, with cutoffs learnt from the labels table."""
    return quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
