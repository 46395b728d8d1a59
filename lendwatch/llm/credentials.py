"""Find secrets in whole texts, and link the parts of multi-part credentials, with SQL expressions only.

Strong patterns report on their own: assignments to secret-like names, access identifiers, long hex runs.
Weak candidates say little alone: a 40-character key, a service address. They are joined by interval with
the other parts of the same text and reported only when complementary parts lie in the same scope: a key
near an access identifier, an address near an access identifier and a key. The join runs inside each row,
so there is no shuffle and no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import table

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "secret", "endpoint")
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    # With the least length in the pattern, short runs never leave the scanner; the matches stay the same.
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "secret": r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"""(?:https?|s3|ftp)://[^\s"'<>]+""",
}
LEAST_VALUE = 8


def _places(text: Column, kind: str) -> Column:
    """(start, kind number, end) of each match: the text between the matches gives the offsets."""
    found, gaps = F.col(f"_found_{kind}"), F.split(text, PATTERNS[kind], -1)
    number = F.lit(KINDS.index(kind))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["hit"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), number.alias("kind"), end.alias("end")))).alias("spans"))

    parts = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.when(F.size(found) > 0, F.aggregate(parts, first, step)["spans"]).otherwise(first["spans"])


def _near(span: Column, others: Column, scope: int) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"] + scope) & (span["start"] < o["end"] + scope))


def _apart(span: Column, others: Column) -> Column:
    return ~_near(span, others, 0)


def _text_of(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame, scope: int = 400) -> DataFrame:
    """Counts of strong matches, a digest of them, and all reported spans of every document.

    Offsets are code points, ends exclusive; spans are sorted by start, then kind. Null and empty texts
    have none. One row per input row; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    hits = rows.select("*", *[F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0)).alias(f"_found_{k}") for k in KINDS])
    # Assignments are cut at every match, long enough or not; then the short values are dropped.
    values = F.regexp_extract_all("text", F.lit(PATTERNS["assign"]), F.lit(2))
    hits = hits.withColumn("_values", F.when(F.size("_found_assign") > 0, values).otherwise(F.array().cast("array<string>")))
    placed = hits.select("doc_id", "_values", *[_places(F.col("text"), k).alias(k) for k in KINDS])
    long_enough = F.filter(F.zip_with("assign", "_values", lambda s, v: F.when(F.char_length(v) >= LEAST_VALUE, s)), lambda s: s.isNotNull())
    placed = placed.withColumn("assign", long_enough).withColumn("base", F.array_sort(F.concat(*BASE)))
    linked = placed.withColumn("secret", F.filter("secret", lambda s: _apart(s, F.col("base")) & _near(s, F.col("access"), scope)))
    keys = F.concat("secret", "assign")
    linked = linked.withColumn("endpoint", F.filter("endpoint", lambda s: _near(s, F.col("access"), scope) & _near(s, keys, scope)))
    return linked.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(_text_of(F.col("base")), 256).alias("base_sha256"),
        _text_of(F.array_sort(F.concat("base", "secret", "endpoint"))).alias("spans"),
    )


def credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_credentials(table(spark, data_dir, "documents"))
