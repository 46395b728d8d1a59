"""Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Fixed patterns give the base spans. A character-level LSTM with a CRF adds spans in looser spellings
(``name (at) host (dot) com``, ``10[.]0[.]0[.]1``, phone numbers as written inside a country); a loose check per
kind, such as the number of digits, keeps ordinary text out. The network learns from the spans that the patterns find in a bounded sample of documents and
from the same spans respelt. It reads every text in overlapping windows; the windows' spans are joined
and the set with the highest total score that doesn't overlap is kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import few_rows_at_a_time, table, written
from lendwatch.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind number, start, end

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits can only match from its first digit on, which the look-behind says; it keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE_EMAIL = re.compile(r"(?<![a-z0-9._%+-])[a-z0-9._%+-]+ ?(?:@|[(\[]at[)\]]) ?[a-z0-9-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[a-z0-9-]+)+", re.I)
LOOSE_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
LOOSE_CARD = re.compile(r"(?<![0-9])[0-9]{4}(?:[./ -][0-9]{4}){3}(?![0-9])")
#: What may stand between the parts of an IP address, and what phone numbers look like and what they don't.
GAP = re.compile(r" ?[(\[{]?(?:\.|dot)[)\]}]? ?", re.I)
PHONE_LIKE = re.compile(r"[0-9]+(?:[ ./()-]{1,3}[0-9]+){1,6}")
NO_PHONE = re.compile(
    r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"  # dates
    r"|^[0-9]+\.[0-9]+$|^97[89][ -]"  # decimal numbers and book numbers
)
#: Digits in each group, and what stands between groups; a bracket means one around the first group.
PHONE_FORMS = (
    ((3, 3, 4), "("), ((3, 3, 4), "-"), ((3, 3, 4), "."), ((2, 2, 2, 2, 2), " "), ((2, 2, 2, 2, 2), "."),
    ((3, 7), " "), ((4, 6), "/"), ((3, 3, 3), " "), ((3, 2, 2, 2), " "), ((2, 3, 2, 2), " "),
)

WINDOW, OVERLAP = 384, 48


def luhn(digits: str) -> bool:
    total = 0
    for i, char in enumerate(reversed(digits)):
        value = ord(char) - 48
        total += value if i % 2 == 0 else value * 2 - 9 * (value > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches per kind; matches that fail their kind's check are dropped."""
    spans: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if 16 <= len(m.group()) <= 37 and 16 <= len(d := _digits(m.group())) <= 19 and luhn(d):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m.group())) <= 15:
            spans.append((3, *m.span()))
    return spans


def snap(kind: int, text: str, start: int, end: int) -> tuple[int, int] | None:
    """The span that the network means, with whole numbers and names; None if it fails a loose check of its kind."""
    pattern = (LOOSE_EMAIL, None, LOOSE_CARD, LOOSE_PHONE)[kind]
    if pattern is not None:
        for found in pattern.finditer(text, max(0, start - 32), end + 32):
            if found.start() < end and start < found.end() and (kind != 2 or luhn(_digits(found.group()))):
                return found.span()
    if kind == 0:
        return None
    # The network may miss the first or last characters of a number.
    while start < end and not "0" <= text[start] <= "9":
        start += 1
    while start < end and not "0" <= text[end - 1] <= "9":
        end -= 1
    if start == end:
        return None
    while start and "0" <= text[start - 1] <= "9":
        start -= 1
    while end < len(text) and "0" <= text[end] <= "9":
        end += 1
    inside = text[start:end]
    count = len(_digits(inside))
    if kind == 1:
        parts = GAP.split(inside)
        good = len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 and int(p) <= 255 for p in parts)
    elif kind == 2:
        good = 16 <= count <= 19 and luhn(_digits(inside))
    else:
        good = 9 <= count <= 15 and PHONE_LIKE.fullmatch(inside) is not None and NO_PHONE.search(inside) is None
    return (start, end) if good else None


def respell(kind: int, text: str, pick: int) -> str:
    """A looser spelling of a span, for training."""
    if kind == 0:
        at, dot = (("(at)", "(dot)"), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", "."))[pick % 4]
        name, _, host = text.partition("@")
        return name + at + host.replace(".", dot)
    if kind == 1:
        return text.replace(".", ("[.]", "(.)", "[dot]", " . ", "(dot)", " dot ")[pick % 6])
    digits = _digits(text)
    if kind == 2 and len(digits) == 16:
        return "./- "[pick % 4].join(digits[i : i + 4] for i in range(0, 16, 4))
    if kind == 3 and len(digits) >= 10:
        groups, gap = PHONE_FORMS[pick % len(PHONE_FORMS)]
        d = digits[-sum(groups) :]
        if gap == "(":
            return f"({d[:3]}){' ' * (pick % 2)}{d[3:6]}-{d[6:]}"
        ends = np.cumsum(groups)
        return gap.join(d[e - n : e] for n, e in zip(groups, ends))
    return text


def plain_number(rng: np.random.Generator) -> str:
    """An amount or other number that is no personal data, for training. Dates are left to ``snap``."""
    d = "".join(map(str, rng.integers(0, 10, 10)))
    forms = (f"{d[:2]},{d[2:5]},{d[5:8]}.{d[8:]}", f"{d[:3]} {d[3:6]}", f"{d[0]}.{d[1:9]}", d)
    return forms[int(rng.integers(len(forms)))]


def examples(texts: list[str], size: int = 80, most: int = 6000, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and tags around labelled spans, most of them respelt, and some without spans."""
    rng = np.random.default_rng(seed)
    xs, ys = [], []

    def add(before: str, inside: str, after: str, kind: int) -> None:
        lead = int(rng.integers(8, size - 40))
        before = before[-lead:]
        text = (before + inside + after)[:size]
        tags = np.zeros(size, np.int64)
        tags[len(before) : len(before) + len(inside)] = kind
        xs.append(np.pad(encode(text), (0, size - len(text))))
        ys.append(tags)

    def elsewhere(before: str, after: str) -> tuple[str, str]:
        """A place between two words of any text, so that the network doesn't learn the few places by heart."""
        text = texts[int(rng.integers(len(texts)))]
        at = text.find(" ", int(rng.integers(len(text))))
        near = text[max(0, at - size) : at + size]
        return (before, after) if at < 0 or re.search("[0-9@]", near) else (text[max(0, at - size) : at + 1], text[at : at + size])

    # Few texts are used again, with other spellings.
    for text in texts * max(1, min(20, 2000 // max(1, len(texts)))):
        spans = base_spans(text)
        for kind, start, end in spans[:8]:
            inside, before, after = text[start:end], text[max(0, start - size) : start], text[end : end + size]
            add(before, inside, after, kind + 1)
            before, after = elsewhere(before, after)
            add(before, inside, after, kind + 1)
            for _ in range(1 if kind == 0 else 2):
                add(before, respell(kind, inside, int(rng.integers(60))), after, kind + 1)
            if rng.random() < 0.5:
                add(before, plain_number(rng), after, 0)
        if len(text) > size and not spans:
            at = int(rng.integers(0, len(text) - size))
            add("", "", text[at : at + size], 0)
        if len(xs) >= most:
            break
    return np.array(xs, np.uint8).reshape(-1, size), np.array(ys, np.int64).reshape(-1, size)


def train(docs: DataFrame, sample: int = 3000) -> Tagger:
    """Fit the network on the texts of at most ``sample`` documents that hold an at sign or a long number.

    The sample takes texts of up to 20,000 characters with the lowest hashes of doc_id and text, so it doesn't depend
    on the partitioning. Hashes are compared first, and then only the sample's texts are fetched.
    """
    hashed = docs.where(F.length("text").between(1, 20_000) & F.col("text").rlike("@|[0-9]{3}")).select("text", F.xxhash64("doc_id", "text").alias("h"))
    lowest = [r["h"] for r in hashed.select("h").orderBy("h").limit(sample).collect()]
    rows = sorted(hashed.where(F.col("h") <= lowest[-1]).dropDuplicates(["h"]).collect(), key=lambda r: r["h"]) if lowest else []
    x, y = examples([r["text"] for r in rows])
    tagger = Tagger(len(KINDS) + 1)
    if len(x):
        tagger.fit(x, y)
    else:
        tagger.top["b"][0] = 100.0  # nothing to learn from: the base spans stand alone
    return tagger


def reconcile(spans: list[tuple[int, int, int, float]]) -> list[Span]:
    """Join same-kind spans that overlap between windows, then choose the best-scoring set without overlaps."""
    joined: list[tuple[int, int, int, float]] = []
    for kind, start, end, score in sorted(spans):
        if joined and joined[-1][0] == kind and start < joined[-1][2]:
            _, first, last, best = joined[-1]
            joined[-1] = (kind, first, max(last, end), max(best, score))
        else:
            joined.append((kind, start, end, score))
    joined.sort(key=lambda s: (s[2], s[1]))
    ends = np.array([s[2] for s in joined])
    totals, takes = [0.0], []
    for _, start, _, score in joined:
        before = int(np.searchsorted(ends, start, "right"))
        before = min(before, len(takes))
        take = totals[before] + score
        takes.append((take > totals[-1], before))
        totals.append(max(take, totals[-1]))
    out, i = [], len(joined)
    while i:
        take, before = takes[i - 1]
        if take:
            out.append(joined[i - 1][:3])
        i = before if take else i - 1
    return out[::-1]


def tagged_spans(tagger: Tagger, texts: list[str], batch: int = 1024) -> list[list[Span]]:
    """The network's spans of each text, over all of it."""
    step = WINDOW - OVERLAP
    codes = [encode(t) for t in texts]
    counts = [max(1, -(-(len(c) - OVERLAP) // step)) if len(c) else 0 for c in codes]
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.concatenate([np.arange(n) for n in counts] or [np.arange(0)])
    lengths = np.array([min(WINDOW, len(codes[o]) - n * step) for o, n in zip(owner, number)], np.int64)
    found: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    order = np.argsort(lengths, kind="stable")  # windows of like length together: little padding
    for first in range(0, len(order), batch):
        chosen = order[first : first + batch]
        x = np.zeros((len(chosen), int(lengths[chosen].max())), np.uint8)
        for row, k in enumerate(chosen):
            at = number[k] * step
            x[row, : lengths[k]] = codes[owner[k]][at : at + lengths[k]]
        busy, tags, scores = tagger.decode(np.ascontiguousarray(x.T))
        for column, row in enumerate(busy):
            k = chosen[row]
            path = tags[: lengths[k], column]
            if not path.any():
                continue
            cuts = np.flatnonzero(np.diff(path)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(path)]):
                if path[a]:
                    score = float((scores[a:b, column, path[a]] - scores[a:b, column, 0]).sum())
                    at = int(number[k] * step)
                    found[owner[k]].append((int(path[a]) - 1, at + int(a), at + int(b), score))
    return [reconcile(f) for f in found]


def text_blocks(texts: list[str], most: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in order, in blocks of about ``most`` characters; a longer text is in a block whole."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def personal_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """(base spans, all spans) of each text, sorted by kind and start. Memory doesn't grow with their number."""
    out = []
    for text, more in ((t, m) for block in text_blocks(texts) for t, m in zip(block, tagged_spans(tagger, block))):
        base = sorted(base_spans(text))
        added = []
        for kind, start, end in more:
            # The network finds numbers better than it tells their kinds apart; the checks do that.
            kinds = (kind, *(k for k in (1, 2, 3) if kind and k != kind))
            place = next(((k, *found) for k in kinds if (found := snap(k, text, start, end))), None)
            if place and not any(place[1] < e and s < place[2] for _, s, e in base + added):
                added.append(place)
        out.append((base, sorted(base + added)))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def find_personal(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Counts per kind, a digest of the base spans and all spans of every document.

    Offsets are code points, ends exclusive. Null and empty texts have no spans. One row per input row;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                results = personal_spans(shared.value, [t or "" for t in batch.column(1).to_pylist()])
                counts = [[sum(s[0] == k for s in base) for base, _ in results] for k in range(len(KINDS))]
                digests = [hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in results]
                columns = [batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()), pa.array([_written(every) for _, every in results], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out.append(text[at:start] + f"<{KINDS[kind]}>")
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """The documents with personal data masked in ``text``; every row and column stays, null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train(docs))

    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 250):  # few texts at a time are Python strings
                batch = whole.slice(at, 250)
                texts = batch.column(place).to_pylist()
                found = personal_spans(shared.value, [t or "" for t in texts])
                masked = [None if t is None else mask(t, every) for t, (_, every) in zip(texts, found)]
                field = batch.schema.field(place)
                yield batch.set_column(place, field, pa.array(masked, field.type))

    with few_rows_at_a_time(docs.sparkSession):
        return written(docs.mapInArrow(run, docs.schema), "masked-documents")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal(table(spark, data_dir, "documents"))
