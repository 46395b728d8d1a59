"""Align the tokens of two tokenizers over the same bytes, and find which tokens go together in the corpus.

Both tokenizers cut the same bytes, so a token is known by where it ends. The shorter list of ends drives
a galloping search (steps that double, then a binary search) into the longer one. Ends found in both
cut the text into groups, and the difference between two ranks is the range of tokens that one overlaps.

How often two tokens overlap in the whole corpus needs a second step. Documents are gathered in blocks;
a block has each pair of tokens once, so what is shuffled by pair grows with blocks, not with tokens.
The totals return to their blocks, which hold their documents' overlaps as short packed numbers.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import shuffle_width, table, written

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster splitter overflows its stack on a run of over a million blanks, so long texts take the other one.
LONG_TEXT = 400_000
BLOCK_CHARS = 8_000_000
PAIR = 32  # a pair of ids is a << PAIR | b


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TwoTokenizers:
    """Token ids of a text by both tokenizers, without special tokens, and each token's bytes."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.slow = tokenizers.Tokenizer.from_str(byte_json)
        self.slow.encode_special_tokens = True
        names, model = byte_names(), json.loads(byte_json)["model"]
        special = {t["id"] for t in json.loads(byte_json)["added_tokens"]}
        entries = {i: bytes(map(names.__getitem__, t)) for t, i in model["vocab"].items() if i not in special}
        self.bytes_a = [entries.get(i, b"") for i in range(max(entries) + 1)]
        # Ids follow the merges in such vocabularies; only then may ids serve as merge ranks.
        merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        order = [model["vocab"][m] for m in merges]
        ordered = all(a < b for a, b in zip(order, order[1:]))
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={b: i for i, b in entries.items()}, special_tokens={}) if ordered else None
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        ids = range(self.pieces.get_piece_size())
        self.bytes_b = [
            bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids
        ]
        self.size_a, self.size_b = (np.array([len(x) for x in names], np.int64) for names in (self.bytes_a, self.bytes_b))
        # Ids as text, each once per sign that may follow it.
        self.written = np.array([f"{i}{sign}" for sizes, signs in ((self.size_a, ",|"), (self.size_b, ",;")) for sign in signs for i in range(len(sizes))], "S")
        if not {bytes([b]) for b in range(256)} <= set(self.bytes_a):
            raise ValueError("the byte-level vocabulary lacks a byte, so it can't write every text")

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids of a blank and the text; none if their bytes aren't just that.

        Byte-level tokens are always the text's bytes; pieces may not be, as for a text with the mark of blanks.
        """
        if not text:
            return [], []
        whole = " " + text
        a = self.fast.encode_ordinary(whole) if self.fast and len(text) < LONG_TEXT else self.slow.encode(whole, add_special_tokens=False).ids
        b = self.pieces.encode(text)
        return (a, b) if b"".join(map(self.bytes_b.__getitem__, b)) == whole.encode() else ([], [])


@lru_cache(maxsize=1)
def _tokenizers(byte_json: str, piece_model: bytes) -> TwoTokenizers:
    return TwoTokenizers(byte_json, piece_model)


def ranks(shorter: list[int], longer: list[int]) -> list[int]:
    """For each end of the shorter list, how many ends of the longer one lie before it, by galloping.

    Both lists rise strictly and have the same last end.
    """
    out, at, last = [], 0, len(longer) - 1
    add = out.append
    for end in shorter:
        other = longer[at]
        if other < end:
            at += 1
            other = longer[at]
            if other < end:
                step = 1
                while at + step < last and longer[at + step] < end:
                    at += step
                    step *= 2
                at = bisect_left(longer, end, at + 1, min(at + step, last) + 1)
                other = longer[at]
        add(at)
        if other == end:
            at += 1
    return out


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(token of a, token of b) of every overlap, and the common ends as positions in both lists."""
    swap = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swap else (ends_a, ends_b)
    before = np.array(ranks(shorter.tolist(), longer.tolist()), np.int64)
    hit = longer[before] == shorter
    # A token overlaps the other side's tokens from the one that its start lies in to the one that its end lies in.
    first = np.concatenate([[0], (before + hit)[:-1]])
    width = before - first + 1
    short = np.repeat(np.arange(len(shorter)), width)
    long = np.arange(len(short)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
    common = np.flatnonzero(hit), before[hit]
    return (long, short, common[1], common[0]) if swap else (short, long, *common)


def groups_text(coder: TwoTokenizers, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``: ids of a, then of b, up to each common end."""
    n = len(coder.size_a)
    words_a, words_b = a.copy(), b + 2 * n
    words_a[cut_a] += n
    words_b[cut_b] += len(coder.size_b)
    # A token comes after all tokens of earlier groups; within its group those of a come first.
    sizes_a, sizes_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(cut_b + 1 - sizes_b, sizes_a)] = words_a
    order[np.arange(len(b)) + np.repeat(cut_a + 1, sizes_b)] = words_b
    return coder.written[order].tobytes().translate(None, b"\0")[:-1]


def pack(numbers: np.ndarray) -> bytes:
    """Small numbers, byte by byte of the same weight and compressed."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string"


def _aligned_blocks(docs: DataFrame, byte_json: str, piece_model: bytes, with_groups: bool, block_chars: int) -> DataFrame:
    """A row per document with its packed overlaps, and a row per block with the block's pairs and their counts."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_json, piece_model))
    schema = f"block long, {ALIGNED}, links binary, pairs array<long>, counts array<long>"
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizers(*shared.value)
        block = TaskContext.get().partitionId() << 32
        held, links, chars = [], [], 0

        def close() -> pa.RecordBatch:
            sizes = [len(x) for x in links]
            index, pairs = pd.factorize(np.concatenate(links))
            counts = np.bincount(index, minlength=len(pairs))
            order = np.argsort(-counts, kind="stable")  # frequent pairs get small numbers, which pack well
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            packed = [pack(x) if len(x) else None for x in np.split(place[index], np.cumsum(sizes)[:-1])]
            columns = [*map(list, zip(*held)), packed]
            values = [[block] * (len(held) + 1), *[c + [None] for c in columns], [None] * len(held) + [pairs[order]], [None] * len(held) + [counts[order]]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

        types = [pa.int64()] * 6 + [pa.string()] * 2 + [pa.binary()] + [pa.list_(pa.int64())] * 2
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                a, b = (np.array(array("q", x)) for x in coder.encode(text))
                groups, found, cuts = b"", np.empty(0, np.int64), 0
                if len(a):
                    i, j, cut_a, cut_b = overlaps(np.cumsum(coder.size_a[a]), np.cumsum(coder.size_b[b]))
                    groups, found, cuts = groups_text(coder, a, b, cut_a, cut_b), a[i] << PAIR | b[j], len(cut_a)
                digest = hashlib.sha256(groups).hexdigest() if groups else ""
                held.append((doc_id, len(a), len(b), cuts, len(found), groups.decode() if with_groups else None, digest))
                links.append(found)
                chars += len(text) + 100
                if chars > block_chars:
                    yield close()
                    block, held, links, chars = block + 1, [], [], 0
        if held:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pair_totals(blocks: DataFrame) -> DataFrame:
    """(pair, total, best): overlaps of the two tokens in the corpus, and whether no other first token beats that for the second."""
    pairs = blocks.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "counts")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("total"))
    # One group holds the partners of one token, so at most the other vocabulary.
    return pairs.withColumn("best", F.expr(f"total = max(total) over (partition by pair & {(1 << PAIR) - 1})"))


def align_documents(docs: DataFrame, byte_json: str, piece_model: bytes, with_groups: bool = True, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Align both tokenizers on every text; ``byte_json`` and ``piece_model`` are the contents of their files.

    Per input row: tokens of each side, groups between common ends, overlaps of tokens (links), how many links
    join the second token with its most frequent partner in the corpus (ties included), the sum of the links'
    corpus-wide counts, the groups as text (if asked for) and their digest. Null and empty texts, and those that
    a tokenizer doesn't return byte by byte, have no tokens: zeros and an empty digest. Rows may repeat or lack
    a doc_id; other columns are ignored; an empty table gives an empty table.
    """
    blocks = written(_aligned_blocks(docs, byte_json, piece_model, with_groups, block_chars), "aligned-blocks")
    asked = blocks.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair"))
    scores = asked.join(pair_totals(blocks), "pair").select("block", "place", "total", "best")
    rows = blocks.where("pairs is null").drop("pairs", "counts").unionByName(scores, allowMissingColumns=True)
    names = [f.split(" ")[0] for f in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of each block its scores come first, in the order of their places; its documents follow.
        block, parts, total, best = None, [], None, None
        for batch in batches:
            ids = batch["block"].to_numpy()
            scored = batch["total"].is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((ids[1:] != ids[:-1]) | (scored[1:] != scored[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(ids)]):
                part = batch.slice(start, end - start)
                if scored[start]:
                    if ids[start] != block:
                        block, parts = ids[start], []
                    parts.append((part["total"].to_numpy(), part["best"].to_numpy(zero_copy_only=False)))
                    total = None
                    continue
                if total is None and parts:
                    total, best = (np.concatenate(x) for x in zip(*parts))
                links = [unpack(x) if x else [] for x in part["links"].to_pylist()]
                sums = [int(total[x].sum()) if len(x) else 0 for x in links]
                hits = [int(best[x].sum()) if len(x) else 0 for x in links]
                yield pa.RecordBatch.from_arrays([*[part[n] for n in names], pa.array(hits, pa.int64()), pa.array(sums, pa.int64())], [*names, "n_best", "count_sum"])

    dealt = rows.repartition(shuffle_width(docs.sparkSession), "block").sortWithinPartitions("block", F.col("place").asc_nulls_last())
    out = dealt.mapInArrow(run, f"{ALIGNED}, n_best long, count_sum long")
    return out if with_groups else out.drop("groups")


def tokenizer_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment of all documents between a byte-level and a piece tokenizer; their folder defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return align_documents(table(spark, data_dir, "documents"), a.read(), b.read(), with_groups=False)
