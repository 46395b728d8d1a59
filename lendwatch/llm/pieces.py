"""Encode text with a merge-type SentencePiece model, exactly, by backtracking; and decode it.

A run of pieces is what the merges give exactly when every two neighbours, put side by side and
merged again, stay apart. So the encoder takes the longest piece at each position (found by one
Aho-Corasick pass), checks it against its left neighbour, falls back to shorter pieces, and steps
back when none fits. A bit field of failed positions keeps it from trying a position twice, which
makes the work linear in the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import table

SPACE = "▁"
PUNCTUATION = ",.;:!?|\"$%&*#"
MODEL_FILE = "piece_bpe_32k.model"


def stay_apart(pairs: dict[tuple[int, int], int], split: list[tuple[int, int]], left: int, right: int) -> bool:
    """Whether merging the characters of both pieces again leaves this boundary in place."""
    limit = 1 << 60
    while True:
        merged = pairs.get((left, right))
        if merged is not None and merged < limit:
            return False
        # Undo the later of the two merges that touch the boundary; on equal ranks the left one came first.
        if left > right:
            limit, inner = left, split[left][1]
            if inner != left:
                left = inner
                continue
            limit, inner = right + 1, split[right][0]
            if inner == right:
                return True
            right = inner
        else:
            limit, inner = right + 1, split[right][0]
            if inner != right:
                right = inner
                continue
            limit, inner = left, split[left][1]
            if inner == left:
                return True
            left = inner


class Neighbours(dict):
    """Remembers for pairs of pieces whether they stay apart; emptied when full."""

    def __init__(self, pairs: dict[tuple[int, int], int], split: list[tuple[int, int]]):
        super().__init__()
        self.pairs, self.split = pairs, split

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= 300_000:
            self.clear()
        found = self[pair] = stay_apart(self.pairs, self.split, *pair)
        return found


class PieceCoder:
    """Encoder and decoder of one model. Picklable; the model file is read where it is built."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.bos, self.eos = sp.bos_id(), sp.eos_id()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(size)]
        byte = [sp.is_byte(i) for i in range(size)]
        names = [sp.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if byte[i]}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces for unknown characters")
        self.surface = [b"" if special[i] else bytes([int(p[3:5], 16)]) if byte[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        usable = [i for i in range(size) if not special[i] and not byte[i]]
        # Ranks follow the merges: single characters first, then better scores first.
        usable.sort(key=lambda i: (len(names[i]) > 1, -sp.get_score(i), i))
        self.ids = usable
        self.texts = [names[i] for i in usable]
        self.lengths = [len(t) for t in self.texts]
        rank = {t: r for r, t in enumerate(self.texts)}
        self.pairs: dict[tuple[int, int], int] = {}
        self.split = [(r, r) for r in range(len(usable))]
        self.shorter = [-1] * len(usable)
        reachable = set(range(sum(n == 1 for n in self.lengths)))
        for r, text in enumerate(self.texts):
            if len(text) == 1:
                continue
            for cut in range(1, len(text)):
                left, right = rank.get(text[:cut], -1), rank.get(text[cut:], -1)
                if left in reachable and right in reachable and left < r and right < r and stay_apart(self.pairs, self.split, left, right):
                    self.pairs[left, right] = r
                    self.split[r] = (left, right)
                    reachable.add(r)
                    break
        self.automaton = ahocorasick.Automaton()
        for r in reachable:
            text = self.texts[r]
            self.automaton.add_word(text, r)
            self.shorter[r] = next((rank[text[:n]] for n in range(len(text) - 1, 0, -1) if rank.get(text[:n], -1) in reachable), -1)
        self.automaton.make_automaton()
        self.words_apart = not any(SPACE in t.lstrip(SPACE) or "\n" in t for t in self.texts)
        self.parts = self._independent_parts()
        self.coded = [i.to_bytes(4, "little") for i in self.ids]
        self.known: dict[str, bytes] = {}
        self.reach = [n - 1 for n in self.lengths]
        self.apart = Neighbours(self.pairs, self.split)

    def _independent_parts(self) -> re.Pattern:
        """A pattern that cuts text where no piece reaches across, so that each part can be encoded alone.

        Words come without the punctuation after them, and so repeat more often.
        """
        if not self.words_apart:
            return re.compile("(?s).+")
        joined = {t[i - 1] for t in self.texts for i in range(1, len(t)) if t[i] in PUNCTUATION}
        letter = f"[^\\W\\d_{re.escape(''.join(sorted(joined)))}]"
        return re.compile(f"{SPACE}*{letter}+(?=[{SPACE}\n{re.escape(PUNCTUATION)}]|\\Z)|{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "apart": None, "parts": self.parts.pattern}

    def __setstate__(self, state):
        self.__dict__.update(state, parts=re.compile(state["parts"]), apart=Neighbours(state["pairs"], state["split"]))

    def _known_run(self, longest: list[int], start: int, end: int) -> list[int]:
        """Pieces of the characters from ``start`` to ``end``, each of which is a piece itself."""
        lengths, shorter, apart = self.lengths, self.shorter, self.apart
        failed = bytearray(end - start + 1)
        out: list[int] = []
        at, piece, last = start, longest[start], -1
        while at < end:
            while piece >= 0:
                stop = at + lengths[piece]
                if stop <= end and not failed[stop - start] and (last < 0 or apart[last, piece]):
                    break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                last, at = piece, stop
                piece = longest[at] if at < end else -1
            else:
                failed[at - start] = 1
                piece = out.pop()
                at -= lengths[piece]
                last = out[-1] if out else -1
        return out

    def _part(self, text: str) -> bytes:
        coded = self.coded.__getitem__
        # First the longest matches alone: if they cover the text and all neighbours stay apart, they are the answer.
        pieces = [piece for _, piece in self.automaton.iter_long(text)]
        if sum(map(self.lengths.__getitem__, pieces)) == len(text) and all(map(self.apart.__getitem__, zip(pieces, pieces[1:]))):
            return b"".join(map(coded, pieces))
        longest = [-1] * len(text)
        reach = self.reach
        for last, piece in self.automaton.iter(text):  # ends only grow, so the last match from a start is its longest
            longest[last - reach[piece]] = piece
        if -1 not in longest:
            return b"".join(map(coded, self._known_run(longest, 0, len(text))))
        out: list[bytes] = []
        at = 0
        while at < len(text):
            if longest[at] < 0:
                out.extend(self.byte_ids[b].to_bytes(4, "little") for b in text[at].encode())
                at += 1
                continue
            end = longest.index(-1, at) if -1 in longest[at:] else len(text)
            out.extend(map(coded, self._known_run(longest, at, end)))
            at = end
        return b"".join(out)

    def _look_up(self, part: str) -> bytes:
        found = self.known.get(part)
        if found is None:
            found = self._part(part)
            if len(part) <= 64:
                if len(self.known) >= 200_000:
                    self.known.clear()
                self.known[part] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text between the begin and end ids, as unsigned 32-bit integers."""
        if not text:
            return np.array([self.bos, self.eos], "<u4")
        body = b"".join(map(self._look_up, self.parts.findall(SPACE + text.replace(" ", SPACE))))
        return np.concatenate([np.array([self.bos], "<u4"), np.frombuffer(body, "<u4"), np.array([self.eos], "<u4")])

    def count(self, text: str) -> int:
        """Tokens of a stretch of a longer text, without the begin and end ids and the added first space."""
        return sum(map(len, map(self._look_up, self.parts.findall(text.replace(" ", SPACE))))) // 4

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids: marks become spaces, the added first space goes, bytes join to characters."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return (data[1:] if data[:1] == b" " else data).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_path: str, with_ids: bool = True) -> DataFrame:
    """Tokenize every text; returns doc_id, n_tokens, ids (if asked for), and digests of the ids and the decoded text.

    A null text counts as empty and gives the begin and end ids. Other columns are ignored, repeated
    rows stay repeated, an empty table gives an empty table.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(PieceCoder(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 250):  # few texts at a time are Python strings
                batch = whole.slice(at, 250)
                counts, digests, decoded, kept = [], [], [], []
                for text in batch.column(1).to_pylist():
                    ids = coder.encode(text or "")
                    counts.append(len(ids))
                    digests.append(hashlib.sha256(ids).hexdigest())
                    decoded.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
                    if with_ids:
                        kept.append(ids.astype("i4"))
                columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of every document. The model defaults to the one in ``TOKENIZER_DIR``."""
    return encode_documents(table(spark, data_dir, "documents"), model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), with_ids=False)
