"""Format conversations as training windows within a token budget, and read them back.

Running sums of the turns' tokens choose the windows, which begin and end between turns. The sums are what the
tokenizer gives for the window as it is written. Each window keeps the conversation's system turn and repeats a
limited part of the turns before it as context. Only assistant texts count for the loss, and a repeated one is
masked, so each is learnt from exactly once.

A turn is written as ``<s>role``, a line end, the text and ``</s>``. A backslash goes into every control string
that a text holds itself, and one more into those that have backslashes there already, so reading back is exact.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendwatch.llm.common import shuffle_width
from lendwatch.llm.pieces import MODEL_FILE, SPACE, PieceCoder

CONTROL = r"/?s>|/?INST\]|</?SYS>>"
PLAIN = re.compile(rf"([<\[])(\\*)({CONTROL})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)({CONTROL})")
TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.S)


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class Turn(NamedTuple):
    """A turn as written. ``inner`` counts its tokens between the role and the last word, which may join a neighbour's."""

    role: str
    head: str
    body: str
    inner: int
    last: str


def _cut(body: str) -> int:
    """Where the last word of a line end and ``body`` begins, with the white space before it."""
    text = f"\n{body}"
    line = text.rfind("\n") + 1
    return max(line, len(text[: text.rfind(" ") + 1].rstrip(" " + SPACE)))


def inner_tokens(coder: PieceCoder, text: str) -> int:
    """Tokens of a turn's text and the line end before it, without the last word."""
    body = escape(text)
    return coder.count(f"\n{body}"[: _cut(body)])


def make_turn(role: str, text: str, inner: int) -> Turn:
    body = escape(text)
    return Turn(role, f"<s>{_role_out(role)}", body, inner, f"\n{body}</s>"[_cut(body) :])


def added_tokens(coder: PieceCoder, before: Turn | None, turn: Turn) -> int:
    """By how many tokens a window grows with ``turn`` after ``before``; the first one brings the begin and end ids."""
    joint = coder.count(before.last + turn.head) - coder.count(before.last) if before else 2 + coder.count(" " + turn.head)
    return joint + turn.inner + coder.count(turn.last)


def window_tokens(coder: PieceCoder, turns: list[Turn]) -> int:
    return sum(added_tokens(coder, before, turn) for before, turn in zip([None, *turns], turns))


@dataclass
class Window:
    """One window while it is filled: the turns repeated as context, then its own."""

    context: list[Turn] = field(default_factory=list)
    own: list[Turn] = field(default_factory=list)

    def written(self) -> tuple[str, int, list[dict[str, int]]]:
        """(text, number of context turns, spans of code points that count for the loss)."""
        parts, at, loss = [], 0, []
        for k, turn in enumerate(self.context + self.own):
            start = at + len(turn.head) + 1
            if turn.role == "assistant" and k >= len(self.context):
                loss.append({"start": start, "end": start + len(turn.body)})
            parts.append(f"{turn.head}\n{turn.body}</s>")
            at += len(parts[-1])
        return "".join(parts), len(self.context), loss


def _role_out(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def windows(coder: PieceCoder, turns: Iterator[Turn], budget: int, history: int) -> Iterator[Window]:
    """Cut one conversation. Holds one window at a time.

    A turn that is over the budget, alone or together with the system turn, gets a window of its own.
    """
    window, system, total, alone = Window(), [], 0, False
    for number, turn in enumerate(turns):
        grown = total + added_tokens(coder, window.own[-1] if window.own else None, turn)
        if window.own and (alone or grown > budget):
            yield window
            context = system
            grown = window_tokens(coder, [*system, turn])
            alone = grown > budget
            if alone:
                context, grown = [], window_tokens(coder, [turn])
            else:
                left = history
                recent: list[Turn] = []
                for old in reversed(window.own):
                    left -= window_tokens(coder, [old])
                    longer = window_tokens(coder, [*system, old, *recent, turn])
                    if left < 0 or longer > budget or old in system:
                        break
                    recent.insert(0, old)
                    grown = longer
                context = system + recent
            window = Window(context=context)
        window.own.append(turn)
        total = grown
        if number == 0 and turn.role == "system":
            system = [turn]
    if window.own:
        yield window


def format_chats(conversations: DataFrame, budget: int = 2048, history: int = 256, model_path: str | None = None) -> DataFrame:
    """Windows (conv_id, window, n_context, text, loss) of every conversation, in order within each partition.

    ``budget`` is in tokens of the model (the one in ``TOKENIZER_DIR`` by default), begin and end ids included. No
    window of several turns exceeds it.

    Needs conv_id, turn, role and text; other columns are ignored. Turns go by ``turn``, nulls first, ties by role
    and text; repeated rows stay repeated. A null text or role is empty. Rows without a conv_id form one conversation.
    Texts are tokenized where they are read. Then a conversation streams through one task, which holds no more than
    a window of it.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        coder = PieceCoder(file.read())
    if not coder.words_apart:
        raise ValueError("the model has pieces that reach across words, so turns can't be counted one by one")
    shared = conversations.sparkSession.sparkContext.broadcast(coder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [inner_tokens(shared.value, text) for text in batch.column("text").to_pylist()]
            yield batch.append_column("inner", pa.array(counts, pa.int64()))

    def turns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str, int]]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("n_context", pa.int64()), ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        ready: list[dict] = []
        for conv_id, group in _by_first(turns_of(batches)):
            for number, window in enumerate(windows(shared.value, (make_turn(*turn) for _, *turn in group), budget, history)):
                text, context, loss = window.written()
                ready.append({"conv_id": conv_id, "window": number, "n_context": context, "text": text, "loss": loss})
                if len(ready) >= 500:
                    yield pa.RecordBatch.from_pylist(ready, schema)
                    ready = []
        yield pa.RecordBatch.from_pylist(ready, schema)

    rows = conversations.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.mapInArrow(count, StructType([*rows.schema, StructField("inner", LongType())]))
    ordered = rows.repartition(shuffle_width(conversations.sparkSession), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "inner").mapInArrow(run, "conv_id long, window long, n_context long, text string, loss array<struct<start:long,end:long>>")


def _by_first(rows: Iterator[tuple]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    from itertools import groupby

    return groupby(rows, key=lambda row: row[0])


def read_chats(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns, their digest, and what the loss covers.

    ``formatted`` must come straight from ``format_chats``, whose order within partitions this relies on.
    Digests grow window by window, so a long conversation needs no more memory than a short one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, group in _by_first(rows):
            turns, chars, loss_chars = 0, 0, 0
            every, learnt = hashlib.sha256(), hashlib.sha256()
            for _, context, text, loss in group:
                chars += len(text)
                for role, body in TURN.findall(text)[context:]:
                    turns += 1
                    every.update(f"{_role_in(role)}\n{unescape(body)}\n".encode())
                for span in loss:
                    part = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(part)
                    learnt.update(part.encode())
            out.append((conv_id, turns, every.hexdigest(), loss_chars, learnt.hexdigest(), chars))
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * len(names), kinds)], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "n_context", "text", "loss").mapInArrow(run, schema)
