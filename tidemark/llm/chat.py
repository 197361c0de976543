"""Chat formatting from event logs.

A log holds what happened to a conversation's messages, in sequence: ``message`` starts
one, ``delta`` adds streamed text to it, ``edit`` replaces its text and ``regenerate``
clears it for the deltas that follow.  Tasks read sorted events and fold them into final
messages, holding one message at a time, and write each as a turn of the template

    ### role
    text</turn>

Control strings inside a role or text are escaped with a backslash, which
:func:`read_turn` takes back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
_CONTROL = re.compile(r"\\|### |</turn>")
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """``text`` with a backslash before each backslash and control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn, and where its text begins and ends in it."""
    head = START + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return head + body + END + "\n", len(head), len(head) + len(body)


def _unescaped(text: str, mark: str, at: int) -> int:
    """The first ``mark`` from ``at`` on that no backslash escapes."""
    while True:
        found = text.index(mark, at)
        before = found
        while before > at and text[before - 1] == "\\":
            before -= 1
        if (found - before) % 2 == 0:
            return found
        at = found + len(mark)


def read_turn(turn: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    if not turn.startswith(START):
        raise ValueError(f"not a turn: {turn[:40]!r}")
    line = _unescaped(turn, "\n", len(START))
    end = _unescaped(turn, END, line + 1)
    return unescape(turn[len(START) : line]), unescape(turn[line + 1 : end])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(begin, 1000).columns))


def _packed(rows: Iterator[tuple], schema: pa.Schema, most_chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, closed when their strings reach ``most_chars``."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 50 + sum(len(x) for x in row if isinstance(x, str))
        if chars >= most_chars:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)
            held, chars = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)


_TURNS = pa.schema([("conv_id", pa.int64()), ("message", pa.int64()), ("part", pa.int64()), ("turn", pa.string()), ("loss_from", pa.int64()), ("loss_to", pa.int64())])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Final messages of sorted events: (conversation, message, part, role, text)."""
    at, role, text, part = None, None, [], 0
    for conv, message, op, r, t in _rows(batches):
        if op == "message" or (conv, message) != at:
            if at is not None:
                yield (*at, part, role, "".join(text))
            part = part + 1 if (conv, message) == at else 0
            at, role, text = (conv, message), r or "", []
        elif op in ("edit", "regenerate"):
            text = []
        text.append(t or "")
    if at is not None:
        yield (*at, part, role, "".join(text))


def format_events(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per final message, its ``turn`` ready to be joined in order of (message, part).

    ``events``: ``conv_id``, ``message`` (the message's place), ``seq``, ``op``, ``role``,
    ``text``.  ``loss_from`` and ``loss_to`` bound the text a model learns from, in the turns
    of the role ``learn_from``; else they are null.  Events are dealt out by ranges of
    (conversation, message), so a long conversation is spread over tasks.  Nulls: an empty
    text or role; a null conversation or place is one like any other and comes first.
    Events of one message with equal ``seq`` go by op, role and text; each ``message``
    event yields a turn of its own, so repeated rows give repeated turns.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for conv, message, part, role, text in _fold(batches):
                turn, begin, end = format_turn(role, text)
                yield conv, message, part, turn, *((begin, end) if role == learn_from else (None, None))

        return _packed(turns(), _TURNS)

    order = ["conv_id", "message", "seq", F.when(F.col("op") == "message", 0).otherwise(1), "op", "role", "text"]
    rows = events.repartitionByRange("conv_id", "message").sortWithinPartitions(*order)
    return rows.select("conv_id", "message", "op", "role", "text").mapInArrow(write, "conv_id long, message long, part long, turn string, loss_from long, loss_to long")


def messages_as_events(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Events of a log in which each row is a whole message."""
    column = lambda name, kind: F.col(name).cast(kind)
    return rows.select(column(conv_id, "long").alias("conv_id"), column(turn, "long").alias("message"), column(turn, "long").alias("seq"), F.lit("message").alias("op"), column(role, "string").alias("role"), column(text, "string").alias("text"))


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def digest(turns: DataFrame) -> DataFrame:
    """Per conversation what its formatted turns say when read back.

    ``turns_sha256`` is over role, line break, text, line break of each turn;
    ``loss_chars`` and ``loss_sha256`` over the text under the loss mask;
    ``formatted_chars`` counts the template too.  A task reads a conversation's turns one
    after the other and keeps running digests only.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            at, begun = None, False
            for conv, turn, begin, end in _rows(batches):
                if not begun or conv != at:
                    if begun:
                        yield at, n, every.hexdigest(), chars, loss.hexdigest(), size
                    at, begun, n, chars, size, every, loss = conv, True, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, text = read_turn(turn)
                every.update(f"{role}\n{text}\n".encode())
                n, size = n + 1, size + len(turn)
                if begin is not None:
                    learned = unescape(turn[begin:end])
                    loss.update(learned.encode())
                    chars += len(learned)
            if begun:
                yield at, n, every.hexdigest(), chars, loss.hexdigest(), size

        return _packed(conversations(), _DIGESTS)

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "message", "part")
    return rows.select("conv_id", "turn", "loss_from", "loss_to").mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
