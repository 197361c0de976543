"""Fields of JSON messages, read strictly.

Spark's own JSON reader accepts texts that aren't JSON and can't return a part of a message as it
was written, so messages go through Python's scanner, in Arrow batches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_SPACE = re.compile(r"[ \t\n\r]*")
_ARROW = {"string": pa.string(), "binary": pa.binary()}


def _not_json(word: str) -> None:
    raise ValueError(word)


# Whole numbers are read as floats, which takes any number of digits.
_DECODER = json.JSONDecoder(strict=False, parse_int=float, parse_constant=_not_json)


def members(text: str) -> dict[str, tuple[object, int, int]]:
    """The members of the JSON object that makes up ``text``: value, start and end of each.

    Of a repeated name the last counts.  Raises ValueError for anything but one object,
    and RecursionError if it nests deeper than Python can follow.
    """

    def skip(at: int) -> int:
        return _SPACE.match(text, at).end()

    def expect(at: int, marks: str) -> str:
        if text[at:at + 1] not in tuple(marks):
            raise ValueError(f"no {marks} at {at}")
        return text[at]

    found = {}
    at = skip(0)
    expect(at, "{")
    at = skip(at + 1)
    if text[at:at + 1] != "}":
        while True:
            expect(at, '"')
            name, at = _DECODER.raw_decode(text, at)
            at = skip(at)
            expect(at, ":")
            start = skip(at + 1)
            value, end = _DECODER.raw_decode(text, start)
            found[name] = (value, start, end)
            at = skip(end)
            if expect(at, ",}") == "}":
                break
            at = skip(at + 1)
    if skip(at + 1) != len(text):
        raise ValueError("text after the object")
    return found


def _text(value: object) -> str:
    if not isinstance(value, str):
        raise ValueError("not a string")
    # An escaped half of a surrogate pair has no UTF-8 form.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def parse_profile(value: bytes | None) -> tuple[str, str] | None:
    """(name, city) of a profile message, or None if one isn't there or isn't a string."""
    try:
        found = members((value or b"").decode("utf-8", "replace"))
        return _text(found["name"][0]), _text(found["city"][0])
    except (ValueError, KeyError, RecursionError):
        return None


def parked_payload(value: bytes | None) -> tuple[bytes] | None:
    """The object under ``payload`` exactly as it is written, or None if the message is malformed or has none."""
    try:
        text = (value or b"").decode("utf-8")
        payload, start, end = members(text)["payload"]
        return (text[start:end].encode("utf-8"),) if isinstance(payload, dict) else None
    except (ValueError, KeyError, RecursionError):
        return None


def with_fields(records: DataFrame, parse: Callable[[bytes | None], tuple | None], fields: dict[str, str]) -> DataFrame:
    """``records`` with what ``parse`` finds in ``record_value``; all ``fields`` are null where it finds nothing.

    ``fields`` gives the name and type (string or binary) of each."""
    schema = StructType(list(records.schema))
    for name, kind in fields.items():
        schema = schema.add(name, kind)

    def parse_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [parse(v) or (None,) * len(fields) for v in batch.column("record_value").to_pylist()]
            found = [pa.array([r[i] for r in rows], _ARROW[kind]) for i, kind in enumerate(fields.values())]
            yield pa.record_batch([*batch.columns, *found], [*batch.schema.names, *fields])

    return records.mapInArrow(parse_all, schema)
