"""Order messages as typed rows.

Spark's own JSON reader accepts texts that aren't JSON and numbers of other types, so each
message is parsed by Python's strict parser, in Arrow batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame

PARSED = "partition_id int, log_offset long, record_value binary, order_id long, status string, amount decimal(18,2), currency string"
# A message that nests deeper than the parser can follow counts as unreadable, too.
UNREADABLE = (ValueError, KeyError, RecursionError, ArithmeticError)


class _Number(str):
    """A number as written; only those that are needed are converted, however long others are."""


class _Integer(_Number):
    pass


def _not_json(word: str) -> None:
    raise ValueError(word)


def _text(value: object) -> str:
    if type(value) is not str:  # nor a number
        raise ValueError("not a string")
    # An escaped half of a surrogate pair has no UTF-8 form.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def parse_order(value: bytes | None) -> tuple[int, str, Decimal, str] | None:
    """(order, status, amount, currency) of one message, or None if it isn't readable.

    Readable is one JSON object in which ``order`` is written as a whole number in the
    range of a 64-bit integer, ``amount`` is a number with at most 16 digits before the
    point and no part below a hundredth, and ``status`` and ``currency`` are strings.
    Of a repeated name the last counts.
    """
    try:
        found = json.loads((value or b"").decode("utf-8", "replace"), strict=False, parse_int=_Integer, parse_float=_Number, parse_constant=_not_json)
        if type(found) is not dict:
            return None
        order, amount = found["order"], found["amount"]
        if type(order) is not _Integer or len(order) > 20 or not isinstance(amount, _Number):
            return None
        order, amount = int(order), Decimal(amount)
        if not -(2**63) <= order < 2**63 or not abs(amount) < 10**16:
            return None
        cents = amount.quantize(Decimal("0.01"))
        return (order, _text(found["status"]), cents, _text(found["currency"])) if cents == amount else None
    except UNREADABLE:
        return None


def parse_orders(records: DataFrame) -> DataFrame:
    """Every record with the fields of its message; all of them are null if it isn't readable."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [parse_order(v) or (None,) * 4 for v in batch.column("record_value").to_pylist()]
            kinds = [pa.int64(), pa.string(), pa.decimal128(18, 2), pa.string()]
            fields = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch([*batch.columns, *fields], [*batch.schema.names, "order_id", "status", "amount", "currency"])

    return records.select("partition_id", "log_offset", "record_value").mapInArrow(parse, PARSED)
