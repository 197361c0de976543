"""Removal of passages that repeat anywhere in the corpus, word for word.

A repeat of ``WINDOW`` words holds a whole block of ``BLOCK`` words that starts at a
multiple of ``BLOCK`` in its document.  These fixed blocks are indexed and probed with
every run of ``BLOCK`` words of all documents.  Only windows all of whose blocks were hit
are then compared in full, and overlapping repeated windows join to maximal repeats.

Hashes travel packed, sorted and without repeats within a task's piece of the corpus.  A
passage that occurs a million times is therefore settled where it stands, and adds one
value per piece to the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, slices, split_words, text_bytes, window_hashes, window_starts

WINDOW = 35
BLOCK = (WINDOW + 1) // 2
# Text that one comparison group stands for.
GROUP_BYTES = 24 << 20

_SENT = "bucket int, seen binary, asked binary, owner binary, at binary"


def _pack(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as differences, bytes of equal weight together."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _send(runs: np.ndarray, asked: np.ndarray, owner: np.ndarray, at: np.ndarray, buckets: int, wide: bool) -> Iterator[pa.RecordBatch]:
    """One piece's part in the comparison, by bucket.

    ``runs``: hashes of all its runs; ``asked``: those of which the ``owner`` wants to know
    whether they occur elsewhere.  What repeats within the piece is answered here.  ``wide``:
    whole hashes are compared and all runs are asked for, so only repeated ones are sent twice.
    """
    kind = np.uint64 if wide else np.uint32
    runs = np.sort(runs)
    new = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])) if len(runs) else np.zeros(0, int)
    distinct = runs[new]
    often = distinct[np.diff(np.append(new, len(runs))) > 1]
    here = _among(asked, often)
    rows = []
    if here.any():
        rows.append((int(owner[0] % buckets), b"", b"", owner[here].tobytes(), at[here].tobytes()))

    def dealt(hashes: np.ndarray, by_value: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bucket, value = (hashes % np.uint64(buckets)).astype(np.int32), hashes if wide else (hashes >> np.uint64(32)).astype(kind)
        order = np.lexsort((value, bucket)) if by_value else np.argsort(bucket, kind="stable")
        return order, value[order], np.searchsorted(bucket[order], np.arange(buckets + 1))

    _, seen, seen_at = dealt(often if wide else distinct, True)
    order, asked, ask_at = dealt(asked[~here], False)
    owner, at = owner[~here][order], at[~here][order]
    for b in range(buckets):
        s, a = slice(*seen_at[b : b + 2]), slice(*ask_at[b : b + 2])
        if s.start < s.stop or a.start < a.stop:
            rows.append((b, _pack(seen[s]), asked[a].tobytes(), owner[a].tobytes(), at[a].tobytes()))
    if rows:
        kinds = [pa.int32(), *[pa.binary()] * 4]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["bucket", "seen", "asked", "owner", "at"])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _joined(group: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group.column(column).to_pylist()), kind)


def _compare(sent: DataFrame, buckets: int, wide: bool) -> DataFrame:
    """``key`` and all its places ``at`` (packed, 32-bit) whose hash occurs elsewhere."""
    kind = np.uint64 if wide else np.uint32

    def answer(group: pa.Table) -> pa.Table:
        # Rows without hashes hold places that are settled already.
        settled = np.array([not (a or s) for a, s in zip(group.column("asked").to_pylist(), group.column("seen").to_pylist())])
        done, group = group.filter(pa.array(settled)), group.filter(pa.array(~settled))
        asked = _joined(group, "asked", kind)
        seen = [_unpack(x, kind) for x in group.column("seen").to_pylist()]
        pool = np.sort(np.concatenate([*seen, *([asked] if wide else []), np.zeros(0, kind)]))
        hit = _among(asked, pool[1:][pool[1:] == pool[:-1]])
        owner = np.concatenate([_joined(group, "owner", np.int64)[hit], _joined(done, "owner", np.int64)])
        at = np.concatenate([_joined(group, "at", np.uint32)[hit], _joined(done, "at", np.uint32)])
        share = owner % buckets
        order = np.argsort(share, kind="stable")
        cuts = np.flatnonzero(np.diff(share[order])) + 1
        parts = lambda x: pa.array([y.tobytes() for y in np.split(x[order], cuts) if len(y)], pa.binary())
        return pa.table([pa.array(share[order][np.concatenate([[0], cuts])] if len(order) else [], pa.int64()), parts(owner), parts(at)], ["share", "owner", "at"])

    def gather(group: pa.Table) -> pa.Table:
        owner, at = _joined(group, "owner", np.int64), _joined(group, "at", np.uint32)
        order = np.lexsort((at, owner))
        owner, at = owner[order], at[order]
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        return pa.table([pa.array(owner[first], pa.int64()), pa.array([x.tobytes() for x in np.split(at, first[1:])], pa.binary())], ["key", "at"])

    return sent.groupBy("bucket").applyInArrow(answer, "share long, owner binary, at binary").groupBy("share").applyInArrow(gather, "key long, at binary")


def _places(column: pa.Array, first: np.ndarray) -> np.ndarray:
    """Word numbers of each text's packed places."""
    found = [np.frombuffer(x, np.uint32).astype(np.int64) + f if x else np.zeros(0, np.int64) for x, f in zip(column.to_pylist(), first.tolist())]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _touched_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Index the fixed blocks, probe with every run, and return the blocks found elsewhere."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            start, text = window_starts(words.first, BLOCK)
            runs = window_hashes(words.hash, BLOCK)[start]
            place = start - words.first[text]
            fixed = place % BLOCK == 0
            yield from _send(runs, runs[fixed], batch.column("key").to_numpy()[text[fixed]], place[fixed].astype(np.uint32), buckets, False)

    return _compare(docs.select("key", "text").mapInArrow(probe, _SENT), buckets, False)


def _repeated_windows(touched: DataFrame, buckets: int) -> DataFrame:
    """Compare in full the windows all of whose fixed blocks occur elsewhere."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            hit = np.zeros(len(words.hash) + 2 * WINDOW, bool)
            hit[_places(batch.column("at"), words.first)] = True
            start, text = window_starts(words.first, WINDOW)
            place = start - words.first[text]
            block = start + -place % BLOCK
            whole = hit[block] & (hit[block + BLOCK] | (block + 2 * BLOCK > start + WINDOW))
            start, text, place = start[whole], text[whole], place[whole]
            hashes = mix(window_hashes(words.hash, WINDOW)[start]) if len(start) else np.zeros(0, np.uint64)
            yield from _send(hashes, hashes, batch.column("key").to_numpy()[text], place.astype(np.uint32), buckets, True)

    return _compare(touched.select("id", "key", "text", "at").mapInArrow(extend, _SENT), buckets, True)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_removed`` and ``kept``, the words left.

    A word is removed if a window of ``WINDOW`` words over it also starts anywhere else, in
    its own document too.  All copies go, judged on the input.  ``kept`` joins words by one
    space; null and empty texts have none.  Rows with equal id and text are alike but still
    count as copies of each other.  Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = int(size // GROUP_BYTES) + 8
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    # Both joins below need the same columns, so Spark shuffles the texts once for both.
    dealt = rows.repartition("key")
    touched = _touched_blocks(rows, buckets)
    repeated = _repeated_windows(dealt.join(touched, "key"), buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, at = text_bytes(batch.column("text"))
            raw, n, removed, kept = data.tobytes(), [], [], []
            for begin, end, places in zip(at[:-1].tolist(), at[1:].tolist(), batch.column("at").to_pylist()):
                words = raw[begin:end].split()  # bytes are split at ASCII white space
                n.append(len(words))
                if places:
                    edge = np.zeros(len(words) + 1, np.int64)
                    start = np.frombuffer(places, np.uint32)
                    np.add.at(edge, start, 1)
                    np.subtract.at(edge, start + WINDOW, 1)
                    words = list(compress(words, np.cumsum(edge[:-1]) == 0))
                removed.append(n[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    joined = dealt.join(repeated, "key", "left").select("id", "text", "at")
    return joined.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
