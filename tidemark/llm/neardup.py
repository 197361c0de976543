"""Near-duplicate documents by ProbMinHash.

A text is the multiset of its five-word shingles.  Each shingle sends points of a Poisson
process, as dense as its weight, to random registers; a register keeps the shingle whose
point arrives first.  Two texts agree in a register with the probability Jaccard similarity
of their weighted shingles.  Points are drawn in order of arrival and only until every
register of a text is settled.  Texts that share a band of registers are a bucket.  They are
verified on the texts themselves, first against central texts of the bucket, and then all
pairs that are not in one class yet.  Verified pairs are joined to classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, slices, split_words, window_hashes, window_starts
from tidemark.operators.joins import snapshot

SHINGLE = 5
BANDS, ROWS = 24, 5

# Bytes of text in a block when the texts of a bucket are compared with each other.
BLOCK = 1 << 20

_GOLD = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, weight) of the distinct shingles, by text; a shorter text is one shingle."""
    words = split_words(column)
    start, text = window_starts(words.first, SHINGLE)
    hashes = window_hashes(words.hash, SHINGLE)[start]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(words.counts() == n)
        if len(short):
            hashes = np.concatenate([hashes, window_hashes(words.hash, n)[words.first[short]] + np.uint64(n)])
            text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])) if len(text) else np.zeros(0, int)
    return text[new], hashes[new], np.diff(np.append(new, len(text)))


def signatures(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """(n_texts, registers): per register the hash of the shingle that arrived first.

    Arrival times don't depend on the text, so equal shingles of equal weight agree.  Texts
    without shingles get zeros.
    """
    out = np.zeros(n_texts * registers, np.uint64)
    best = np.full(n_texts * registers, np.inf)
    total = np.bincount(text, weight, n_texts)
    # By this time about registers * (log(registers) + 3) points have arrived in a text.
    limit = registers * (np.log(registers) + 3) / np.maximum(total, 1)
    open_texts = total > 0
    time, draw, live = np.zeros(len(text)), hashes.copy(), np.arange(len(text))
    waiting = live[:0]
    while True:
        while len(live):
            draw[live] = mix(draw[live] + _GOLD)
            time[live] -= np.log(((draw[live] >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / weight[live]
            soon = time[live] <= limit[text[live]]
            waiting = np.concatenate([waiting, live[~soon]])
            live = live[soon]
            at = text[live] * registers + (mix(draw[live] ^ _GOLD) % np.uint64(registers)).astype(np.int64)
            # The earliest of several arrivals at a register is written last.
            order = np.argsort(-time[live], kind="stable")
            at, when, who = at[order], time[live][order], hashes[live][order]
            first = when < best[at]
            best[at[first]], out[at[first]] = when[first], who[first]
        # A text is settled once all registers are taken: later points change nothing.
        open_texts &= ~np.isfinite(best.reshape(n_texts, registers)).all(1)
        if not open_texts.any():
            return out.reshape(n_texts, registers)
        limit[open_texts] *= 1.5
        waiting = waiting[open_texts[text[waiting]]]
        # The first point after the old limit is drawn already; it is due if the new limit reaches it.
        due = waiting[time[waiting] <= limit[text[waiting]]]
        waiting = waiting[time[waiting] > limit[text[waiting]]]
        at = text[due] * registers + (mix(draw[due] ^ _GOLD) % np.uint64(registers)).astype(np.int64)
        order = np.argsort(-time[due], kind="stable")
        at, when, who = at[order], time[due][order], hashes[due][order]
        first = when < best[at]
        best[at[first]], out[at[first]] = when[first], who[first]
        live = due


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Exact similarity of sorted shingles ``a`` with weights ``x`` and ``b`` with ``y``.

    The sum, over common shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i).  With equal
    weights it is the Jaccard similarity of the sets.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    u, v = x[i].astype(float), y[j].astype(float)
    only_a, only_b = x.sum() - u.sum(), y.sum() - v.sum()
    out = 0.0
    # Shingles with the same ratio of weights share the inner sum up to their weight.
    for ratio in np.unique(v / u):
        own = u[v / u == ratio].sum()
        out += own / (np.maximum(u, v / ratio).sum() + only_a + only_b / ratio)
    return out


def _band_hashes(docs: DataFrame) -> DataFrame:
    """``id``, ``content`` and the hash of each band of registers; none for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=4 << 20):
            text, hashes, weight = shingles(batch.column("text"))
            signed = signatures(text, hashes, weight, batch.num_rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), signed.shape[:2]).copy()
            for r in range(ROWS):
                bands = mix(bands * _GOLD + signed[:, :, r])
            some = np.bincount(text, minlength=batch.num_rows) > 0
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * BANDS)]), pa.int32()), pa.array(bands[some].ravel().view(np.int64)))
            yield pa.record_batch([batch.column("id"), batch.column("content"), lists], ["id", "content", "bands"])

    return docs.select("id", "content", "text").mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, content string, bands array<long>")


def _members(contents: DataFrame) -> DataFrame:
    """``bucket``, ``content`` and the bucket's size ``n``, for buckets of two texts or more."""
    members = contents.select("content", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(sizes, "bucket")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pairs of different texts to verify first: ``a``, ``b``.

    Within a bucket every text is paired with two others only: the one that shares most
    buckets with others, which is the original among edited copies, and the smallest.
    """
    central = members.groupBy("content").agg(F.sum("n").alias("links"))
    ranked = members.join(central, "content")
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("links", "content")).alias("top"), F.min("content").alias("low"))
    pairs = members.select("bucket", "content").join(hubs, "bucket").select("content", F.explode(F.array("top.content", "low")).alias("hub")).where("content <> hub")
    return pairs.select(F.least("content", "hub").alias("a"), F.greatest("content", "hub").alias("b")).distinct()


def _verify(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts are at least ``least`` similar."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), "a_text", 4 << 20):
                sides = []
                for name in ("a_text", "b_text"):
                    text, hashes, weight = shingles(batch.column(name))
                    sides.append((hashes, weight, np.searchsorted(text, np.arange(batch.num_rows + 1))))
                (ah, aw, at), (bh, bw, bt) = sides
                keep = [probability_jaccard(ah[i:j], aw[i:j], bh[k:m], bw[k:m]) >= least for i, j, k, m in zip(at, at[1:], bt, bt[1:])]
                yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(similar, "a string, b string")


def similar_pairs(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray, root: np.ndarray, outer: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of an ``outer`` text and any other with a similarity of ``least`` or more and different roots.

    The similarity is never above the common part of the two texts' shares of weight, which
    is summed for all texts at once, so few pairs need the exact formula.
    """
    n = len(root)
    first = np.searchsorted(text, np.arange(n + 1))
    share = weight / np.bincount(text, weight, n)[text]
    known, number = np.unique(hashes, return_inverse=True)
    own, out = np.zeros(len(known)), []
    for i in np.flatnonzero(outer):
        mine = slice(first[i], first[i + 1])
        own[number[mine]] = share[mine]
        common = np.bincount(text, np.minimum(own[number], share), n)
        own[number[mine]] = 0
        for j in np.flatnonzero((common >= least - 1e-9) & (root != root[i])):
            other = slice(first[j], first[j + 1])
            if probability_jaccard(hashes[mine], weight[mine], hashes[other], weight[other]) >= least:
                out.append((int(i), int(j)))
    return out


def _remaining_links(members: DataFrame, roots: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs of roots (``a``, ``b``) whose classes a pair of similar texts in one bucket joins.

    In each bucket the texts outside its largest class are compared with all others.  Both
    sides are dealt into blocks by their bytes, and each pair of blocks is a group of its own,
    so a large bucket is spread over many tasks.
    """
    sized = texts.select("content", F.octet_length("text").alias("bytes"))
    rooted = members.select("bucket", "content").join(sized, "content").join(roots.withColumnRenamed("node", "content"), "content", "left")
    rooted = snapshot(rooted.withColumn("root", F.coalesce("root", "content")), "rooted-members")
    classes = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    buckets = classes.groupBy("bucket").agg(F.max(F.struct("n", "bytes", "root")).alias("main"), F.sum("bytes").alias("bytes"), F.count("*").alias("classes")).where("classes > 1")
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    buckets = buckets.select("bucket", "main.root", blocks(F.col("bytes")).alias("n_all"), blocks(F.col("bytes") - F.col("main.bytes")).alias("n_outer")).withColumnRenamed("root", "main")
    dealt = rooted.join(buckets, "bucket").withColumn("outer", F.col("root") != F.col("main"))
    place = lambda n: F.pmod(F.xxhash64("content"), n).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    inner = dealt.select("bucket", "content", "root", F.explode(upto("n_outer")).alias("i"), place(F.col("n_all")).alias("j"), F.lit(False).alias("outer"))
    outer = dealt.where("outer").select("bucket", "content", "root", place(F.col("n_outer")).alias("i"), F.explode(upto("n_all")).alias("j"), F.lit(True).alias("outer"))
    # A text that is on both sides of a pair of blocks comes once.
    cells = inner.union(outer).groupBy("bucket", "i", "j", "content", "root").agg(F.max("outer").alias("outer"))

    def compare(cell: pa.Table) -> pa.Table:
        root = cell.column("root").to_numpy()
        pairs = similar_pairs(*shingles(cell.column("text")), root, cell.column("outer").to_numpy(), least)
        found = {(min(root[i], root[j]), max(root[i], root[j])) for i, j in pairs}
        return pa.table({"a": pa.array([a for a, _ in found], pa.string()), "b": pa.array([b for _, b in found], pa.string())})

    return cells.join(texts, "content").groupBy("bucket", "i", "j").applyInArrow(compare, "a string, b string").distinct()


def connected(pairs: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for all nodes in ``pairs`` (a, b).

    Alternating steps tie each node's neighbours to the smallest of them, first the larger
    and then the smaller ones, until only stars are left.  Hubs are met by aggregation only.
    """
    edges, before = snapshot(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "edges"), None
    for _ in range(most_rounds):
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = snapshot(small.where("u <> v").distinct(), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components not settled after {most_rounds} rounds")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())


def find_duplicates(docs: DataFrame, least: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``content`` (a hash of its text), ``group`` and ``kept``.

    ``group`` is the smallest id of the class: equal texts, and texts joined by verified
    pairs with a similarity of ``least`` or more.  ``kept`` is true for the document whose id
    that is, and for each row without words: null and empty texts duplicate nothing.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).withColumn("content", F.md5(F.coalesce("text", F.lit(""))))
    signed = snapshot(_band_hashes(rows), "signatures")
    contents = snapshot(signed.where("size(bands) > 0").groupBy("content").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "contents")
    members = snapshot(_members(contents), "band-members")
    pairs = snapshot(_central_pairs(members), "candidates")
    # The texts of one document per content that takes part in a pair.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct().join(contents.select("content", "id"), "content")
    texts = snapshot(rows.join(wanted, ["content", "id"]).select("content", "text").dropDuplicates(["content"]), "texts")
    side = lambda name: texts.select(F.col("content").alias(name), F.col("text").alias(f"{name}_text"))
    links = _verify(pairs.join(side("a"), "a").join(side("b"), "b"), least)
    roots = connected(links)
    joined = connected(_remaining_links(members, roots, texts, least)).select(F.col("node").alias("root"), F.col("root").alias("joined"))
    classes = contents.select("content", "id").join(roots.withColumnRenamed("node", "content"), "content", "left").withColumn("root", F.coalesce("root", "content"))
    classes = classes.join(joined, "root", "left").select("content", "id", F.coalesce("joined", "root").alias("root"))
    groups = classes.join(classes.groupBy("root").agg(F.min("id").alias("group")), "root").select("content", "group")
    out = signed.select("id", "content").join(groups, "content", "left").withColumn("group", F.coalesce("group", "id"))
    return out.select(F.col("id").alias(id_column), "content", "group", F.col("id").eqNullSafe(F.col("group")).alias("kept"))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of near duplicates.

    Columns stay as they are, whatever their names.  Of repeated rows one is kept, and so is one of all
    documents without text.
    """
    kept = find_duplicates(docs, id_column=id_column, text=text, **options).where("kept").select(F.xxhash64(id_column, "content").alias("key")).distinct()
    key = F.xxhash64(F.col(id_column), F.md5(F.coalesce(F.col(text), F.lit(""))))
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
