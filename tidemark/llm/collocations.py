"""Frequent phrases whose words stand together more often than chance would have it.

Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line breaks into pieces, and those at
spaces and tabs into words.  One language's part of about 4 MB of text forms a shard, indexed
by a Burrows-Wheeler transform over word numbers (an FM-index).  An interval of the transform
holds all places of a phrase.  Extending it to the left by one word gives a longer phrase and its
count without looking at the text, and the interval around the result that belongs to the same words
but the last shows whether extending that one to the right is worth it.

A phrase is frequent only if both phrases that lack one of its end words are.  So phrases
grow by one word per pass, and shards know from a bitmap of fixed size which shorter ones may be frequent
over all shards.  Beyond single words, these passes add up counts by a phrase's hash, which is much shorter than its words.  A last
pass counts the phrases themselves, but only those that may be frequent.  A hash or bit shared by two
phrases costs a needless count, never a wrong one.

The best collocations need few of these phrases.  With a first or last word that occurs ``f`` times among
``n`` words, no phrase scores above ``1000 * n / f``.  So phrases between scarce words are
scored first, and commoner words follow only where the scores found leave them a chance.

Null texts count as empty, a null language as ``und``; repeated rows count each time.  Empty
tables give no rows.  A language's phrases are only compared with each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import NOT_SPACE, hash_spans, mix, slices, split_words, text_bytes
from tidemark.operators.joins import snapshot

MOST_WORDS = 5
FILTER_BITS = 1 << 26
SHARES = 2048  # parts in which the hashes of phrases are counted
SENT_TOGETHER = 1 << 20
SPELLED_SHARES = 64
SCARCE = 16  # a scarce word occurs at most this many times as often as a phrase must

_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_TIMES = np.uint64(0x9E3779B97F4A7C15)


def _transform(words: np.ndarray, depth: int) -> np.ndarray:
    """The word before each suffix of ``words``, suffixes in order of their first ``depth`` words.

    0 marks the end of a piece.  The order within equal beginnings is open, so intervals
    are right for phrases of up to ``depth`` words.
    """
    size = np.int64(len(words) + 1)
    rank, known = words, 1
    while known < depth:
        step = min(known, depth - known)
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        rank = np.unique(rank * size + later, return_inverse=True)[1]
        known += step
    return np.roll(words, 1)[np.argsort(rank, kind="stable")]


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most_bytes=4 << 20):
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            found = split_words(batch.column("text").filter(pc.equal(langs, lang)), NOT_SPACE & ~_CUTS, lower=True)
            if not len(found.start):
                continue
            cuts = np.concatenate([[0], np.cumsum(_CUTS[found.data], dtype=np.int32)])
            ends = np.zeros(len(found.start), bool)
            ends[:-1] = cuts[found.start[1:]] > cuts[found.end[:-1]]
            ends[found.first[found.first > 0] - 1] = True
            _, example, number = np.unique(found.hash, return_index=True, return_inverse=True)
            words = np.zeros(len(number) + int(ends.sum()), np.int64)
            words[np.arange(len(number)) + np.cumsum(ends) - ends] = number + 1
            text = found.data.tobytes()
            vocabulary = [text[s:e].decode() for s, e in zip(found.start[example].tolist(), found.end[example].tolist())]
            transform = _transform(words, MOST_WORDS).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang]), "n": pa.array([len(number)]), "vocabulary": pa.array([vocabulary]), "transform": pa.array([transform.tobytes()])})


def _combine(hashes: np.ndarray) -> np.ndarray:
    """One number below ``SHARES * 2**32`` for each row of word hashes."""
    out = np.zeros(len(hashes), np.uint64)
    for column in hashes.T:
        out = mix((out ^ column) * _TIMES + np.uint64(1))
    return out % np.uint64(SHARES << 32)


def _has(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether the bitmap ``bits`` may have been made with each key."""
    bit = key % np.uint64(FILTER_BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _grow(transform: np.ndarray, hashes: np.ndarray, frequent: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All phrases that may be frequent, first those of one word: word numbers, hash and count.

    ``frequent`` has a bitmap for each length; of the next length, which comes last, all phrases count
    whose shorter parts may be frequent."""
    size = np.int64(len(transform) + 1)
    before = transform.astype(np.int64)
    order = np.argsort(transform, kind="stable")
    places = before[order] * size + order
    words = np.arange(1, len(hashes))[:, None]
    low, high = np.searchsorted(places, words[:, 0] * size), np.searchsorted(places, (words[:, 0] + 1) * size)
    key = _combine(hashes[words])
    for length in range(1, len(frequent) + 1):
        keep = _has(frequent[length - 1], key)
        words, low, high = words[keep], low[keep], high[keep]
        yield words, key[keep], high - low
        spans = high - low
        owner = np.repeat(np.arange(len(low)), spans)
        left = before[np.arange(len(owner)) + np.repeat(low - (np.cumsum(spans) - spans), spans)]
        pair = np.unique((owner * size + left)[left > 0])
        owner, left = pair // size, pair % size
        words = np.column_stack([left, words[owner]])
        keep = _has(frequent[length - 1], _combine(hashes[words[:, :-1]]))
        words, owner, left = words[keep], owner[keep], left[keep]
        low, high = (np.searchsorted(places, left * size + edge[owner]) for edge in (low, high))
        key = _combine(hashes[words])
    yield words, key, high - low


def _phrases(batches: Iterator[pa.RecordBatch], frequent: Sequence[Broadcast]) -> Iterator[tuple]:
    """Each shard's language and vocabulary with what :func:`_grow` finds there."""
    for batch in batches:
        for lang, vocabulary, transform in zip(batch["lang"].to_pylist(), batch["vocabulary"], batch["transform"]):
            data, at = text_bytes(vocabulary.values)
            # The same word of two languages has two hashes.
            hashes = mix(hash_spans(data, at[:-1], at[1:]) ^ np.uint64(zlib.crc32(lang.encode())))
            hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
            yield lang, vocabulary.values, _grow(np.frombuffer(transform.as_buffer(), np.int32), hashes, [f.value for f in frequent])


def _lists(begin: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([*begin, len(values)], pa.int32()), values)


def _count_words(shards: DataFrame) -> DataFrame:
    """Every word with its hash and its count over all shards."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, grown in _phrases(batches, []):
            _, key, n = next(grown)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "phrase": vocabulary, "key": pa.array(key.view(np.int64)), "n": pa.array(n)})

    counts = shards.select("lang", "vocabulary", "transform").mapInArrow(count, "lang string, phrase string, key long, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("f"), F.first("key").alias("key"))


def _add_up(keys: Sequence[np.ndarray], counts: Sequence[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Each different key with the sum of its counts, or ``least`` if that is less."""
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.minimum(np.bincount(at, np.concatenate(counts), len(key)), least).astype(np.int32)


def _reach(shards: DataFrame, least: int, frequent: Sequence[Broadcast]) -> DataFrame:
    """The hashes, as ``key``, of phrases one word longer than ``frequent`` knows that occur ``least`` times or more.

    Most phrases are rare, so only 32 bits of a hash and a count are sent for each.  Phrases with the same
    hash are counted together: one may be listed needlessly, none is missed."""

    def share(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        key, n = _add_up(keys, counts, least)
        # Equal counts stand together, as they compress well.
        order = np.lexsort((n, key >> np.uint64(32)))
        key, n = key[order], n[order]
        shares, begin = np.unique((key >> np.uint64(32)).astype(np.int32), return_index=True)
        return pa.RecordBatch.from_pydict({"share": pa.array(shares), "rest": _lists(begin, pa.array(key.astype(np.uint32).view(np.int32))), "n": _lists(begin, pa.array(n))})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for _, _, grown in _phrases(batches, frequent):
            *_, (_, key, n) = grown
            keys.append(key)
            counts.append(n)
            if sum(map(len, keys)) >= SENT_TOGETHER:
                yield share(keys, counts)
                keys, counts = [], []
        if keys:
            yield share(keys, counts)

    def receive(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rest, n = (rows[c].combine_chunks().flatten().to_numpy() for c in ("rest", "n"))
        key, n = _add_up([rest.view(np.uint32)], [n], least)
        return pa.table({"key": key[n >= least].astype(np.int64) + (group[0].as_py() << 32)})

    sent = shards.select("lang", "vocabulary", "transform").mapInArrow(send, "share int, rest array<int>, n array<int>")
    return sent.groupBy("share").applyInArrow(receive, "key long")


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each remainder of a phrase's hash by ``FILTER_BITS``."""
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in rows.toLocalIterator():
        at = (r.bucket - 1) * len(r.bits)
        out[at : at + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out


def _spell(shards: DataFrame, frequent: Sequence[Broadcast], ends: Broadcast | None = None) -> DataFrame:
    """Every phrase of two words or more that may be frequent, with its count over all shards.

    With ``ends``, a bitmap of words, only phrases that begin or end with one of them."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, grown in _phrases(batches, frequent):
            single, key, _ = next(grown)
            is_end = np.zeros(len(vocabulary) + 1, bool)
            is_end[single[:, 0]] = ends is None or _has(ends.value, key)
            for words, key, n in grown:
                keep = is_end[words[:, 0]] | is_end[words[:, -1]]
                words, key, n = words[keep], key[keep], n[keep]
                # Phrases are sent as lines of one text; those with the same first words stand together, as they compress well.
                share = (key % np.uint64(SPELLED_SHARES)).astype(np.int32)
                order = np.lexsort((*words.T[::-1], share))
                shares, begin = np.unique(share[order], return_index=True)
                phrase = pc.binary_join_element_wise(*(vocabulary.take(pa.array(c - 1)) for c in words[order].T), " ")
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(shares), pa.string()), "size": pa.array(np.full(len(shares), words.shape[1], np.int32)), "share": pa.array(shares),
                    "phrases": pc.binary_join(_lists(begin, phrase), "\n"), "n": _lists(begin, pa.array(n[order]))})

    sent = shards.select("lang", "vocabulary", "transform").mapInArrow(spell, "lang string, size int, share int, phrases string, n array<long>")
    group = ["lang", "size", "share"]
    lines = sent.repartition(*group).select(*group, F.inline(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("n").alias("n"))).alias("phrase", "n"))
    return lines.groupBy(*group, "phrase").agg(F.sum("n").alias("f"))


class _Corpus(NamedTuple):
    """``shards``; the frequent ``words``; a bitmap of ``frequent`` phrases for each length but the last."""

    shards: DataFrame
    words: DataFrame
    frequent: Sequence[Broadcast]
    least: int

    def phrases(self, ends: Broadcast | None = None) -> DataFrame:
        """The frequent words, and the frequent phrases that :func:`_spell` finds."""
        longer = _spell(self.shards, self.frequent, ends).where(F.col("f") >= self.least).select("lang", "phrase", "size", "f")
        return self.words.select("lang", "phrase", F.lit(1).alias("size"), "f").unionByName(snapshot(longer, "frequent-phrases"))


def _read(docs: DataFrame, least: int) -> tuple[_Corpus, DataFrame]:
    """The corpus and the number of words of each language, ``lang, n``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = texts.mapInArrow(_index_shards, "lang string, n long, vocabulary array<string>, transform binary")
    # Few shards share a file, as a reader holds several rows of a file at once.
    shards = snapshot(shards, "phrase-shards", maxRecordsPerFile=8, compression="zstd")
    words = snapshot(_count_words(shards).where(F.col("f") >= least), "frequent-words")
    share = docs.sparkSession.sparkContext.broadcast
    frequent = [share(_bitmap(words))]
    while len(frequent) < MOST_WORDS - 1:
        frequent.append(share(_bitmap(_reach(shards, least, frequent))))
    return _Corpus(shards, words, frequent, least), snapshot(shards.groupBy("lang").agg(F.sum("n").alias("n")), "words-per-language")


def frequent_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """The phrases of 1 to 5 words that occur ``least`` times or more in a language, as
    ``lang, phrase, size, f``, and the number of words of each language, ``lang, n``."""
    corpus, totals = _read(docs, least)
    return corpus.phrases(), totals


def _best(corpus: _Corpus, langs: DataFrame, top: int) -> DataFrame:
    """The best phrases of ``langs`` whose first and last word occur at most ``most`` times; ``langs`` has ``lang, n, most``.

    Every part of such a phrase, and every phrase with one word more, begins or ends with one of these words."""
    ends = _bitmap(corpus.words.join(F.broadcast(langs), "lang").where("f <= most"))
    phrases = corpus.phrases(corpus.words.sparkSession.sparkContext.broadcast(ends))
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    # A longer phrase that contains this one as often as it occurs implies such a phrase with one word more.
    longer = phrases.where("size > 2").select("lang", "f", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    whole = phrases.where("size > 1").join(longer.distinct(), ["lang", "phrase", "f"], "left_anti")
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", F.col("f").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    count = lambda of, name: phrases.select("lang", F.col("phrase").alias(of), F.col("f").alias(name))
    exact = "cast({} as decimal(38, 0))".format
    scored = (
        cuts.join(count("first", "l"), ["lang", "first"]).join(count("rest", "r"), ["lang", "rest"]).join(langs, "lang")
        .withColumn("score", F.expr(f"({exact('1000')} * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})"))
        .groupBy("lang", "phrase").agg(
            F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "cut")).alias("best"),
            F.expr("max(l <= most) filter (where cut = 1) and max(r <= most) filter (where cut = size - 1)").alias("scarce"))
        .where("scarce").select("lang", "phrase", "best.*")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each share first, so that no task sorts all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, of those that no equally frequent longer phrase contains.

    A phrase ``a`` times in a language of ``n`` words is cut in two where
    ``1000 * a * n / (l * r)`` is lowest, with ``l`` and ``r`` the counts of its parts; that, rounded down, is
    its score.  Ties go to the first cut; equal scores are ordered by count, then phrase.
    """
    corpus, totals = _read(docs, least)
    scarce = SCARCE * least
    best = snapshot(_best(corpus, totals.withColumn("most", F.lit(scarce)), top), "collocations")
    # A word beyond ``most`` only has phrases that score less than the last one found; with too few found, all words count.
    last = best.groupBy("lang").agg(F.min("score").alias("score")).join(best.where(F.col("rank") == top).select("lang", "rank"), "lang")
    most = F.coalesce(F.expr("1000 * n div nullif(score, 0)"), F.lit((1 << 63) - 1))
    common = corpus.words.where(F.col("f") > scarce).select("lang").distinct()
    open_langs = snapshot(totals.join(common, "lang", "left_semi").join(last, "lang", "left").select("lang", "n", most.alias("most")).where(F.col("most") > scarce), "open-languages")
    if open_langs.isEmpty():
        return best
    rest = corpus._replace(shards=corpus.shards.join(F.broadcast(open_langs), "lang", "left_semi"))
    return best.join(open_langs, "lang", "left_anti").unionByName(_best(rest, open_langs, top))
