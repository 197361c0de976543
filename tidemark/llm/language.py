"""Language identification with a recurrent network that labels every byte.

A bidirectional gated recurrent network (one gate, as in the light GRU) reads
the UTF-8 bytes of a text in both directions and gives each position a
probability for every learned language.  A document's probabilities are the
mean over all its positions.  The network is trained here, in numpy, by
backpropagation through time on short windows of a bounded sample of labelled
texts; labelling runs in Spark tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices, text_bytes

UNKNOWN = "und"
# The network reads a text in stretches of this many bytes, trained and applied alike.
STRETCH = 64
# Stretches labelled at once, so that their states stay in the processor's cache.
LANES = 2048


@dataclass
class LanguageModel:
    """``embed`` and ``recur``: per direction the gate's and candidate's inputs from the
    byte and from the state; ``out``, ``bias``: from both states to the languages."""

    languages: list[str]
    embed: list[np.ndarray]
    recur: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray


def _states(x: np.ndarray, embed: np.ndarray, recur: np.ndarray, into: np.ndarray, parts: list | None = None) -> None:
    """States after each step of ``x`` (steps, lanes).  ``parts`` gets what training needs."""
    size = recur.shape[0]
    h = np.zeros((x.shape[1], size), np.float32)
    for t in range(len(x)):
        a = h @ recur
        a += embed[x[t]]
        s = np.clip(a, 0, 1)
        if parts is not None:
            parts.append((h.copy(), a, s))
        step = s[:, size:] - h
        step *= s[:, :size]
        h += step
        into[t] = h


def position_probabilities(model: LanguageModel, x: np.ndarray) -> np.ndarray:
    """Probabilities (steps, lanes, languages) for bytes ``x`` (steps, lanes)."""
    size = model.recur[0].shape[0]
    both = np.empty((*x.shape, 2 * size), np.float32)
    _states(x, model.embed[0], model.recur[0], both[:, :, :size])
    _states(x[::-1], model.embed[1], model.recur[1], both[::-1, :, size:])
    p = both.reshape(-1, 2 * size) @ model.out
    p += model.bias
    np.exp(p, out=p)
    p /= p @ np.ones((p.shape[1], 1), np.float32)
    return p.reshape(*x.shape, -1)


def train(windows: list[bytes], labels: list[str], size: int = 8, steps: int = 200, lanes: int = 128, rate: float = 0.02, seed: int = 0) -> LanguageModel:
    """Fit the network to labelled byte windows; languages are drawn equally often."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    p = [draw(256, 2 * size) + 0.5, draw(256, 2 * size) + 0.5, draw(size, 2 * size), draw(size, 2 * size), draw(2 * size, len(languages)), np.zeros(len(languages), np.float32)]
    model = LanguageModel(languages, p[:2], p[2:4], p[4], p[5])
    if not windows:
        return model
    data = np.zeros((len(windows), STRETCH), np.uint8)
    for row, w in zip(data, windows):
        row[: len(w)] = np.frombuffer(w[:STRETCH], np.uint8)
    real = np.array([min(len(w), STRETCH) for w in windows])
    y = np.searchsorted(languages, labels)
    of = [np.flatnonzero(y == k) for k in range(len(languages))]
    first, second = [np.zeros_like(q) for q in p], [np.zeros_like(q) for q in p]
    for step in range(1, steps + 1):
        rows = np.array([rng.choice(of[k]) for k in rng.integers(0, len(languages), lanes)])
        x, weight = data[rows].T, (np.arange(STRETCH)[:, None] < real[rows]).astype(np.float32)
        grads = _gradients(model, x, y[rows], weight / weight.sum())
        for q, g, m, v in zip(p, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            q -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _gradients(model: LanguageModel, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross entropy over all positions, by backpropagation through time."""
    size, kept = model.recur[0].shape[0], ([], [])
    both = np.empty((*x.shape, 2 * size), np.float32)
    _states(x, model.embed[0], model.recur[0], both[:, :, :size], kept[0])
    _states(x[::-1], model.embed[1], model.recur[1], both[::-1, :, size:], kept[1])
    score = both @ model.out + model.bias
    p = np.exp(score - score.max(2, keepdims=True))
    p /= p.sum(2, keepdims=True)
    p[:, np.arange(len(y)), y] -= 1
    p *= weight[:, :, None]
    d_out, d_bias = np.tensordot(both, p, ([0, 1], [0, 1])), p.sum((0, 1))
    d_both = p @ model.out.T
    d_embed, d_recur = [], []
    for way, order in ((0, 1), (1, -1)):
        xs, d_state = x[::order], d_both[::order, :, way * size : (way + 1) * size]
        recur, de, dr = model.recur[way], np.zeros_like(model.embed[way]), np.zeros_like(model.recur[way])
        dh = np.zeros((x.shape[1], size), np.float32)
        for t in reversed(range(len(x))):
            h, a, s = kept[way][t]
            dh = dh + d_state[t]
            gate, candidate = s[:, :size], s[:, size:]
            da = np.concatenate([dh * (candidate - h), dh * gate], 1)
            # Slightly outside the linear range a gradient that leads back stays alive.
            da *= np.where((a > 0) & (a < 1), np.float32(1), np.float32(0.05))
            np.add.at(de, xs[t], da)
            dr += h.T @ da
            dh = dh * (1 - gate) + da @ recur.T
        d_embed.append(de)
        d_recur.append(dr)
    return [*d_embed, *d_recur, d_out.astype(np.float32), d_bias]


def fit(labelled: DataFrame, per_language: int = 1500, text: str = "text", lang: str = "lang", **options) -> LanguageModel:
    """Train on one window from each of about ``per_language`` texts of every language.

    The sample is the only bounded part: it is what reaches the driver.  Rows with a
    null text or language are not used.  Without any row the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    at = F.floor(F.rand(7) * F.greatest(F.length("text") - STRETCH // 2, F.lit(0))).cast("int") + 1
    sample = (
        rows.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, 11)
        .select("lang", F.substring(F.col("text"), at, F.lit(STRETCH)).alias("window"))
        .limit(2 * per_language * max(1, len(counts)))
        .collect()
    )
    sample = sorted((r.lang, r.window.encode()) for r in sample if r.window.strip())
    return train([w for _, w in sample], [k for k, _ in sample], **options)


def label_texts(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text the mean probability of each language over all its bytes, and the share
    of positions at which each language is the likeliest."""
    data, at = text_bytes(column)
    length = np.diff(at)
    n = -(-length // STRETCH)
    text = np.repeat(np.arange(len(length)), n)
    begin = at[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
    real = np.minimum(at[1:][text] - begin, STRETCH)
    data = np.concatenate([data, np.zeros(STRETCH, np.uint8)])
    steps = np.arange(STRETCH)[:, None]
    mean = np.zeros((len(length), len(model.languages)))
    share = np.zeros_like(mean)
    for i in range(0, len(text), LANES):
        part = slice(i, i + LANES)
        inside = steps < real[part]
        p = position_probabilities(model, np.where(inside, data[begin[part] + steps], 0))
        p *= inside[:, :, None]
        np.add.at(mean, text[part], p.sum(0))
        np.add.at(share, text[part], (p > 0.5).sum(0))
    size = np.maximum(length, 1)[:, None]
    return mean / size, share / size


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred``, ``score`` and ``lang_share``.

    ``score`` is the document's probability of the predicted language and ``lang_share``
    the share of its positions that are labelled with it.  A text that is null or has no
    letter gets ``und`` with score 0, as does every text if no language was learned.
    Other columns are ignored.
    """
    languages = [*model.languages, UNKNOWN]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = batch.column("text").is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score, share = np.full(len(known), len(languages) - 1), np.zeros(len(known)), np.zeros(len(known))
            if known.any():
                mean, parts = label_texts(model, batch.column("text"))
                best[known] = mean[known].argmax(1)
                score[known] = np.clip(mean[known].max(1), 0, 1)
                share[known] = parts[known, best[known]]
            yield pa.record_batch([batch.column("id"), pa.array(languages).take(pa.array(best)), pa.array(score), pa.array(share)], ["id", "lang_pred", "score", "lang_share"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    return rows.mapInArrow(label, f"id {kind}, lang_pred string, score double, lang_share double").withColumnRenamed("id", id_column)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents no model may learn from: a fixed fold by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside the held-out fold and predict all of them."""
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
