"""License scans by diagonal voting.

Every run of ``K`` words of a text is looked up among the positions of such runs in the
license templates.  Runs of one copied passage agree on the distance between text and
template position, the diagonal, so each match votes for its diagonal.  Neighbouring
diagonals are merged, which bridges inserted or missing words, and a span is accepted if
enough of the template's runs voted for it and the words that tell the license from others,
such as its version, stand there too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER_ALNUM, Words, slices, split_words, window_hashes, window_starts

K = 3

# The number of the group of phrases that must not stand in a passage.
NEVER = -1


class Template(NamedTuple):
    """``exact``: the whole text must stand there, word for word.

    ``needs``: groups of phrases that tell the license from others.  One phrase of each group
    must stand, word for word, where the template has the first of the group.

    ``unless``: phrases that make it another license if they stand at the template's end.  Each
    begins with the template's last word.
    """

    label: str
    text: str
    exact: bool = False
    needs: tuple[tuple[str, ...], ...] = ()
    unless: tuple[str, ...] = ()


# How texts name their license.
PHRASES = [
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
]

_GPL = ("gnu general public license", "gnu gpl")
_VERSION_3 = ("license version 3", "version 3", "v3", "v 3", "license 3", "license as published by the free software foundation version 3", "license as published by the free software foundation either version 3")

# Passages of the licenses themselves, and notices that point to them.
PASSAGES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", needs=(("deal in",),)),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", needs=(("any purpose with or without fee",), ("provided that the above copyright notice",))),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer", needs=(("redistributions of source code must retain",),)),
    Template("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", needs=(("apache org licenses license 2 0",),)),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", needs=(_GPL,)),
    Template("gpl-3", "licensed under the GNU General Public License, version 3", needs=(_GPL, _VERSION_3)),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", needs=(("mozilla public license",), ("v 2", "version 2", "v2"))),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", unless=("noncommercial sharealike", "noncommercial share alike", "noncommercial noderivatives", "noncommercial noderivs", "noncommercial no derivatives")),
    Template("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike", needs=(("noncommercial sharealike", "noncommercial share alike"),)),
    Template("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives", needs=(("noncommercial noderivatives", "noncommercial noderivs", "noncommercial no derivatives"),)),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
]


def _split(column: pa.Array) -> Words:
    return split_words(column, LOWER_ALNUM, lower=True)


def _runs(words: Words, k: int = K) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position in it and hash of each run of ``k`` words."""
    start, text = window_starts(words.first, k)
    return text, start - words.first[text], window_hashes(words.hash, k)[start]


def _phrase(phrase: str) -> tuple[int, np.uint64]:
    """Number of words and hash of a phrase."""
    words = _split(pa.array([phrase]))
    n = int(words.counts()[0])
    return n, _runs(words, n)[2][0]


def template_runs(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """``hash``, ``template``, ``place`` of each run, with its template's properties.

    Needed phrases are rows as well, with the number of their group in ``need``, and so are
    those that rule the template out.
    """
    words = _split(pa.array([t.text for t in templates]))
    n, (template, place, hashes) = words.counts(), _runs(words)
    found = [(h, int(t), int(p), None) for h, t, p in zip(hashes, template, place)]
    for t, own in enumerate(templates):
        for need, group in enumerate(own.needs):
            size, first = _phrase(group[0])
            _, at, there = _runs(_split(pa.array([own.text])), size)
            found += [(_phrase(phrase)[1], t, int(at[there == first][0]), need) for phrase in group]
        found += [(_phrase(phrase)[1], t, int(n[t]) - 1, NEVER) for phrase in own.unless]
    rows = [(int(h.view(np.int64)), t, p, templates[t].label, templates[t].exact, int(n[t]) - K + 1, len(templates[t].needs), need) for h, t, p, need in found]
    return spark.createDataFrame(rows, "hash long, template int, place int, label string, exact boolean, runs int, needs int, need int")


def text_runs(docs: DataFrame, phrases: Iterable[str] = (), id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per run of K words and place of one of ``phrases``: ``row``, ``at``, ``hash``; and
    one per text with its id and ``n_words`` instead of a hash."""
    sought = defaultdict(list)
    for size, value in map(_phrase, phrases):
        if size != K:
            sought[size].append(value)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=4 << 20):
            words = _split(batch.column("text"))
            n, parts = words.counts(), [_runs(words)]
            for size, values in sought.items():
                found = _runs(words, size)
                there = np.isin(found[2], np.array(values, np.uint64))
                parts.append(tuple(x[there] for x in found))
            text, at, hashes = (np.concatenate(x) for x in zip(*parts))
            row, names = batch.column("row"), ["row", "id", "n_words", "at", "hash"]
            empty = lambda kind, size: pa.nulls(size, kind)
            yield pa.record_batch([row, batch.column("id"), pa.array(n, pa.int64()), empty(pa.int32(), len(n)), empty(pa.int64(), len(n))], names)
            yield pa.record_batch([row.take(pa.array(text)), empty(batch.column("id").type, len(at)), empty(pa.int64(), len(at)), pa.array(at, pa.int32()), pa.array(hashes.view(np.int64))], names)

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(runs, f"row long, id {kind}, n_words long, at int, hash long")


def scan(docs: DataFrame, phrases: list[Template] = PHRASES, passages: list[Template] = PASSAGES, share: float = 0.6, slip: int = 4, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``.

    ``n_words``; ``n_base``: places where a phrase stands; ``first_word``, ``last_word``:
    their smallest and largest start; ``base_labels``: of these; ``labels``: also those of
    passages of which at least ``share`` of the runs vote for diagonals no more than
    ``slip`` apart, with all that the template needs and nothing that rules it out as near; ``score``: the largest such share, 1 for a phrase and 0 for nothing.
    Null and empty texts have no words.  Other columns are ignored.
    """
    # The templates come with the code, so the broadcast has a fixed size.
    known = F.broadcast(template_runs(docs.sparkSession, [*phrases, *passages]))
    found = text_runs(docs, {p for t in [*phrases, *passages] for group in [*t.needs, t.unless] for p in group}, id_column, text).join(known, "hash", "left").where("n_words is not null or template is not null")
    # From here on all that belongs to a text stays in its partition.
    votes = (
        found.repartition("row")
        .groupBy("row", "template", "label", "exact", "runs", "needs", "need", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count("place").alias("votes"), F.max("id").alias("id"), F.max("n_words").alias("n_words"))
    )
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-slip, slip)
    votes = votes.withColumn("met", F.collect_set("need").over(near)).where("need is null")
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slip, F.lit(True)) | F.coalesce("exact", F.lit(True))
    spans = (
        votes.withColumn("new", apart.cast("int"))
        .withColumn("span", F.sum("new").over(order))
        .groupBy("row", "template", "label", "exact", "runs", "needs", "span")
        .agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"), F.sum("votes").alias("votes"), F.min("diagonal").alias("start"), F.max("id").alias("id"), F.max("n_words").alias("n_words"))
    )
    part = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    base = F.col("exact") & (F.col("votes") == F.col("runs"))
    good = base | (~F.col("exact") & (part >= share) & (F.size("met") == F.col("needs")) & ~F.array_contains("met", NEVER))
    names = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row").agg(
        F.max("id").alias(id_column), F.max("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(good).alias("labels"), F.coalesce(F.max(F.when(good, part)), F.lit(0.0)).alias("score"),
    ).drop("row")
