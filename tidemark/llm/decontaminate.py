"""Benchmark decontamination by template.

Numbers, units and names in a text become typed placeholders, so that a benchmark question
asked with other values keeps its template.  Windows of template words are hash-joined with
the benchmark's; around each match the texts are then aligned word by word, and the values
in the placeholders must correspond: one value of the item always stands for one value of
the document.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.quality import SPACE, SPACES
from tidemark.operators.joins import bounded_broadcast, snapshot

# A run of matching words that shows a leak.  Every such run holds a window of ``WINDOW``
# words that starts at a multiple of ``STRIDE`` in the document.  Items of up to ``RUN``
# words must match as a whole instead.
RUN, WINDOW, STRIDE = 13, 8, 6

UNITS = "km|m|cm|mm|kg|g|mg|l|ml|km/h|mph|miles?|feet|inch(?:es)?|hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?"


def _plain(text: Column) -> Column:
    """``text`` without quotes and brackets around words and with one space between them.

    So an item is found however it is laid out; a line break before a name doesn't hide it."""
    out = F.regexp_replace(text, r"\s+", " ")
    out = F.regexp_replace(out, r"(?<![^ ])[\"'“”„‘’«»‹›(\[{]+(?=[\p{L}\p{N}])", "")
    return F.regexp_replace(out, r"(?<=[\p{L}\p{N}.,;:!?%])[\"'“”‘’«»‹›)\]}]+(?=[ .,;:!?]|$)", "")


def template(text: Column) -> Column:
    """``text`` in lower case with ``<num>``, ``<unit>`` and ``<name>`` for such words.

    Words of the text and its template correspond.  A name is
    a capitalised word inside a sentence; marks around a word are dropped.
    """
    out = F.regexp_replace(_plain(text), r"(?<=[\p{Ll}\d,;:] )\p{Lu}[\p{Ll}'’-]+", "<name>")
    out = F.regexp_replace(out, r"(?<![\p{L}\p{N}])\d(?:[\d.,:/]*\d)?(?![\p{L}\p{N}])", "<num>")
    out = F.regexp_replace(out, rf"<num>(\s?)(?i:{UNITS})(?![\p{{L}}\p{{N}}])", "<num>$1<unit>")
    return F.lower(F.regexp_replace(out, r"(?<=[\p{L}>])[.,;:!?]+(?=\s|$)", ""))


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(SPACES)), SPACE)


def _values(text: Column) -> Column:
    """The words as they stand in ``text``, without the marks around them."""
    return _words(F.regexp_replace(_plain(text), r"(?<=[\p{L}\p{N}])[.,;:!?]+(?=\s|$)", ""))


def _windows(words: Column, size: int = WINDOW) -> Column:
    """(place, hash) of all windows of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i + 1, size)).alias("hash")))


def _literals(words: Column) -> Column:
    """How many of the words are no placeholders."""
    return F.size(F.filter(words, lambda x: ~x.contains("<")))


def _probes(words: Column) -> Column:
    """(place, hash) of the windows by which runs of ``RUN`` words are found.

    One window at a multiple of ``STRIDE`` lies in each run.  If it holds mostly placeholders, which
    don't start a match, all other windows that such a run can have are looked up as well.
    """
    last = F.size(words) - WINDOW
    around = lambda i: F.sequence(F.greatest(i - STRIDE + 1, F.lit(0)), F.least(i + STRIDE - 1, last))
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(STRIDE))).otherwise(F.array().cast("array<int>"))
    starts = F.flatten(F.transform(starts, lambda i: F.when(_literals(F.slice(words, i + 1, WINDOW)) >= 2, F.array(i)).otherwise(around(i))))
    return F.transform(starts, lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i + 1, WINDOW)).alias("hash")))


def _openings(text: Column) -> Column:
    """The template words of ``text``, once for each form that its first word can take after others.

    After a lower-case word or a colon a capitalised word counts as a name, and after a number some are units.
    """
    words, trimmed = _words(template(text)), F.btrim(text, F.lit(SPACES))
    after = [F.get(_words(template(F.concat(F.lit(lead), trimmed))), F.lit(1)) for lead in ("a ", "1 ")]
    return F.transform(F.array_distinct(F.array(F.get(words, F.lit(0)), *after)), lambda first: F.concat(F.array(first), F.slice(words, F.lit(2), F.size(words))))


def _once(value: Column) -> Column:
    """``value``, computed once per row instead of in every expression that uses it."""
    return F.when(F.monotonically_increasing_id() >= 0, value)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: both ids, ``key`` (of id and text, for joins with ``docs``), ``run`` (matching
    words in a row: ``RUN`` at least, or the whole of a shorter item) and ``slots`` (values
    in placeholders).  Null and empty texts find nothing.  At least half of the matching words
    must be the same in both texts, and windows with less than two words besides placeholders
    don't start a match, so rows of numbers don't match each other; an item of up to ``RUN``
    words with less than two such words must stand there with its own values.  The first word
    of an item is never a name, wherever the item stands.  Repeated rows count once.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("item_text")).where(F.btrim("item_text", F.lit(SPACES)) != "").distinct()
    items = items.withColumns({"item_raw": _values(F.col("item_text")), "item_words": _words(template(F.col("item_text"))), "openings": _openings(F.col("item_text"))}).drop("item_text")
    items = snapshot(items.withColumns({"item_key": F.xxhash64("item", "item_raw"), "size": F.size("item_words")}), "benchmark")
    opened = items.select("item_key", "size", "item_words", F.explode("openings").alias("opening"))
    long = opened.where(F.col("size") > RUN).withColumn("w", F.explode(_windows(F.col("opening")))).where(_literals(F.slice("item_words", F.col("w.place") + 1, WINDOW)) >= 2)
    short = opened.where(F.col("size") <= RUN).select("item_key", "size", F.lit(0).alias("item_place"), F.xxhash64("opening").alias("hash"))
    probes = long.select("item_key", "size", F.col("w.place").alias("item_place"), F.col("w.hash").alias("hash")).union(short).distinct()
    probes = bounded_broadcast(snapshot(probes, "benchmark-windows"))

    # Short items must match as a whole, so windows of their sizes are looked up at every word.
    sizes = [r[0] for r in items.where(F.col("size") <= RUN).select("size").distinct().collect()]
    windows = rows.select("key", _once(_words(template(F.col("text")))).alias("words"))
    windows = windows.select("key", F.explode(F.concat(_probes(F.col("words")), *[_windows(F.col("words"), size) for size in sizes])).alias("w"))
    windows = windows.select("key", F.col("w.place").alias("place"), F.col("w.hash").alias("hash"))
    matches = windows.join(probes, "hash").select("key", F.struct("item_key", "size", (F.col("place") - F.col("item_place")).alias("shift")).alias("match"))
    matches = matches.groupBy("key").agg(F.collect_set("match").alias("matches"))

    # Each text is split once, and only the words beside an item go on.
    both = rows.join(matches, "key").withColumns({"words": _once(_words(template(F.col("text")))), "raw": _once(_values(F.col("text")))})
    beside = lambda m: F.transform(F.sequence(F.lit(0), m["size"] - 1), lambda i: F.struct(F.get("words", m["shift"] + i).alias("word"), F.get("raw", m["shift"] + i).alias("value")))
    passages = both.select("id", "key", F.explode(F.transform("matches", lambda m: F.struct(m["item_key"].alias("item_key"), beside(m).alias("there")))).alias("m"))
    passages = passages.select("id", "key", "m.item_key", "m.there").join(bounded_broadcast(items.drop("openings")), "item_key")

    def pair(word: Column, i: Column) -> Column:
        there, asked = F.get("there", i), F.get("item_raw", i)
        same = (there["word"] == word) | ((i == 0) & (F.lower(there["value"]) == F.lower(asked)))
        return F.struct(F.coalesce(same, F.lit(False)).alias("same"), word.contains("<").alias("slot"), asked.alias("asked"), there["value"].alias("found"))

    aligned = passages.select("id", "item", "key", "size", _literals("item_words").alias("literals"), _once(F.transform("item_words", pair)).alias("pairs"))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))
    step = lambda a, p: F.struct(F.when(p.same, a.now + 1).otherwise(0).alias("now"), F.greatest(a.best, F.when(p.same, a.now + 1).otherwise(0)).alias("best"))
    slots = F.filter("pairs", lambda p: p.same & p.slot)
    judged = aligned.withColumns({"run": _once(F.aggregate("pairs", start, step, lambda a: a.best)), "values": _once(F.array_distinct(slots))})
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda p: p.asked)))
    same = F.size(F.filter("pairs", lambda p: p.same & (~p.slot | (p.asked == p.found))))
    enough = (2 * same >= F.size(F.filter("pairs", lambda p: p.same))) & ((F.col("literals") >= 2) | (same == F.col("size")) | (F.col("size") > RUN))
    leaks = judged.where((F.col("run") >= F.least(F.lit(RUN), F.col("size"))) & consistent & enough)
    return leaks.groupBy("id", "item", "key").agg(F.max("run").alias("run"), F.max(F.size("values")).alias("slots")).withColumnsRenamed({"id": id_column, "item": item_column})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.

    Columns stay as they are, whatever their names.  Null and empty texts stay, and so do all
    rows if there are no items; repeated rows go or stay together.
    """
    leaks = snapshot(find_leaks(docs, benchmark, **columns).select("key").distinct(), "leaks")
    key = F.xxhash64(F.col(columns.get("id_column", "doc_id")), F.col(columns.get("text", "text")))
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(bounded_broadcast(leaks), "key", "left_anti").select("row.*")
