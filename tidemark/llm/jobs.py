"""Jobs over a folder of tables: ``documents``, ``labels``, ``pages``, ``benchmark``.

Each applies one operator to its whole table and returns a digest of the result.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import collocations, decontaminate, language, licenses, mixing, neardup, pages, quality, repeats, tokens, urls
from tidemark.session import work_path

# Which urls may be used: (verdict, host, path), the longest fitting one decides.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    return language.identify(read(spark, folder, "documents")).select("doc_id", "held_out", "lang_pred", "score", "lang_share")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = read(spark, folder, "documents")
    rules = quality.fit_rules(docs, read(spark, folder, "labels"))
    return quality.judge(docs, rules).select("doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines", "stats.n_repeat_words", "base_failed", "kept", "rule")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with the sources' target sizes takes."""
    docs = read(spark, folder, "documents")
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    taken = mixing.mix(docs, key).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n"))))
    return taken.select("key.doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used, by rule or by its host's trust."""
    return urls.judge_urls(read(spark, folder, "pages"), URL_RULES)


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum.

    ``tokenizer``: folder of ``byte_bpe_50k.json``, by default the one in ``TOKENIZER_DIR``.
    """
    path = work_path(spark, "tokens")
    tokens.write_tokens(read(spark, folder, "documents"), path, read_tokenizer(tokenizer))
    return tokens.read_digests(spark, path)


def read_tokenizer(folder: str | None = None) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or contains, and where."""
    return licenses.scan(read(spark, folder, "documents"))


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that also stand elsewhere."""
    rows = repeats.remove_repeats(read(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def group_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return neardup.find_duplicates(read(spark, folder, "documents")).select("doc_id", "group", "kept")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the items."""
    return decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark")).select("doc_id", "item_id", "run", "slots")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, folder, "documents"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return pages.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
