"""From raw documents to token files, in five stages.

Each stage takes what the one before it kept and is written as a table, so a run that loses
executors repeats one stage at most.  Columns besides id, text, source and language are passed on as
they are.  A document without text fails the quality rules; an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, mixing, neardup, quality, tokens
from tidemark.llm.jobs import read, read_tokenizer
from tidemark.operators.joins import snapshot
from tidemark.session import work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the base rules or the rules learned from the labels reject."""
    rules = quality.fit_rules(docs, read(spark, folder, "labels"))
    return quality.judge(docs.select(F.struct("*").alias("document"), "text"), rules).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return neardup.drop_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_leaks(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share."""
    return mixing.apply_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    path = work_path(spark, "tokens")
    tokens.write_tokens(docs, path, read_tokenizer())
    return tokens.read_digests(spark, path)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one does."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
