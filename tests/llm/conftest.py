import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), *[StructField(c, StringType()) for c in ("text", "lang", "source", "stats", "key", "row")]])


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (id, text) or (id, text, lang, source), with extra columns whose names
    the operators use for their own."""
    return lambda rows: spark.createDataFrame([(*r, *[None] * (4 - len(r)), "own", "own", "own") for r in rows], DOCS)


def prose(n: int, seed: int) -> str:
    """``n`` different made-up words."""
    return " ".join(f"w{seed}x{i}" for i in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "word"), (None, None), (4, "é漢"), (5, "a" * 20_000), (6, prose(30, 0)), (6, prose(30, 0))]
