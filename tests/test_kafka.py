import json

from tidemark.sources.kafka import batch_options, from_kafka, stream_options


def test_kafka_options_from_positions(spark):
    ranges = spark.createDataFrame(
        [("b", 10, 5, 9), ("b", 2, 7, 7), ("a", 0, 4_000_000_000, 4_000_000_001)],
        "topic string, partition_id int, from_offset long, until_offset long",
    )
    opts = batch_options("h1:9092", ranges)
    assert opts["startingOffsets"] == '{"a":{"0":4000000000},"b":{"2":7,"10":5}}'
    assert opts["endingOffsets"] == '{"a":{"0":4000000001},"b":{"2":7,"10":9}}'
    assert json.loads(opts["assign"]) == {"a": [0], "b": [2, 10]}
    starts = ranges.withColumnRenamed("from_offset", "start_offset")
    assert stream_options("h1:9092", starts)["startingOffsets"] == opts["startingOffsets"]


def test_from_kafka_renames_to_log_schema(spark):
    df = spark.createDataFrame(
        [("t", 3, 42, b"k", b"v", None)],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    row = from_kafka(df).collect()[0]
    assert (row.topic, row.partition_id, row.log_offset, bytes(row.record_key), bytes(row.record_value)) == ("t", 3, 42, b"k", b"v")
