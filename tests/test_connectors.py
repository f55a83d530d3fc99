"""Connector paths: run where the connector is present, otherwise skipped with the reason."""

import pytest

from tests.conftest import folder
from tidemark import spec as S
from tidemark.sources import jdbc as J
from tidemark.sources import log as G
from tidemark.sources.tables import read_extract
from tidemark.streaming import changes as T


def _kafka_or_skip(action):
    try:
        action()
    except Exception as err:
        text = str(err)
        if "kafka" in text.lower() and ("not find" in text or "Failed to find" in text
                                         or "DATA_SOURCE_NOT_FOUND" in text):
            pytest.skip("Kafka connector not on the classpath")
        raise


def test_kafka_batch_read(spark):
    _kafka_or_skip(lambda: G.read_topic(spark, "localhost:9092", S.topic_of("orders"), fmt="kafka"))


def test_kafka_stream_read(spark):
    _kafka_or_skip(lambda: T.read_log_stream(spark, "", fmt="kafka", options={
        "kafka.bootstrap.servers": "localhost:9092", "subscribe": S.topic_of("orders")}))


def test_snapshot_records_mark_reads(spark):
    customers = read_extract(spark, folder("sf0.001"), "customers").limit(5)
    out = J.snapshot_records(customers)
    assert out.columns == ["op", *S.EXTRACTS["customers"].column_names]
    assert {r["op"] for r in out.collect()} == {"r"}


def test_partitioned_jdbc_read():
    pytest.skip("needs a relational database process, and none may be started here")
