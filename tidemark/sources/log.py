"""Change logs as sources and sinks.

A log is read either from a message broker (``format="kafka"``, given the connector on
the classpath) or from files holding the broker's seven columns.  Writing keeps each
record in its topic and partition and lays files out by topic and partition, sorted by
offset, so a reader of one partition sees records in log order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.operators.changes import once_per_position
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_if_present

DEFAULT_PARTITIONS = 3


def read_topic(spark: SparkSession, source: str, topic: str, *, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """All records of one topic from its earliest offset, undecoded, in the log's columns.

    With ``fmt="kafka"`` ``source`` is the bootstrap server list; otherwise it is a
    path of log files, and the topic equality is pushed to the file scan.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", source) \
            .option("subscribe", topic).option("startingOffsets", "earliest") \
            .option("endingOffsets", "latest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*S.LOG_COLUMNS)
    return spark.read.format(fmt).options(**(options or {})).load(source) \
        .where(F.col("topic") == F.lit(topic)).select(*S.LOG_COLUMNS)


def partition_for(key: F.Column, partitions: int = DEFAULT_PARTITIONS) -> F.Column:
    """A partition in ``0..partitions-1`` that depends on the key bytes alone."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def write_log(records: DataFrame, path: str, *, mode: str = "append") -> None:
    """Write records (with ``topic, partition, offset``) as a file log.

    Files are laid out per topic and partition and sorted by offset.  Range partitioning
    splits a large partition over several tasks, and records without offsets by their keys.
    A reader that needs log order sorts by the stored offset: files come in any order.
    """
    n = records.sparkSession.conf.get("spark.sql.shuffle.partitions")
    order = ["topic", "partition", "offset", F.xxhash64("key")]
    ordered = records.repartitionByRange(int(n), *order).sortWithinPartitions(*order)
    ordered.write.mode(mode).partitionBy("topic", "partition").parquet(path)


def write_topics(records: DataFrame, sink: str, *, fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Publish keyed records to their topics, each to its own ``partition``.

    With ``fmt="kafka"`` the records go to the broker; otherwise to a file log.
    """
    if fmt == "kafka":
        records.select("topic", "partition", "key", "value").write.format("kafka") \
            .option("kafka.bootstrap.servers", sink).options(**(options or {})).save()
        return
    write_log(records, sink)


def land_bronze(log: DataFrame, bronze_path: str, run_id: str) -> None:
    """Append the log's positions not yet in the bronze table.

    Copies of one position are collapsed, and the positions already landed are looked
    up only inside the incoming offset range of each topic partition, so the anti-join
    reads a slice of bronze rather than all of it.  Each row records its ingest run.
    """
    spark = log.sparkSession
    landed = read_if_present(spark, bronze_path)
    incoming = once_per_position(log.select("topic", "partition", "offset", "key", "value", "timestamp"))
    if landed is not None:
        # Stored once, as both the ranges and the anti join need it.
        incoming = persist(incoming, f"{run_dir(spark, 'landing')}/incoming")
        ranges = incoming.groupBy("topic", "partition").agg(
            F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
        known = landed.select("topic", "partition", "offset").join(ranges, ["topic", "partition"]).where(
            F.col("offset").between(F.col("_lo"), F.col("_hi"))).select("topic", "partition", "offset")
        incoming = incoming.join(known, ["topic", "partition", "offset"], "left_anti")
    incoming.withColumn("ingest_run", F.lit(run_id)).write.mode("append").partitionBy("topic").parquet(bronze_path)
