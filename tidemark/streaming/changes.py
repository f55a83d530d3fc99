"""Structured Streaming jobs over a change log.

The source is a folder of log files in the broker's seven columns (or the broker itself
through ``format="kafka"``), read with a bound on input per micro-batch.  Every job
checkpoints its position, so a stopped job resumes where it left off.

Sinks are idempotent per micro-batch:

* current state is kept as the latest changes of each micro-batch, so a batch writes as much
  as it holds, not the whole table.  Readers fold them, and the highest offset of a key wins:
  a replayed batch rewrites its own part, and parts can come in any order.  After a number of
  batches the stream folds them itself, and readers leave the old parts alone;
* bronze landing appends only positions not yet landed;
* de-duplication uses the file sink, whose commit log makes a batch appear once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import spec as S
from tidemark.operators import changes as C
from tidemark.sources.log import land_bronze
from tidemark.sources.tables import read_if_present

#: Micro-batches after which stored state is folded.
FOLD_BATCHES = 50
#: Buckets of keys whose state is kept together where it takes Python.
STATE_BUCKETS = 1 << 12


def read_log_stream(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = 1,
                    fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The change log as a stream, at most ``max_files_per_trigger`` files per batch (None: all new ones).

    For ``fmt="kafka"`` pass the broker options (``kafka.bootstrap.servers``,
    ``subscribe``, ``maxOffsetsPerTrigger``) instead; ``source`` is then unused.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.load().select(*S.LOG_COLUMNS)
    reader = reader.schema(S.LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).select(*S.LOG_COLUMNS)


def _generations(spark: SparkSession, state_root: str) -> dict[int, int]:
    """The newest complete generation of each stream that has written to the state."""
    ready = read_if_present(spark, f"{state_root}/ready", "stream long, generation long")
    return dict(ready.groupBy("stream").agg(F.max("generation")).collect()) if ready is not None else {}


def _read_generation(spark: SparkSession, state_root: str, stream: int, generation: int) -> DataFrame | None:
    return read_if_present(spark, f"{state_root}/stream={stream}/generation={generation}")


def bucket(*key: str) -> Column:
    """The bucket of a key, for state that many keys share."""
    return F.pmod(F.xxhash64(*key), F.lit(STATE_BUCKETS)).cast("int").alias("bucket")


def _folded(parts: DataFrame, table: str) -> DataFrame:
    return C.latest_by_key(parts.withColumnRenamed("source_offset", "offset"), list(S.change_spec(table).key),
                           C.state_columns(table), keep_deletes=True)


def store_part(part: DataFrame, batch_id: int, root: str, fold: Callable[[DataFrame], DataFrame], stream: str = "",
               fold_batches: int = FOLD_BATCHES) -> None:
    """Add what one micro-batch gives to a table kept in parts; a replayed batch replaces its own.

    After ``fold_batches`` batches a new generation begins with all earlier parts folded into
    one, so readers never meet more parts than that.
    """
    spark, name, generation = part.sparkSession, zlib.crc32(stream.encode()), batch_id // fold_batches
    newest = _generations(spark, root).get(name, -1)
    own = f"{root}/stream={name}/generation={generation}"
    if newest < generation:
        earlier = _read_generation(spark, root, name, newest)
        if earlier is not None:
            fold(earlier).write.mode("overwrite").parquet(f"{own}/batch=-1")
        # Readers turn to the generation once this row is there.
        spark.createDataFrame([(name, generation)], "stream long, generation long").write.mode("append").parquet(f"{root}/ready")
    part.write.mode("overwrite").parquet(f"{own}/batch={batch_id}")


def stored_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """All parts that count now; None if nothing was written."""
    found = [_read_generation(spark, root, *at) for at in _generations(spark, root).items()]
    parts = [p for p in found if p is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None


def merge_batch(batch: DataFrame, batch_id: int, table: str, state_root: str, stream: str = "",
                fold_batches: int = FOLD_BATCHES) -> None:
    """Add one micro-batch of log records to the state of ``table``.

    Only the latest change of each key in the batch is written.  ``stream`` names the stream, so
    that one started anew on existing state doesn't replace parts of an earlier one.
    """
    changes = C.valid_changes(C.topic_records(batch, table), table)
    latest = C.latest_by_key(changes, list(S.change_spec(table).key), C.state_columns(table), keep_deletes=True)
    store_part(latest, batch_id, state_root, lambda parts: _folded(parts, table), stream, fold_batches)


def latest_state(spark: SparkSession, state_root: str, table: str) -> DataFrame:
    """The latest change of each key, delete markers included; empty if nothing was written."""
    parts = stored_parts(spark, state_root)
    if parts is None:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in S.change_spec(table).schema.fields)
        return spark.createDataFrame([], f"{schema}, source_offset bigint, is_delete boolean")
    return _folded(parts, table)


def compact_state(spark: SparkSession, state_root: str, table: str, target: str) -> None:
    """Fold all parts into one at a new place, which streams can then go on with."""
    latest_state(spark, state_root, table).write.mode("errorifexists").parquet(f"{target}/stream=0/generation=0/batch=0")
    spark.createDataFrame([(0, 0)], "stream long, generation long").write.parquet(f"{target}/ready")


def current_state_stream(spark: SparkSession, source: str, table: str, state_root: str,
                         checkpoint: str, *, max_files_per_trigger: int | None = 1,
                         fmt: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Keep ``table``'s current state from the change stream; runs what is available."""
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger,
                             fmt=fmt, options=options)
    return (stream.writeStream
            .foreachBatch(lambda df, bid: merge_batch(df, bid, table, state_root, checkpoint))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_rows(spark: SparkSession, state_root: str, table: str) -> DataFrame:
    """The table's rows now."""
    return C.visible(latest_state(spark, state_root, table))


def bronze_stream(spark: SparkSession, source: str, bronze_path: str, checkpoint: str, *,
                  max_files_per_trigger: int | None = 1,
                  fmt: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Land the change stream in bronze once per position; replays add nothing."""
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger,
                             fmt=fmt, options=options)
    return (stream.writeStream
            .foreachBatch(lambda df, bid: land_bronze(df, bronze_path, f"batch-{bid}"))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                 delay: str = "72 hours", max_files_per_trigger: int | None = 1,
                  fmt: str = "parquet", options: dict | None = None) -> StreamingQuery:
    """Pass each position on once, keeping de-duplication state only within ``delay``
    of the newest log timestamp seen (watermark)."""
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger,
                             fmt=fmt, options=options)
    deduped = stream.withWatermark("timestamp", delay) \
        .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    return (deduped.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())
