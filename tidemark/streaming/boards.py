"""Totals that follow a change stream, corrections and deletions included.

The stream keeps the newest record of each item as state.  When an item changes, what it added
before is taken back and its new values are added.  Items share buckets, since Spark takes about
a millisecond for each group whose state is kept in Python, however small it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark import spec as S
from tidemark.functions.columns import MICROS_PER_DAY, ntz_micros
from tidemark.operators import changes as C
from tidemark.streaming.changes import FOLD_BATCHES, bucket, read_log_stream, store_part, stored_parts

BOARD = ["sale_date", "seller_id"]
#: Money travels as whole cents: pandas has no exact decimals.
ITEM = ["item", "offset", "live", "sale_date", "seller_id", "revenue", "freight"]
#: The newest record of each item of a bucket, column by column.
ITEMS = ("items array<string>, offsets array<long>, live array<boolean>, sale_dates array<string>, seller_ids array<string>, "
         "revenues array<long>, freights array<long>")
MOVES = "sale_date string, seller_id string, items long, revenue long, freight long"


def item_sales(log: DataFrame) -> DataFrame:
    """What each valid record of an order item says of its sale."""
    cents = lambda c: (F.coalesce(c, F.lit(0)) * 100).cast("long")
    day = F.date_from_unix_date(F.floor(ntz_micros("created_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    items = C.valid_changes(C.topic_records(log, "order_items"), "order_items")
    key = S.change_spec("order_items").key
    return items.select(bucket(*key), F.to_json(F.struct(*key)).alias("item"), "offset", (~F.col("is_delete")).alias("live"), day.cast("string").alias("sale_date"),
                        "seller_id", cents("price").alias("revenue"), cents("freight_value").alias("freight"))


def move_items(key: tuple, records: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take back what the items of a bucket added so far, and add what their newest records say."""
    newest = {item: rest for item, *rest in zip(*state.get)} if state.exists else {}
    before = {}
    for some in records:
        for item, *rest in zip(*(some[c].tolist() for c in ITEM)):
            known = newest.get(item)
            if known is None or rest[0] > known[0]:
                before.setdefault(item, known)
                newest[item] = rest
    if not before:  # only records that are known or older
        return
    state.update(tuple(map(list, zip(*((item, *rest) for item, rest in newest.items())))))
    moves = [(day, seller, sign, sign * revenue, sign * freight) for item, old in before.items()
             for sign, record in ((-1, old), (1, newest[item])) if record and record[1]
             for day, seller, revenue, freight in [record[2:]]]
    yield pd.DataFrame(moves, columns=["sale_date", "seller_id", "items", "revenue", "freight"])


def add_moves(moves: DataFrame) -> DataFrame:
    return moves.groupBy(*BOARD).agg(*[F.sum(c).alias(c) for c in ("items", "revenue", "freight")])


def sales_board_stream(spark: SparkSession, source: str, board: str, checkpoint: str, *, max_files_per_trigger: int | None = 1,
                       fmt: str = "parquet", options: dict | None = None, fold_batches: int = FOLD_BATCHES) -> StreamingQuery:
    """Keep the sales per day and seller below ``board`` up to date; runs what is available.

    Each micro-batch adds one part with its moves.  A replayed one starts from the same state and
    replaces its own part, so nothing counts twice.  A new checkpoint needs a new board.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger, fmt=fmt, options=options)
    moves = item_sales(stream).groupBy("bucket").applyInPandasWithState(
        move_items, MOVES, ITEMS, "update", GroupStateTimeout.NoTimeout)
    return (moves.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch: store_part(add_moves(df), batch, board, add_moves, fold_batches=fold_batches))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def sales_board(spark: SparkSession, board: str) -> DataFrame:
    """Items, revenue and freight per day and seller as of the last micro-batch."""
    parts = stored_parts(spark, board)
    if parts is None:
        parts = spark.createDataFrame([], MOVES)
    money = lambda c: (F.col(c).cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias(c)
    return add_moves(parts).where("items > 0").select(F.col("sale_date").cast("date").alias("sale_date"), "seller_id", "items",
                                                      money("revenue"), money("freight"))
