"""Functions over texts that run in Python."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Rows that a task passes to Python at once.
BATCH_ROWS = 1_000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def give_back() -> None:
    """Return freed memory to the machine.

    Spark keeps Python workers for later tasks, also of other kinds, and each holds on to the
    most memory that it ever had.  Together they can outgrow an executor.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def tidy(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work``, a function over the batches of a task, that gives memory back when it ends."""

    @wraps(work)
    def tidied(batches: Iterator) -> Iterator:
        try:
            yield from work(batches)
        finally:
            give_back()

    return tidied


def text_udf(returns: str):
    """A ``pandas_udf`` for long texts.

    Spark bounds a batch by its rows, and its usual 10,000 take hundreds of megabytes as
    texts, held by the executor and again by Python.  The session's bound is lowered to
    BATCH_ROWS; a lower one stays.
    """
    spark = SparkSession.active()
    if not 0 < int(spark.conf.get(_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_SETTING, BATCH_ROWS)
    return lambda work: F.pandas_udf(tidy(work), returns)
