"""Extracts and lake tables stored as Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet`` as stored."""
    return spark.read.parquet(extract_path(folder, name))


def read_log(spark: SparkSession, folder: str, name: str = "change_log") -> DataFrame:
    """The change log in its seven message-log columns."""
    return read_table(spark, folder, name).select(*S.LOG_COLUMNS)


def read_extract(spark: SparkSession, folder: str, name: str, *, rename: bool = False) -> DataFrame:
    """A raw extract bound to its declared schema by position.

    Columns are renamed to the declared names in file order and cast to the declared
    types; a value that does not fit fails the job (ANSI cast).  With ``rename`` the
    misspelt product headers take their operational names.
    """
    spec = S.EXTRACTS[name]
    df = read_table(spark, folder, name)
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{name}: {len(df.columns)} columns, declared {len(spec.columns)}")
    cols = []
    for stored, (declared, dtype) in zip(df.columns, spec.columns):
        out = S.PRODUCT_RENAMES.get(declared, declared) if rename else declared
        c = F.col(f"`{stored}`")
        cols.append((c if df.schema[stored].dataType == dtype else c.cast(dtype)).alias(out))
    return df.select(*cols)


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet.

    Any other fault, such as a file that can't be read, is raised.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                partition_by: list[str] | None = None, max_records_per_file: int | None = None) -> None:
    """Write ``df`` as Parquet.  By default a path that already holds data is an error;
    ``mode="overwrite"`` replaces it and ``mode="append"`` adds to it."""
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.save(path)


def persist(df: DataFrame, path: str, **kw) -> DataFrame:
    """Write ``df`` as a table at ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later steps start from files
    instead of recomputing the plan, and survive the loss of the executors that made it.
    """
    write_table(df, path, **kw)
    return df.sparkSession.read.parquet(path)
