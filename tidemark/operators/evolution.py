"""Schema evolution of lake tables registered in the session catalog.

Tables are external Parquet tables: their files live at a location the caller chooses
(normally below the shared folder) and the catalog holds the schema.  Adding a nullable
column is a catalog change only; existing files are not rewritten and read the column
as null.  Parquet tables cannot drop a column in place, so ``drop_column`` rewrites the
remaining columns to a new location and re-registers the table there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_table(spark: SparkSession, name: str, df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to a new ``location`` and register it as table ``name``.

    Existing data at ``location`` is never replaced; the write fails instead."""
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'")
    return spark.table(name)


def add_column(spark: SparkSession, name: str, column: str, dtype: T.DataType) -> DataFrame:
    """Add a nullable column in place; existing rows read it as null."""
    spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS (`{column}` {dtype.simpleString()})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_rows(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append rows by column name; columns the rows lack are null."""
    target = spark.table(name)
    aligned = rows.unionByName(spark.createDataFrame([], target.schema), allowMissingColumns=True)
    aligned.select(*target.columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_column(spark: SparkSession, name: str, column: str, new_location: str) -> DataFrame:
    """Remove a column: rewrite the other columns to ``new_location`` and re-register.

    The old files are left in place (the table never overwrites what it reads).
    """
    current = spark.table(name)
    kept = current.drop(column)
    kept.write.mode("errorifexists").parquet(new_location)
    spark.sql(f"DROP TABLE {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{new_location}'")
    return spark.table(name)


def align_batches(batches: list[DataFrame]) -> DataFrame:
    """Batches written under different schema versions as one frame with the union of
    columns; a column a batch lacks is null there."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
