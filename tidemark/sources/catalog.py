"""Namespaces and tables in a Spark catalog.

The catalog and table format are parameters: with a table-format connector configured
(``spark.sql.catalog.<name>``) the same calls create and read its tables; by default
tables are Parquet tables of the session catalog at a location the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def use_catalog(spark: SparkSession, catalog: str) -> None:
    spark.sql(f"SET CATALOG {_q(catalog)}")


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_q(namespace)}")


def create_table(spark: SparkSession, name: str, schema: T.StructType, *, fmt: str = "parquet",
                 location: str | None = None) -> DataFrame:
    """Create a typed table when absent and return it."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)} ({cols}) USING {fmt}{where}")
    return spark.table(name)


def append(df: DataFrame, name: str) -> None:
    """Append rows to a table by position of its columns."""
    df.write.insertInto(name)


def scan(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def list_catalogs(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW CATALOGS")


def list_namespaces(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW NAMESPACES")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {_q(namespace)}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table and clear cached data of it."""
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    spark.catalog.clearCache()


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop a namespace with its tables."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {_q(namespace)} CASCADE")
    spark.catalog.clearCache()
