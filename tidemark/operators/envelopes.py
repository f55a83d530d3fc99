"""Change envelopes: derive them from two snapshots, flatten them, route and encode them.

An envelope row has ``op`` (``c``, ``u``, ``d`` or ``r`` for a snapshot read), ``before``
and ``after`` row structs, and the key.  ``snapshot_changes`` compares two snapshots with
one full outer join on the key, so it sees net changes only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.log import partition_for

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT,
                "timestampFormat": TIMESTAMP_FORMAT + "XXX"}


def snapshot_changes(old: DataFrame, new: DataFrame, key: Sequence[str], *,
                     schema: str = "oltp", table: str = "") -> DataFrame:
    """Envelopes ``op, <key>, before, after, source`` for keys whose whole row differs.

    ``c``: key only in ``new``; ``d``: only in ``old``; ``u``: in both with a different row
    (nulls compare equal).  Both snapshots must hold one row per key.  ``source`` names
    the schema and table the change belongs to.
    """
    key = list(key)
    cols = old.columns
    o = old.select(*key, F.struct(*[F.col(c) for c in cols]).alias("before"))
    n = new.select(*key, F.struct(*[F.col(c) for c in cols]).alias("after"))
    both = o.join(n, key, "full")
    op = (F.when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u")))
    source = F.struct(F.lit(schema).alias("schema"), F.lit(table).alias("table"))
    return both.select(op.alias("op"), *key, "before", "after", source.alias("source")) \
        .where(F.col("op").isNotNull())


def captured_envelopes(envelopes: DataFrame, pattern: str) -> DataFrame:
    """Envelopes whose ``schema.table`` matches the whole capture pattern."""
    name = F.concat_ws(".", F.col("source.schema"), F.col("source.table"))
    return envelopes.where(name.rlike(f"^(?:{pattern})$"))


def unwrap(envelopes: DataFrame, keep: Sequence[str] = ("op",)) -> DataFrame:
    """The new state of each created or updated row; deletes give no row."""
    return envelopes.where(F.col("after").isNotNull()).select(*keep, "after.*")


def delete_rewrite(envelopes: DataFrame, key: Sequence[str], flag: str = "__deleted") -> DataFrame:
    """Flatten envelopes: ``c``/``u`` give the after image flagged ``"false"``; ``d`` gives
    a row holding only the key (from the before image) flagged ``"true"``."""
    fields = envelopes.schema["before"].dataType.fieldNames()
    is_delete = F.col("op") == F.lit("d")
    out = []
    for f in fields:
        if f in key:
            out.append(F.when(is_delete, F.col(f"before.{f}")).otherwise(F.col(f"after.{f}")).alias(f))
        else:
            out.append(F.when(is_delete, F.lit(None)).otherwise(F.col(f"after.{f}")).alias(f))
    out.append(F.when(is_delete, F.lit("true")).otherwise(F.lit("false")).alias(flag))
    return envelopes.select(*out)


def encoded_key(key: Sequence[str]) -> Column:
    """The primary-key fields as UTF-8 JSON, the form in which a record's key is published."""
    return F.encode(F.to_json(F.struct(*[F.col(k) for k in key]), JSON_OPTIONS), "UTF-8")


def route(rows: DataFrame, topic: str, key: Sequence[str], *, partitions: int = 3,
          key_prefix: str = "key_") -> DataFrame:
    """Name the topic of each row and split off its key; the partition depends on the key only."""
    key_cols = [F.col(k).alias(f"{key_prefix}{k}") for k in key]
    return rows.select(F.lit(topic).alias("topic"), *key_cols,
                       partition_for(encoded_key(key), partitions).alias("partition"),
                       *rows.columns)


def to_json_value(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A JSON text per row with every field present (nulls as ``null``), microsecond times."""
    columns = list(columns or rows.columns)
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def from_json_value(text: Column, schema: T.StructType) -> Column:
    """Decode JSON text written by :func:`to_json_value` with a declared schema."""
    return F.from_json(text, schema, JSON_OPTIONS)


def encode_records(rows: DataFrame, key: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """UTF-8 JSON ``key`` (primary-key fields) and ``value`` (the flattened row) as bytes."""
    return rows.select(
        *rows.columns,
        encoded_key(key).alias("key"),
        F.encode(to_json_value(rows, value_columns), "UTF-8").alias("value"))


def to_avro_records(rows: DataFrame, key: Sequence[str], key_schema: str, value_schema: str,
                    key_schema_id: int, value_schema_id: int) -> DataFrame:
    """Binary Avro key and value with separate schemas, tagged with their registry ids.

    Needs Spark's Avro module on the classpath.
    """
    from pyspark.sql.avro.functions import to_avro

    return rows.select(
        F.lit(key_schema_id).alias("key_schema_id"),
        to_avro(F.struct(*[F.col(k) for k in key]), key_schema).alias("key"),
        F.lit(value_schema_id).alias("value_schema_id"),
        to_avro(F.struct(*[F.col(c) for c in rows.columns]), value_schema).alias("value"))


def from_avro_records(records: DataFrame, value_schemas: dict[int, str]) -> DataFrame:
    """Decode Avro values written under several registered schema versions.

    Each version is decoded with its own schema and the results are aligned by name, so
    columns a version lacks read as null.
    """
    from pyspark.sql.avro.functions import from_avro

    parts = [records.where(F.col("value_schema_id") == sid)
             .select(from_avro(F.col("value"), schema).alias("v")).select("v.*")
             for sid, schema in sorted(value_schemas.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
