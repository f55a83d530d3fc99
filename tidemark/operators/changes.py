"""Change-log operators: filter, decode, validate, and fold changes into state.

A change log has the columns of a message log (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  Values are flattened rows
encoded as JSON with a string ``__deleted`` flag; a delete carries only its key fields and
a null value (tombstone) may follow it.

Decoding is one strict ``from_json`` per record with every field read as text; a value that
isn't exactly one JSON object is flagged as malformed instead of failing the job.
Typed columns come from ``try_cast``; a non-null field that does not convert makes the
record ``bad_type``.

Folding changes into state never uses a window over the key: the latest record per key
is ``max(struct(offset, row))`` grouped by key, which Spark aggregates partially on the
map side, so a key that holds a large share of the log is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import spec as S
from tidemark.functions.columns import micros_to_ntz

VALID = "valid"
MALFORMED = "malformed"
BAD_TYPE = "bad_type"

_DELETED = "__deleted"
_END = "__end_of_text"


def schema_table(topic: Column) -> Column:
    """``retail.oltp.orders`` -> ``oltp.orders``: the topic without its prefix."""
    return F.regexp_extract(topic, r"^[^.]*\.(.*)$", 1)


def captured_only(log: DataFrame, pattern: str = S.CAPTURE_PATTERN) -> DataFrame:
    """Keep records whose ``schema.table`` matches the whole pattern (case-sensitive)."""
    return log.where(schema_table(F.col("topic")).rlike(f"^(?:{pattern})$"))


def drop_tombstones(log: DataFrame) -> DataFrame:
    """Drop null-valued records; deletes, which carry a value, stay."""
    return log.where(F.col("value").isNotNull())


def topic_records(log: DataFrame, table: str) -> DataFrame:
    """Records of one captured table's topic.  The equality reaches the Parquet scan."""
    return log.where(F.col("topic") == F.lit(S.topic_of(table)))


def once_per_position(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Records read again share their position and all their content, so any copy will do.  The
    input is read once, and copies within a task are dropped before the shuffle.
    """
    return df.dropDuplicates(S.POSITION)


def json_object(text: Column, schema: T.StructType | T.MapType) -> Column:
    """``text`` decoded if it is exactly one JSON object, else null.

    A decoder stops at the end of the first value and ignores what follows.  So the text is put
    in an array, before an object that holds its hash: both are found only if nothing in the
    text has closed the array or added to it.  Single quotes aren't JSON.
    """
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    mark = F.xxhash64(text).cast("string")
    array = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    both = F.from_json(array, T.ArrayType(schema), {"allowSingleQuotes": "false"})
    whole = lambda a: (F.size(a) == 2) & (F.get(a, 1)[_END] == mark)
    return F.transform(F.array(both), lambda a: F.when(whole(a), a[0]))[0]


def delete_flag(text: Column, decoded: Column) -> Column:
    """``decoded``, the value of ``__deleted``, if it is the string "true" or "false", else null."""
    return F.when(decoded.isin("true", "false") & text.rlike(f'"{_DELETED}"\\s*:\\s*"'), decoded)


def _text_schema(fields: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _convert(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampNTZType):
        return micros_to_ntz(raw.try_cast("bigint"))
    return raw.try_cast(dtype)


def decode_changes(records: DataFrame, table: str, *, keep_text: bool = False,
                   extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Decode one captured table's non-null change records.

    Output columns: ``topic, partition, offset, record_ts``, the key columns typed from the
    key JSON, ``key_value`` (key JSON values in key order joined by ``|``), ``status``
    (``valid``, ``malformed`` or ``bad_type``), ``is_delete``, and the table's typed
    columns taken from the value.  ``value_text`` is added when ``keep_text``.
    Tombstones are dropped; fields unknown to the table are ignored, except those named
    in ``extra_text``, which are carried as text without affecting validity.
    """
    spec = S.change_spec(table)
    fields = spec.column_names
    value_schema = _text_schema(fields + list(extra_text) + [_DELETED])
    key_schema = _text_schema(spec.key)

    text = F.col("value").cast("string")
    v = json_object(text, value_schema)
    k = F.from_json(F.col("key").cast("string"), key_schema)

    base = drop_tombstones(records).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
        v.alias("_v"), k.alias("_k"), text.alias("value_text"),
    )

    typed = [_convert(F.col(f"_v.{f}"), t).alias(f) for f, t in spec.columns if f not in spec.key]
    key_typed = [_convert(F.col(f"_k.{f}"), spec.type_of(f)).alias(f) for f in spec.key]
    key_value = F.concat_ws("|", *[F.col(f"_k.{f}") for f in spec.key])

    deleted = delete_flag(F.col("value_text"), F.col(f"_v.{_DELETED}"))
    malformed = deleted.isNull()
    bad = F.lit(False)
    for f, t in spec.columns:
        if not isinstance(t, T.StringType):
            raw = F.col(f"_v.{f}")
            bad = bad | (raw.isNotNull() & _convert(raw, t).isNull())
    status = F.when(malformed, F.lit(MALFORMED)).when(bad, F.lit(BAD_TYPE)).otherwise(F.lit(VALID))

    return base.select(
        "topic", "partition", "offset", "record_ts",
        *key_typed,
        key_value.alias("key_value"),
        status.alias("status"),
        (deleted == F.lit("true")).alias("is_delete"),
        *typed,
        *[F.col(f"_v.{f}").alias(f) for f in extra_text],
        *(["value_text"] if keep_text else []),
    )


def decode_captured_once(log: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Status of every non-null record of several captured tables in one scan.

    One ``from_json`` over the union of the tables' fields (read as text) serves all
    topics; the type checks of each table apply to its own topic.  Returns
    ``table_name, topic, partition, offset, record_ts, key_value, status, is_delete,
    key_text, value_text``, one row per record (repeats kept).
    """
    tables = list(tables or S.CAPTURED)
    specs = {t: S.change_spec(t) for t in tables}
    fields = sorted({c for sp in specs.values() for c in sp.column_names})
    keys = sorted({k for sp in specs.values() for k in sp.key})
    text = F.col("value").cast("string")
    v = json_object(text, _text_schema(fields + [_DELETED]))
    k = F.from_json(F.col("key").cast("string"), _text_schema(keys))
    topics = {S.topic_of(t): t for t in tables}
    base = drop_tombstones(log).where(F.col("topic").isin(list(topics))).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
        v.alias("_v"), k.alias("_k"), F.col("key").cast("string").alias("key_text"),
        text.alias("value_text"))
    table_name = F.lit(None).cast("string")
    bad = F.lit(False)
    key_value = F.lit(None).cast("string")
    for t, sp in specs.items():
        on = F.col("topic") == F.lit(S.topic_of(t))
        table_name = F.when(on, F.lit(t)).otherwise(table_name)
        checks = F.lit(False)
        for f, dtype in sp.columns:
            if not isinstance(dtype, T.StringType):
                raw = F.col(f"_v.{f}")
                checks = checks | (raw.isNotNull() & _convert(raw, dtype).isNull())
        bad = F.when(on, checks).otherwise(bad)
        key_value = F.when(on, F.concat_ws("|", *[F.col(f"_k.{c}") for c in sp.key])) \
            .otherwise(key_value)
    deleted = delete_flag(F.col("value_text"), F.col(f"_v.{_DELETED}"))
    malformed = deleted.isNull()
    status = F.when(malformed, F.lit(MALFORMED)).when(bad, F.lit(BAD_TYPE)).otherwise(F.lit(VALID))
    return base.select(table_name.alias("table_name"), "topic", "partition", "offset", "record_ts",
                       key_value.alias("key_value"), status.alias("status"),
                       (deleted == F.lit("true")).alias("is_delete"), "key_text", "value_text")


def valid_changes(records: DataFrame, table: str) -> DataFrame:
    """Valid decoded changes of one table (malformed and badly typed records ignored)."""
    return decode_changes(records, table).where(F.col("status") == F.lit(VALID)).drop("status")


def state_columns(table: str) -> list[str]:
    """Row columns of a captured table, key first, as a current-state table holds them."""
    return S.change_spec(table).column_names


def latest_by_key(
    changes: DataFrame,
    key: list[str],
    row_columns: list[str],
    *,
    order: str = "offset",
    keep_deletes: bool = False,
) -> DataFrame:
    """The whole latest record per key by ``order``; deleted keys removed afterwards.

    Returns ``key + row_columns + [source_offset]`` and, with ``keep_deletes``, also
    ``is_delete`` (delete markers stay so a stale update cannot revive a key).  Fields are
    never mixed from different records.
    """
    payload = [c for c in row_columns if c not in key]
    latest = F.max(F.struct(F.col(order).alias("o"), F.col("is_delete").alias("d"),
                            *[F.col(c) for c in payload])).alias("_r")
    folded = changes.groupBy(*key).agg(latest)
    out = folded.select(*key, *[F.col(f"_r.{c}").alias(c) for c in payload],
                        F.col("_r.o").alias("source_offset"), F.col("_r.d").alias("is_delete"))
    if keep_deletes:
        return out
    return out.where(~F.col("is_delete")).drop("is_delete")


def current_state(log: DataFrame, table: str) -> DataFrame:
    """Current rows of a captured table rebuilt from its log."""
    spec = S.change_spec(table)
    return latest_by_key(valid_changes(topic_records(log, table), table), list(spec.key),
                         state_columns(table))


def merge_state(state: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Apply a batch of valid changes to stored state; the highest offset per key wins.

    ``state`` holds ``row columns, source_offset, is_delete``; so does the result.  Stale
    changes lose, deletes stay as markers, and applying a batch twice changes nothing.
    """
    spec = S.change_spec(table)
    cols = state_columns(table)
    both = state.select(*cols, F.col("source_offset").alias("offset"), "is_delete").unionByName(
        changes.select(*cols, "offset", "is_delete")
    )
    return latest_by_key(both, list(spec.key), cols, keep_deletes=True)


def visible(state: DataFrame) -> DataFrame:
    """Rows of stored state that are not delete markers."""
    return state.where(~F.col("is_delete")).drop("is_delete")
