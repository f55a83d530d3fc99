"""Jobs that use or rewrite the stored change history.

Each job returns its result table; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec as S
from tidemark.functions.columns import ntz_micros
from tidemark.operators import changes as C
from tidemark.operators.joins import semi_filter
from tidemark.operators.ordered import max_before
from tidemark.plans.changes import CUSTOMERS_SCD2_HISTORY_SQL, ORDERS_CURRENT_FROM_LOG_SQL, current_sql, decoded_topic_sql
from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_extract, read_log

#: A customer's records and orders are searched together within so many microseconds.
SEARCH_RANGE = 30 * 86_400_000_000
VERSION_COLUMNS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def with_version_at(rows: DataFrame, key: str, at: F.Column, versions: DataFrame, *,
                    search_range: int = SEARCH_RANGE) -> DataFrame:
    """Add ``version``, the newest of ``versions`` that ``key`` had at a time; null if it had none.

    ``at`` is in microseconds.  ``versions`` has ``key``, ``at`` and ``version``, a struct that
    sorts by age.  Rows and versions are sorted together by time and each row takes the largest
    version before it, so no row is paired with all versions of its key.  Keys are searched in
    ranges of time, which spreads one with very many versions or rows over tasks.
    """
    found = F.col("_row").isNotNull()
    kind = versions.schema["version"].dataType
    # At equal times a version, which has an even number, comes before the row.
    asked = rows.select(F.struct(*rows.columns).alias("_row"), F.col(key).alias("_key"), (at * 2 + 1).alias("_at"),
                        F.lit(None).cast(kind).alias("_version"))
    known = versions.select(F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), F.col(key).alias("_key"),
                            (F.col("at") * 2).alias("_at"), F.col("version").alias("_version"))
    timed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    matched = max_before(asked.unionByName(known).where(timed), ["_key"], "_at", "_version",
                         bucket_size=2 * search_range, out="version").where(found).select("_row.*", "version")
    return matched.unionByName(asked.where(~timed).select("_row.*", F.col("_version").alias("version")))


def orders_with_customer_version(spark: SparkSession, folder: str, search_range: int = SEARCH_RANGE) -> DataFrame:
    """Current orders with the customer's address as it was known at the time of purchase.

    The columns are null if the customer wasn't known then, or was deleted.
    """
    log = read_log(spark, folder)
    base = run_dir(spark, "orders_with_customers")
    orders = C.current_state(log, "orders").select("order_id", "customer_id", "order_purchase_timestamp")
    records = C.valid_changes(C.topic_records(log, "customers"), "customers")
    versions = records.select("customer_id", F.unix_micros("record_ts").alias("at"),
                              F.struct("offset", "is_delete", *VERSION_COLUMNS).alias("version"))
    found = with_version_at(orders, "customer_id", ntz_micros("order_purchase_timestamp"), versions, search_range=search_range)
    known = lambda c: F.when(~F.col("version.is_delete"), F.col(f"version.{c}"))
    return persist(found.select(*orders.columns, known("offset").alias("customer_source_offset"),
                                *(known(c).alias(c) for c in VERSION_COLUMNS)), f"{base}/orders")


ORDERS_WITH_CUSTOMER_VERSION_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, v.source_offset AS customer_source_offset,
       v.customer_zip_code_prefix, v.customer_city, v.customer_state
FROM ({ORDERS_CURRENT_FROM_LOG_SQL}) o LEFT JOIN ({CUSTOMERS_SCD2_HISTORY_SQL}) v
  ON v.customer_id = o.customer_id AND v.valid_from <= timezone('UTC', o.order_purchase_timestamp)
 AND (v.valid_to IS NULL OR timezone('UTC', o.order_purchase_timestamp) < v.valid_to)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.source_offset DESC NULLS LAST) = 1"""


def erase_deleted(history: DataFrame, table: str) -> DataFrame:
    """A topic's records without what they say of keys that are deleted for good.

    ``history`` has one record for each position of the topic.  A key is erased if its last
    valid record is a delete.  Its records lose their values, also undecodable ones; valid
    deletes stay, as they hold nothing but the key.  ``erased`` marks replaced values.
    """
    key = list(S.change_spec(table).key)
    decoded = C.decode_changes(history, table)
    valid = F.col("status") == C.VALID
    last = decoded.where(valid).groupBy(*key).agg(F.max_by("is_delete", "offset").alias("gone"))
    told = decoded.where(~(valid & F.col("is_delete"))).select(*key, "partition", "offset")
    replaced = semi_filter(told, last.where("gone"), key).select("partition", "offset", F.lit(True).alias("erased"))
    erased = F.coalesce("erased", F.lit(False))
    return history.join(replaced, ["partition", "offset"], "left").select(
        *[c for c in history.columns if c != "value"], F.when(~erased, F.col("value")).alias("value"), erased.alias("erased"))


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customers' change history, written anew without the data of deleted customers."""
    base = run_dir(spark, "erased_customers")
    history = persist(C.once_per_position(C.topic_records(read_log(spark, folder), "customers")), f"{base}/history")
    cleaned = persist(erase_deleted(history, "customers"), f"{base}/cleaned")
    return cleaned.select("partition", "offset", "key", "value", "timestamp", "erased")


ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH decoded AS ({decoded_topic_sql('customers')}),
gone AS (SELECT customer_id FROM decoded WHERE status = 'valid' GROUP BY customer_id
         HAVING arg_max(is_delete, "offset")),
told AS (SELECT DISTINCT "partition", "offset" FROM decoded
         WHERE customer_id IN (SELECT customer_id FROM gone) AND NOT (status = 'valid' AND is_delete))
SELECT DISTINCT l."partition", l."offset", l.key, CASE WHEN t."offset" IS NULL THEN l.value END AS value,
       l."timestamp", t."offset" IS NOT NULL AS erased
FROM change_log l LEFT JOIN told t ON t."partition" = l."partition" AND t."offset" = l."offset"
WHERE l.topic = '{S.topic_of('customers')}'"""


def compare_tables(source: DataFrame, copy: DataFrame, key: list[str]) -> DataFrame:
    """For each key of either table ``outcome``: matching, differing, only_source or only_copy.

    ``copy`` has one row for each key, ``source`` may have several: one equal row is enough.
    Rows are equal if all columns of ``source`` are; nulls are equal.  Keys are never null.
    """
    rest = [c for c in source.columns if c not in key]
    # A struct without a null around it also tells a row of nulls from no row.
    left = source.distinct().select(*key, F.struct(*rest, F.lit(1).alias("_n")).alias("_source"))
    right = copy.select(*key, F.struct(*[F.col(c).cast(source.schema[c].dataType) for c in rest], F.lit(1).alias("_n")).alias("_copy"))
    both = left.join(right, key, "full")
    outcome = (F.when(F.bool_or(F.col("_copy").isNull()), "only_source").when(F.bool_or(F.col("_source").isNull()), "only_copy")
               .when(F.bool_or(F.col("_source") == F.col("_copy")), "matching").otherwise("differing"))
    return both.groupBy(*key).agg(outcome.alias("outcome"))


def source_lake_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each captured table's extract with its copy rebuilt from the change log.

    The keys that differ or are on one side only are written to a report table.
    """
    log, base = read_log(spark, folder), run_dir(spark, "reconcile")
    for table in S.CAPTURED:
        spec = S.change_spec(table)
        extract = read_extract(spark, folder, S.SOURCE_OF[table], rename=True)
        extract = extract.select(*[F.col(c).cast(spec.type_of(c)).alias(c) for c in extract.columns])
        compared = compare_tables(extract, C.current_state(log, table), list(spec.key))
        compared.select(F.concat_ws("|", *spec.key).alias("key_value"), "outcome").write.parquet(f"{base}/keys/table_name={table}")
    keys = spark.read.option("basePath", f"{base}/keys").parquet(f"{base}/keys")
    keys.where("outcome <> 'matching'").write.partitionBy("table_name").parquet(f"{base}/report")
    count = lambda *outcomes: F.count_if(F.col("outcome").isin(*outcomes))
    tables = spark.createDataFrame([(t,) for t in S.CAPTURED], "table_name string")  # also those without any key
    return tables.join(keys, "table_name", "left").groupBy("table_name").agg(
        count("only_source", "matching", "differing").alias("source_keys"), count("only_copy", "matching", "differing").alias("lake_keys"),
        count("only_source").alias("only_source"), count("only_copy").alias("only_lake"),
        count("matching").alias("matching"), count("differing").alias("differing"))


def _reconcile_sql(table: str) -> str:
    spec, source = S.change_spec(table), S.SOURCE_OF[table]
    named = [(c, S.PRODUCT_RENAMES.get(c, c)) for c in S.EXTRACTS[source].column_names]
    on = " AND ".join(f"s.{k} = l.{k}" for k in spec.key)
    same = " AND ".join(f"s.{a} IS NOT DISTINCT FROM l.{b}" for a, b in named)
    keys = ", ".join(f"coalesce(s.{k}, l.{k})" for k in spec.key)
    return f"""
    SELECT '{table}' AS table_name, count(*) FILTER (WHERE s) AS source_keys, count(*) FILTER (WHERE l) AS lake_keys,
           count(*) FILTER (WHERE s AND NOT l) AS only_source, count(*) FILTER (WHERE l AND NOT s) AS only_lake,
           count(*) FILTER (WHERE s AND l AND same) AS matching, count(*) FILTER (WHERE s AND l AND NOT same) AS differing
    FROM (SELECT bool_or(s.{spec.key[0]} IS NOT NULL) AS s, bool_or(l.{spec.key[0]} IS NOT NULL) AS l, bool_or({same}) AS same
          FROM {source} s FULL JOIN ({current_sql(table)}) l ON {on} GROUP BY {keys})"""


SOURCE_LAKE_RECONCILE_SQL = " UNION ALL ".join(_reconcile_sql(t) for t in S.CAPTURED)
