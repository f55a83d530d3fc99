"""Log-level jobs: decode, quarantine, audits, histories and lateness."""

import pytest

from tests.conftest import SIZES, assert_same, folder
from tidemark.plans import changes as P



@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", [
    (P.silver_change_decode, P.SILVER_CHANGE_DECODE_SQL),
    (P.change_record_quarantine, P.CHANGE_RECORD_QUARANTINE_SQL),
    (P.cdc_drop_tombstones, P.CDC_DROP_TOMBSTONES_SQL),
    (P.cdc_table_filter, P.CDC_TABLE_FILTER_SQL),
    (P.topic_offset_audit, P.TOPIC_OFFSET_AUDIT_SQL),
    (P.order_status_history, P.ORDER_STATUS_HISTORY_SQL),
    (P.schema_history, P.SCHEMA_HISTORY_SQL),
    (P.schema_align, P.SCHEMA_ALIGN_SQL),
    (P.customers_scd2_history, P.CUSTOMERS_SCD2_HISTORY_SQL),
    (P.restrict_delete, P.RESTRICT_DELETE_SQL),
    (P.late_data_split, P.LATE_DATA_SPLIT_SQL),
    (P.late_change_partition_refresh, P.LATE_CHANGE_PARTITION_REFRESH_SQL),
])
def test_log_jobs(spark, duck, sf, job, sql):
    assert_same(job(spark, folder(sf)), duck(sf), sql)


@pytest.mark.parametrize("bucket", [1, 3, 64])
def test_history_and_lateness_split_ranges(spark, duck, bucket):
    """Tiny offset ranges force every group across many ranges; results must not change."""
    con = duck("sf0.01")
    assert_same(P.customers_scd2_history(spark, folder("sf0.01"), bucket_size=bucket), con,
                P.CUSTOMERS_SCD2_HISTORY_SQL)
    assert_same(P.late_data_split(spark, folder("sf0.01"), bucket_size=bucket), con,
                P.LATE_DATA_SPLIT_SQL)


def test_quarantine_and_valid_cover_all_captured_positions(spark, duck):
    con = duck("sf0.01")
    valid = P.silver_change_decode(spark, folder("sf0.01")).count()
    bad = P.change_record_quarantine(spark, folder("sf0.01"))
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"malformed", "bad_type"} and reasons
    total = con.sql(
        "SELECT count(*) FROM (SELECT DISTINCT topic, \"partition\", \"offset\" FROM change_log "
        "WHERE value IS NOT NULL AND topic IN ('retail.oltp.customers','retail.oltp.sellers',"
        "'retail.oltp.products','retail.oltp.orders','retail.oltp.order_items',"
        "'retail.oltp.order_payments','retail.oltp.order_reviews'))").fetchall()[0][0]
    assert valid + bad.count() == total
