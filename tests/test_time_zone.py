"""Jobs that cut or bucket by UTC moments give the same rows under any session zone."""

import pytest

from tests.conftest import assert_same, folder
from tidemark.plans import changes as P
from tidemark.plans import layout as Y
from tidemark.plans import model as M
from tidemark.plans import profiles as Q


@pytest.fixture
def sao_paulo(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", [
    (P.replay_as_of, P.ORDERS_AS_OF_SQL),
    (P.late_change_partition_refresh, P.LATE_CHANGE_PARTITION_REFRESH_SQL),
    (P.customers_scd2_history, P.CUSTOMERS_SCD2_HISTORY_SQL),
    (M.fact_order_items, M.FACT_ORDER_ITEMS_SQL),
    (Y.partitioned_write, Y.PARTITIONED_WRITE_SQL),
])
def test_same_rows_in_another_zone(sao_paulo, duck, job, sql):
    assert_same(job(sao_paulo, folder("sf0.01")), duck("sf0.01"), sql)


def test_cardinality_dates_in_another_zone(sao_paulo, duck):
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"]
           for r in Q.partition_cardinality_estimate(sao_paulo, folder("sf0.01")).collect()}
    exact = {(t, c): n for t, c, n in duck("sf0.01").sql(Q.PARTITION_CARDINALITY_EXACT_SQL).fetchall()}
    assert abs(got[("change_log", "timestamp_date")] - exact[("change_log", "timestamp_date")]) \
        <= 0.05 * exact[("change_log", "timestamp_date")]
