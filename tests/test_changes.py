"""Change-log jobs compared with their reference SQL on the small tables and the odd copy."""

import pytest

from tests.conftest import SIZES, assert_same, folder
from tidemark.plans import changes as P



@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", [
    (P.orders_current_from_log, P.ORDERS_CURRENT_FROM_LOG_SQL),
    (P.order_items_current_from_log, P.ORDER_ITEMS_CURRENT_FROM_LOG_SQL),
    (P.customers_current_from_log, P.CUSTOMERS_CURRENT_FROM_LOG_SQL),
    (P.replay_as_of, P.ORDERS_AS_OF_SQL),
    (P.cdc_merge, P.ORDERS_CURRENT_FROM_LOG_SQL),
    (P.incremental_merge_batches, P.ORDERS_CURRENT_FROM_LOG_SQL),
])
def test_state_jobs(spark, duck, sf, job, sql):
    rows = assert_same(job(spark, folder(sf)), duck(sf), sql)
    assert sum(rows.values()) > 0
