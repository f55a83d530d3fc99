"""Audits added on top of the core jobs: payment reconciliation, key reuse, lateness."""

import pytest

from tests.conftest import SIZES, assert_same, folder
from tidemark.plans import changes as P
from tidemark.plans import model as M

CASES = [
    (M.order_payment_reconciliation, M.ORDER_PAYMENT_RECONCILIATION_SQL),
    (P.key_reuse_audit, P.KEY_REUSE_AUDIT_SQL),
    (P.lateness_profile, P.LATENESS_PROFILE_SQL),
    (P.daily_order_funnel, P.DAILY_ORDER_FUNNEL_SQL),
    (M.seller_delivery_performance, M.SELLER_DELIVERY_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("sf", SIZES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_added(spark, duck, sf, job, sql):
    rows = assert_same(job(spark, folder(sf)), duck(sf), sql)
    assert sum(rows.values()) > 0


def test_key_reuse_split_ranges(spark, duck):
    assert_same(P.key_reuse_audit(spark, folder("sf0.01"), bucket_size=2), duck("sf0.01"),
                P.KEY_REUSE_AUDIT_SQL)
