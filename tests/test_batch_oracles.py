"""Per-batch, chunk-result, upsert and whole-job results against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.helpers import duck
from tillroll.operators import approx
from tillroll.plans import queries as Q


def test_distinct_estimates_within_five_percent(spark, sf001):
    inv = Q.approx_invoice_count(spark, sf001).collect()[0][0]
    cus = Q.approx_known_customers(spark, sf001).collect()[0][0]
    exact_inv = duck(sf001, approx.EXACT_INVOICE_COUNT_SQL).rows[0][0]
    exact_cus = duck(sf001, approx.EXACT_KNOWN_CUSTOMERS_SQL).rows[0][0]
    assert abs(inv - exact_inv) <= 0.05 * exact_inv
    assert abs(cus - exact_cus) <= 0.05 * exact_cus


@pytest.mark.parametrize(
    "job,truth,key,value",
    [
        (Q.approx_top_products, Q.product_units, "description", "total_quantity"),
        (Q.approx_top_customers, Q.customer_spend, "customer_id", "total_spent"),
    ],
)
def test_heavy_hitters_bounds(spark, sf001, job, truth, key, value):
    exact = {r[key]: r[value] for r in truth(spark, sf001).collect()}
    cut = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    got = job(spark, sf001).collect()
    assert len(got) == min(10, len(exact))
    listed = {r[0]: r[1] for r in got}
    for k, est in listed.items():
        assert abs(est - exact[k]) <= 0.01 * exact[k]
        assert exact[k] >= 0.98 * cut
    for k, v in exact.items():
        if v >= 1.02 * cut:
            assert k in listed
