"""Customer scores, product sets and repeated deliveries: against equivalent SQL, and on hand-made lines."""

from __future__ import annotations

import datetime
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows, duck
from tests.lines import make_lines
from tillroll.operators import baskets, customers, deliveries
from tillroll.plans import queries as Q

CASES = [
    (Q.customer_scores, customers.CUSTOMER_SCORES_SQL),
    (Q.redelivery_changes, deliveries.REDELIVERY_CHANGES_SQL),
    (Q.net_monthly_sales, deliveries.NET_MONTHLY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001, sql))


def test_equal_customers_score_alike(spark):
    lines = make_lines(spark, [dict(customer_id=k, invoice=str(k), price=float(max(k, 4))) for k in range(10)])
    found = {r["customer_id"]: r for r in customers.customer_scores(customers.customer_purchases(lines)).collect()}
    assert {r["recency_score"] for r in found.values()} == {r["frequency_score"] for r in found.values()} == {1}
    assert [found[k]["spend_score"] for k in range(10)] == [1, 1, 1, 1, 1, 3, 4, 4, 5, 5]
    assert customers.customer_scores(customers.customer_purchases(lines.limit(0))).collect() == []


def test_product_sets_match_counting_every_set(spark):
    bought = {n: {p for p in range(2, 9) if n % p == 0} or {n} for n in range(1, 301)}
    lines = make_lines(spark, [dict(invoice=str(n), description=f"P{p}") for n, products in bought.items() for p in products for _ in range(2)])
    held = {frozenset(s): 0 for size in range(1, 8) for s in combinations(range(2, 9), size)}
    for products in held:
        held[products] = sum(products <= b for b in bought.values())
    found = {frozenset(int(p[1:]) for p in r["products"]): r for r in baskets.frequent_product_sets(baskets.invoice_products(lines)).collect()}
    assert {s: r["invoices"] for s, r in found.items()} == {s: n for s, n in held.items() if len(s) > 1 and n >= 3}
    pair = found[frozenset({2, 3})]
    assert pair["products"] == ["P2", "P3"] and pair["support"] == 50 / 300 and pair["lift"] == pytest.approx(1)
    assert baskets.frequent_product_sets(baskets.invoice_products(lines.limit(0))).collect() == []


def test_sets_are_counted_where_the_baskets_are(spark, monkeypatch):
    # all 31 sets of five products, over several batches of baskets and of sets
    monkeypatch.setattr(baskets, "SETS_AT_ONCE", 4)
    lines = make_lines(spark, [dict(invoice=str(n), description=f"P{k}") for n in range(200) for k in range(5) if n % (k + 2)])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        found = {tuple(r["products"]): r["invoices"] for r in baskets.frequent_product_sets(baskets.invoice_products(lines)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    sets = [s for size in range(2, 6) for s in combinations(range(5), size)]
    assert found == {tuple(f"P{k}" for k in s): sum(all(n % (k + 2) for k in s) for n in range(200)) for s in sets}


def test_no_product_is_frequent_enough(spark):
    lines = make_lines(spark, [dict(invoice=str(n), description=f"P{n}") for n in range(150)])
    found = baskets.frequent_product_sets(baskets.invoice_products(lines))
    assert found.collect() == [] and found.columns == ["products", "invoices", "support", "lift"]


@pytest.fixture(scope="module")
def delivered_twice(spark):
    first, second = (datetime.datetime(2021, 2, day) for day in (1, 2))
    nan = float("nan")
    return make_lines(
        spark,
        [
            dict(row_no=1, loaded_at=first, price=nan, country=None),
            dict(row_no=2, loaded_at=first, quantity=3),
            dict(row_no=3, loaded_at=first),
            dict(row_no=1, loaded_at=second, price=nan, country=None),
            dict(row_no=2, loaded_at=second, quantity=4, country=None),
            dict(row_no=2, loaded_at=second, quantity=4, country=None),
            dict(row_no=4, loaded_at=second, invoice="C9", quantity=-1, price=0.5, description=None),
            dict(row_no=5, loaded_at=second, invoice="C9", quantity=None, invoice_date="3/1/2021 8:00"),
        ],
    )


def test_redelivery_changes(delivered_twice):
    found = {r["row_no"]: (r["change"], r["changed_columns"]) for r in deliveries.redelivery_changes(delivered_twice).collect()}
    assert found == {2: ("changed", ["quantity", "country"]), 3: ("removed", []), 4: ("added", []), 5: ("added", [])}


def test_net_monthly_sales(delivered_twice):
    found = {tuple(r) for r in deliveries.net_monthly_sales(delivered_twice).collect()}
    assert found == {("2021-01", 4.0, 0.5, 3.5), ("2021-03", 0.0, 0.0, 0.0)}
