"""Breakdowns on hand-made lines."""

from __future__ import annotations

import pytest

from tests.lines import make_lines
from tillroll.operators import breakdowns, cleaning


@pytest.fixture(scope="module")
def lines(spark):
    return make_lines(
        spark,
        [
            dict(invoice="1", description="MUG", quantity=2, price=1.5, customer_id=1, country="France", invoice_date="2021-01-05 10:00:00"),
            dict(invoice="2", description="Mug ", quantity=1, price=2.0, customer_id=1, country="France", invoice_date="2/5/2021 9:30"),
            dict(invoice="3", description="CAFÉ", quantity=1, price=4.0, customer_id=2, country="France", invoice_date="2021-01-07 10:00:00"),
            dict(invoice="C4", description="MUG", quantity=-3, price=1.5, customer_id=2, country="France", invoice_date="2021-03-07 10:00:00"),
            dict(invoice="C5", description="CAFÉ", quantity=None, price=4.0, customer_id=2, country=None, invoice_date=None),
        ],
    )


def test_country_monthly_revenue(lines):
    found = breakdowns.country_monthly_revenue(cleaning.clean_transactions(lines)).collect()
    assert {tuple(r) for r in found} == {("France", "2021-01", 7.0), ("France", "2021-02", 2.0)}


def test_returns_by_product(lines):
    assert {tuple(r) for r in breakdowns.returns_by_product(lines).collect()} == {("MUG", 3, 4.5), ("CAFÉ", 0, 0.0)}


def test_customer_repeat_rate(lines):
    found = breakdowns.customer_repeat_rate(cleaning.clean_transactions(lines)).collect()
    assert {tuple(r) for r in found} == {("2021-01", 2, 1, 0.5), ("2021-02", 1, 1, 1.0)}


def test_product_code_variants(lines):
    found = {(r["description"], r["lines"], r["variants"]) for r in breakdowns.product_code_variants(lines).collect()}
    assert found == {("MUG", 2, 2), ("Mug ", 1, 2), ("CAFÉ", 1, 2), ("CAFÉ", 1, 2)}
