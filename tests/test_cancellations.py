"""Cancelled lines against taking units back one line at a time, and the report without them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.lines import make_lines
from tillroll.functions import expressions as X
from tillroll.plans import analysis


def plain_matches(current) -> Counter:
    """Takes back units line by line, from the oldest sale on."""
    products, found = defaultdict(lambda: ([], [])), Counter()
    for r in current.withColumn("time", X.parse_invoice_time("invoice_date")).collect():
        line = [r["time"], r["file_name"], r["row_no"]]
        keyed = None not in (r["customer_id"], r["description"], r["time"])
        key = r["customer_id"], r["description"]
        if (r["invoice"] or "").startswith("C"):
            if (r["quantity"] or 0) < 0 and keyed:
                products[key][1].append([*line, -r["quantity"]])
            elif (r["quantity"] or 0) < 0:
                found[(*line[1:], None, None, -r["quantity"])] += 1
        elif (r["quantity"] or 0) > 0 and (r["price"] or 0) > 0 and keyed:
            products[key][0].append([*line, r["quantity"]])
    for sales, cancelled in products.values():
        sales.sort()
        for time, file_name, row_no, wanted in sorted(cancelled):
            for sale in sales:
                taken = min(wanted, sale[3]) if sale[0] < time else 0
                if taken:
                    found[file_name, row_no, sale[1], sale[2], taken] += 1
                    sale[3] -= taken
                    wanted -= taken
            if wanted:
                found[file_name, row_no, None, None, wanted] += 1
    return found


def made_up_lines(spark, count: int):
    pick = random.Random(count)
    rows = []
    for _ in range(count):
        cancelled = pick.random() < 0.4
        rows.append(
            dict(
                invoice=f"C{pick.randrange(9)}" if cancelled else pick.choice(["1", "2", None, "c3"]),
                quantity=pick.choice([1, 2, 3, 9000, None]) if not cancelled else -pick.choice([1, 2, 5, 12000]),
                description=pick.choice(["MUG", "MUG", "CUP", None]),
                customer_id=pick.choice([1, 1, 2, None]),
                invoice_date=pick.choice([f"2021-01-{pick.randint(1, 9):02} 10:0{pick.randrange(3)}:00", None] + ["1/5/2021 9:30"] * 2),
                price=pick.choice([0.1, 2.5, 0.0]),
            )
        )
    return make_lines(spark, rows)


def report(spark, lines, folder) -> dict:
    return {(r["section"], r["key"]): r["value"] for r in analysis.net_sales_report(lines, str(folder)).collect()}


def test_report_leaves_out_cancelled_units(spark, tmp_path):
    lines = make_lines(
        spark,
        [
            dict(invoice="1", quantity=5, price=2.0, country="A"),
            dict(invoice="2", quantity=1, price=3.0, country=None, invoice_date="2021-02-01 08:00:00"),
            dict(invoice="C3", quantity=-4, invoice_date="2021-01-09 08:00:00"),
            dict(invoice="C4", quantity=-3, invoice_date="2021-03-09 08:00:00"),
        ],
    )
    assert report(spark, lines, tmp_path / "a") == {("total_revenue", ""): 0.0, ("unmatched_units", ""): 1.0}
    assert report(spark, lines.limit(0), tmp_path / "b") == {("total_revenue", ""): 0.0, ("unmatched_units", ""): 0.0}
    found = report(spark, lines.filter("invoice <> 'C4'"), tmp_path / "c")
    assert found == {
        ("total_revenue", ""): 5.0,
        ("unmatched_units", ""): 0.0,
        ("avg_order_value", ""): 2.5,
        ("top_products", "MUG"): 2.0,
        ("revenue_by_country", "A"): 2.0,
        ("top_customers", "7"): 5.0,
        ("monthly_sales", "2021-01"): 2.0,
        ("monthly_sales", "2021-02"): 3.0,
    }
