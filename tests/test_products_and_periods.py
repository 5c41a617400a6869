"""Customers of periods, unusual prices, misspelt names and purchases in a row, each against a plain version."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest

from tests.helpers import assert_same_rows, duck
from tests.lines import make_lines
from tillroll.operators import misspellings, periods, prices, sequences
from tillroll.plans import queries as Q


def test_customers_of_periods_are_close_to_exact_counts(spark, sf001):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in Q.customers_in_period(spark, sf001).collect()}
    exact = {row[:2]: row[2:] for row in duck(sf001, periods.CUSTOMERS_IN_PERIOD_SQL).rows}
    assert found.keys() == exact.keys()
    for period, (one, other, shared) in exact.items():
        assert found[period] == pytest.approx((one, other, shared), abs=0.05 * min(one, other))


def test_full_sketches_still_tell_shared_customers(spark):
    months = {"2021-01": range(60_000), "2021-03": range(30_000, 120_000), "2021-04": range(5)}
    rows = [(f"{month}-05 10:00:00", customer) for month, customers in months.items() for customer in customers]
    found = periods.customers_in_periods(periods.summarize_customers(spark.createDataFrame(rows, "invoice_date string, customer_id long")))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert len(found) == 6 + 3 + 1
    assert found["2021-01", "2021-03"] == pytest.approx((60_000, 90_000, 30_000), rel=0.05)
    *each, shared = found["2021-Q1", "2021-Q2"]
    assert each == pytest.approx([120_000, 5], rel=0.05) and 0 <= shared <= 0.05 * 120_000
    assert found["2021", "2021"] == pytest.approx((120_000,) * 3, rel=0.05)


def edits(one: str, two: str) -> int:
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        row, last = [i], row
        for j, b in enumerate(two, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def test_near_names_match_comparing_all_pairs(spark):
    pick, texts = random.Random(6), ["", "  ", "A", "b", "É", "É x", "e x"]
    for size in (2, 3, 5, 8, 9, 10, 11, 12, 15, 30, 900):
        for _ in range(4):
            text = "".join(pick.choices("abcdéfgh " if size > 9 else "ab ", k=size))
            texts.append(text)
            for _ in range(4):  # made-up misspellings of misspellings
                at = pick.randrange(len(text))
                text = text[:at] + pick.choice(["", "z", text[at] * 2]) + text[at + 1 :] or "a"
                texts += [text.upper()] * pick.randint(1, 3)
    lines = make_lines(spark, [dict(description=t) for t in [*texts, None]])
    names = misspellings.product_names(lines)
    count = {r["name"]: r["lines"] for r in names.collect()}
    assert sum(count.values()) == len(texts) - sum(not t.strip() for t in texts) and "éx" in count
    wanted = set()
    for a in count:
        for b in count:
            if (-count[a], a) < (-count[b], b) and abs(len(a) - len(b)) <= 2 and (n := edits(a, b)) <= 2:
                wanted.add((a, b, n, count[a], count[b]))
    found = [tuple(r) for r in misspellings.misspelt_products(names).collect()]
    assert set(found) == wanted and len(found) == len(wanted) > 50
    assert misspellings.misspelt_products(names.limit(0)).collect() == []


def test_names_of_the_same_words_are_hardly_compared(spark):
    words = ["paper", "glass", "metal", "plum", "ruby", "mint", "lantern", "candle"]
    texts = ["".join(w) for w in itertools.permutations(words, 4)]
    keys = misspellings.shared_keys(spark.createDataFrame([(t, 1) for t in texts], "name string, lines long"))
    assert keys.join(keys.withColumnRenamed("id", "other"), "shared").filter("id < other").count() < len(texts)


def test_long_misspelt_names_are_found(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices("abcdefgh", k=size)) for size in range(44, 60)]
    near = [t[:20] + "z" + t[20:40] + t[41:] + "z" * (k % 2) for k, t in enumerate(texts)]  # made-up misspellings
    names = spark.createDataFrame([(t, 2) for t in texts] + [(t, 1) for t in near], "name string, lines long")
    found = {(r["name"], r["similar_name"]) for r in misspellings.misspelt_products(names).collect()}
    wanted = {(a, b) for k, (a, b) in enumerate(zip(texts, near)) if k % 2 == 0}
    assert found == wanted


def test_purchases_in_a_row_match_equivalent_sql(spark, sf0001):
    assert_same_rows(Q.purchase_sequences(spark, sf0001), duck(sf0001, sequences.PURCHASE_SEQUENCES_SQL))


def test_only_the_very_next_purchase_counts(spark):
    days = {"1": ("2021-01-01", "A"), "2": ("2021-01-02", "B"), "3": ("2021-01-02", "C"), "4": ("2020-12-31", "A")}
    lines = make_lines(spark, [dict(invoice=i, invoice_date=f"{day} 10:00:00", description=product) for i, (day, product) in days.items()] * 2)
    found = sequences.purchase_sequences(sequences.purchased_products(lines)).collect()
    assert {tuple(r) for r in found} == {("A", "A", 1, 1.0), ("A", "B", 1, 1.0), ("B", "C", 1, 1.0)}
    assert sequences.purchase_sequences(sequences.purchased_products(lines.limit(0))).collect() == []
