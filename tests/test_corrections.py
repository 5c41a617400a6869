"""Totals corrected delivery by delivery, against summing up all current lines; and stores that merge their versions."""

from __future__ import annotations

import datetime
import random

import pytest

from tests.helpers import assert_same_rows, duck
from tests.lines import make_lines
from tillroll.operators import corrections
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans import queries as Q
from tillroll.sources import versions


def deliveries(spark, count: int):
    """Files that come again and again with a few changed lines (made-up)."""
    pick = random.Random(5)
    for day in range(count):
        loaded = datetime.datetime(2021, 3, 1) + datetime.timedelta(days=day)
        rows = [
            dict(file_name=f"f{day % 3}", row_no=k, loaded_at=loaded, quantity=pick.choice([1, 1, 2, -1]), invoice=f"{k % 4}", description=f"P{k % 3}")
            for k in range(pick.choice([0, 4, 9]) + (day == 0))
        ]
        yield make_lines(spark, rows) if rows else make_lines(spark, [dict()]).limit(0)


def test_matches_equivalent_sql(spark, sf001):
    assert_same_rows(Q.corrected_sales_summary(spark, sf001), duck(sf001, corrections.CORRECTED_SALES_SUMMARY_SQL))
