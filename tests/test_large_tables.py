"""Which rows the plans move when no table is small enough to be sent to every task by itself (all rows made up)."""

from __future__ import annotations

import datetime

import pytest

from tests.lines import make_lines
from tillroll.operators import approx, batches, deliveries, sequences


@pytest.fixture(autouse=True)
def large_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def delivered(spark):
    again = datetime.datetime(2021, 3, 1)
    rows = [dict(file_name="f1"), dict(file_name="f2", row_no=1), dict(file_name="f2", row_no=1)]
    return make_lines(spark, [*rows, dict(file_name="f2", row_no=1, loaded_at=again, price=2.0), dict(file_name="f2", row_no=2, loaded_at=again)])


def test_only_files_delivered_again_are_compared(spark):
    found = deliveries.redelivery_changes(delivered(spark))
    assert sorted((r["file_name"], r["row_no"], r["change"]) for r in found.collect()) == [("f2", 1, "changed"), ("f2", 2, "added")]
    assert plan(deliveries.redelivery_changes(delivered(spark))).count("SortMergeJoin") == 1


def test_lines_of_a_candidate_are_added_up_before_they_meet(spark):
    pairs = spark.createDataFrame([(1, 2.0), (1, 3.0), (2, 1.0)], "k long, w double")
    totals = approx.exact_totals(pairs, pairs.filter("k = 1").select("k").distinct())
    assert [tuple(r) for r in totals.collect()] == [(1, 5.0)] and "SortMergeJoin" not in plan(totals)


def test_customers_get_exact_totals_when_candidates_are_too_many(spark):
    lines = make_lines(spark, [dict(customer_id=k % 6) for k in range(12)])
    assert [tuple(r) for r in approx.approx_top_customers(lines, 3, capacity=2).collect()] == [(0, 2.0), (1, 2.0), (2, 2.0)]


def test_next_products_are_moved_as_baskets(spark):
    days = {"1": "2021-01-01", "2": "2021-01-02"}
    lines = make_lines(spark, [dict(invoice=i, invoice_date=f"{day} 10:00:00", description=p) for i, day in days.items() for p in "AB"])
    found = sequences.purchase_sequences(sequences.purchased_products(lines))
    assert sorted(tuple(r) for r in found.collect()) == [(a, b, 1, 1.0) for a in "AB" for b in "AB"]
    moved = [line for line in plan(found).splitlines() if "Exchange hashpartitioning(customer_id" in line]
    assert moved and not any("next" in line for line in moved)


def test_tasks_that_summarise_files_stay_small(spark, tmp_path, monkeypatch):
    sizes, read = [], batches.settings
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setattr(batches, "settings", lambda session, values: (sizes.append(values[size]), read(session, values))[1])
    assert batches.write_batch_summaries(delivered(spark), str(tmp_path)).filter("grain = 'total'").count() == 2
    assert sizes == ["8m"] and spark.conf.get(size) != "8m"
