"""Upserted stores, stored chunk results, approximate top-k and plan shape."""

from __future__ import annotations

import pytest

import datetime

from pyspark.sql import functions as F

from tests.lines import make_lines
from tillroll.operators import approx, batches, chunks, cleaning, sales
from tillroll.plans import reports
from tillroll.plans import analysis
from tillroll.operators import summaries as S

T1 = datetime.datetime(2021, 2, 1)
T2 = datetime.datetime(2021, 3, 1)


def _chunk_rows(spark):
    schema = (
        "chunk_id bigint, batch_no int, chunk_no int, computed_at timestamp_ntz, total_revenue double, "
        "avg_order_value double, top_products array<struct<description:string,total_quantity:bigint>>, "
        "revenue_by_country array<struct<country:string,total_revenue:double>>, "
        "active_customers array<struct<customer_id:bigint,total_spent:double>>, "
        "monthly_sales array<struct<month:string,monthly_revenue:double>>"
    )
    rows = [
        (1, 0, 0, T1, 10.0, 5.0, [("A", 2)], [("X", 10.0)], [(7, 10.0)], [("2021-01", 10.0)]),
        (2, 0, 0, T2, 12.0, 6.0, [("A", 3)], [("X", 12.0)], [(7, 12.0)], [("2021-01", 12.0)]),
        (3, 0, 1, T1, 0.0, None, [], [], [], []),
        (4, 0, 1, T1, 1.0, 1.0, [("B", 1)], [("Y", 1.0)], [(8, 1.0)], [("2021-02", 1.0)]),
    ]
    return spark.createDataFrame(rows, schema)


def test_latest_chunk_result_wins_ties_by_id(spark):
    got = sorted((r["batch_no"], r["chunk_no"], r["chunk_id"]) for r in chunks.latest_chunk_results(_chunk_rows(spark)).collect())
    assert got == [(0, 0, 2), (0, 1, 4)]


def test_merge_counts_every_stored_row(spark):
    got = {(r["section"], r["key"]): r["value"] for r in chunks.merge_stored_chunk_results(_chunk_rows(spark)).collect()}
    assert got[("total_revenue", "")] == 23.0
    assert got[("avg_order_value", "")] == 4.0
    assert got[("top_products", "A")] == 5.0
    assert got[("top_customers", "7")] == 22.0
    long = chunks.union_summaries(_chunk_rows(spark))
    assert long.count() == 12
    assert long.filter("grain = 'product'").filter(F.col("revenue").isNotNull()).count() == 0


def test_heavy_hitters_find_keys_spread_thinly_over_partitions(spark):
    # In each of 20 partitions the five heavy customers rank below others that appear only there.
    rows = [(c, 8) for _ in range(20) for c in range(5)] + [(100 + k, 10) for k in range(20 * 40)]
    parts = [rows[5 * p : 5 * p + 5] + rows[100 + 40 * p : 140 + 40 * p] for p in range(20)]
    lines = spark.createDataFrame(spark.sparkContext.parallelize(parts, 20).flatMap(lambda p: p), "customer_id long, quantity long")
    top = approx.heavy_hitters(lines, "customer_id", F.col("quantity"), 5, capacity=64)
    assert [tuple(r) for r in top.collect()] == [(c, 160.0) for c in range(5)]
    # too few keys are kept to tell, so all are added up
    assert approx.heavy_hitters(lines, "customer_id", F.col("quantity"), 5, capacity=16).collect() == top.collect()


def test_report_quotes_fields_and_numbers_lines(spark):
    lines = make_lines(spark, [
        {"description": 'SIGN 8" , RED', "quantity": 2, "price": 1.25, "invoice": "1"},
        {"description": "PLAIN", "quantity": 1, "price": 1.0, "invoice": "2", "country": None},
    ])
    r = analysis.results(S.summarize(lines, include_removed=True))
    rows = reports.report_lines(r).orderBy("line_no").collect()
    texts = [x["text"] for x in rows]
    assert texts[:4] == ["=== TOTAL REVENUE ===", "Total Revenue (£),3.5", "Average Order Value (£),1.75", ""]
    assert '"SIGN 8"" , RED",2' in texts
    assert [x["line_no"] for x in rows] == list(range(1, len(rows) + 1))
    quoted = [x for x in rows if x["text"].startswith('"SIGN')][0]
    assert quoted["label"] == '"SIGN 8"" , RED"' and quoted["amount"] == 2.0


def test_export_round_trip(spark, tmp_path):
    lines = make_lines(spark, [{"description": 'A, "B"', "quantity": 3}, {"description": " C ", "quantity": 1}])
    r = analysis.results(S.summarize(lines, include_removed=True))
    back = reports.write_tables(r, str(tmp_path / "t")).filter("result = 'top_products'").orderBy("position").collect()
    assert [(x["label"], x["amount"]) for x in back] == [('A, "B"', 3.0), (" C ", 1.0)]
    header = next((tmp_path / "t" / "top_products").glob("part-*")).read_text(encoding="utf-8").splitlines()[0]
    assert header == "Description,Total Quantity"


def test_plans_stay_in_the_jvm_and_push_filters(spark, tmp_path):
    path = str(tmp_path / "lines.parquet")
    make_lines(spark, [{}]).write.parquet(path)
    clean = cleaning.clean_transactions(spark.read.parquet(path))
    plan = sales.top_products(clean)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(quantity)" in plan
    assert "ReadSchema: struct<invoice:string,description:string,quantity:bigint,price:double>" in plan
    monthly = sales.monthly_sales(clean)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in monthly


def test_a_file_may_have_an_empty_name(spark, tmp_path):
    lines = make_lines(spark, [{"file_name": ""}, {"file_name": "a"}])
    stored = batches.write_batch_summaries(lines, str(tmp_path / "s"))
    assert {r["batch"] for r in stored.collect()} == {"", "a"}
    batches.write_batch_summaries(make_lines(spark, [{"file_name": "", "invoice": "C1"}]), str(tmp_path / "s"))
    assert {r["batch"] for r in batches.read_batch_summaries(spark, str(tmp_path / "s")).collect()} == {"a"}
