"""Edge cases of cleaning, ranking, money, dates and empty input."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.lines import make_lines
from tillroll.functions import expressions as X
from tillroll.operators import batches, cleaning, sales
from tillroll.operators import summaries as S
from tillroll.plans import analysis


def kept(spark, rows):
    return cleaning.clean_transactions(make_lines(spark, rows))


def test_cancellation_is_upper_case_c_only(spark):
    rows = [{"invoice": v} for v in ["C1", "c1", " C1", "A1", None, "1"]]
    got = [r["invoice"] for r in cleaning.drop_cancellations(make_lines(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(["c1", " C1", "A1", None, "1"], key=str)


def test_null_and_nan_fail_number_tests(spark):
    rows = [
        {"price": float("nan")},
        {"price": None},
        {"quantity": None},
        {"price": 0.001},
        {"price": -1.0},
        {"quantity": 0},
    ]
    lines = make_lines(spark, rows)
    assert cleaning.clean_transactions(lines).count() == 1
    counts = {r["rule"]: r["failing"] for r in cleaning.cleaning_rule_counts(lines).collect()}
    assert counts == {"cancellation": 0, "quantity": 2, "price": 3, "description": 0}
    reasons = sorted(tuple(r["reasons"]) for r in cleaning.rejected_lines(lines).collect())
    assert reasons == sorted([("price",), ("price",), ("quantity",), ("price",), ("quantity",)])


def test_duplicate_lines_both_count(spark):
    clean = kept(spark, [{"quantity": 2, "price": 3.0}, {"quantity": 2, "price": 3.0}])
    assert sales.total_revenue(clean).collect()[0][0] == 12.0


def test_ties_at_the_cut_keep_smallest_descriptions(spark):
    rows = [{"description": f"P{i:02d}", "quantity": 5} for i in range(12)]
    top = sales.top_products(kept(spark, rows)).orderBy("rank").collect()
    assert [r["description"] for r in top] == [f"P{i:02d}" for i in range(10)]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_text_keys_match_exactly(spark):
    rows = [{"description": d} for d in ["CAFÉ", "CAFÉ", "café", "CAFÉ "]]
    units = {r[0]: r[1] for r in sales.product_units(kept(spark, rows)).collect()}
    assert len(units) == 4


def test_money_is_exact_and_order_free(spark):
    rows = [{"price": 0.1, "quantity": 3, "invoice": str(i % 3)} for i in range(30)]
    clean = kept(spark, rows)
    total = sales.total_revenue(clean.repartition(7)).collect()[0][0]
    assert total == 9.0
    assert sales.avg_order_value(clean).collect()[0][0] == 3.0


def test_rounding_is_half_away_from_zero(spark):
    clean = kept(spark, [{"price": 2.675, "quantity": 1, "invoice": "1"}])
    r = sales.round_totals(make_lines(spark, [{"price": 2.675}])).collect()[0]
    assert r["total_revenue"] == 2.68 and r["avg_order_value"] == 2.68
    assert sales.total_revenue(clean).collect()[0][0] == 2.675


def test_nothing_kept(spark):
    lines = make_lines(spark, [{"invoice": "C1"}, {"invoice": "C2"}])
    clean = cleaning.clean_transactions(lines)
    assert sales.total_revenue(clean).collect()[0][0] == 0.0
    assert sales.avg_order_value(clean).collect()[0][0] is None
    assert sales.top_products(clean).count() == 0
    assert sales.monthly_sales(clean).count() == 0
    head = sales.headline_metrics(lines).collect()[0]
    assert (head["rows_loaded"], head["rows_removed"], head["rows_analysed"]) == (2, 2, 0)
    assert head["total_revenue"] == 0.0 and head["avg_order_value"] is None
    secs = {(r["section"], r["key"]): r["value"] for r in
            analysis.sections(analysis.results(S.summarize(lines, include_removed=True))).collect()}
    assert secs == {("rows_loaded", ""): 2, ("rows_kept", ""): 0, ("rows_removed", ""): 2,
                    ("total_revenue", ""): 0.0}


def test_empty_input_gives_zero_counts(spark):
    empty = make_lines(spark, []).limit(0)
    assert tuple(cleaning.row_accounting(empty).collect()[0]) == (0, 0, 0)
    assert len(cleaning.cleaning_rule_counts(empty).collect()) == 4


def test_null_keys_leave_only_their_result(spark):
    rows = [
        {"invoice": None, "price": 2.0},
        {"country": None, "price": 3.0},
        {"customer_id": None, "price": 4.0},
        {"invoice_date": None, "price": 5.0},
    ]
    clean = kept(spark, rows)
    assert sales.total_revenue(clean).collect()[0][0] == 14.0
    assert {r[0] for r in sales.country_revenue(clean).collect()} == {"Norvale"}
    assert sum(r[1] for r in sales.country_revenue(clean).collect()) == 11.0
    assert sum(r[1] for r in sales.customer_spend(clean).collect()) == 10.0
    assert sum(r[1] for r in sales.monthly_revenue(clean).collect()) == 9.0
    assert sales.avg_order_value(clean).collect()[0][0] == 12.0


def test_slash_dates_and_month(spark):
    rows = [{"invoice_date": "12/1/2010 8:26"}, {"invoice_date": "2010-12-31 23:59:59"}]
    months = sales.monthly_revenue(kept(spark, rows)).collect()
    assert [(r[0], r[1]) for r in months] == [("2010-12", 2.0)]


def test_unreadable_date_on_kept_line_fails_or_is_skipped(spark):
    rows = [{"invoice_date": "not a date", "price": 2.0}, {"price": 3.0}]
    with pytest.raises(Exception, match="unreadable invoice date: 'not a date'"):
        sales.monthly_revenue(kept(spark, rows)).collect()
    months = sales.monthly_revenue(kept(spark, rows), on_error="null").collect()
    assert [(r[0], r[1]) for r in months] == [("2021-01", 3.0)]


def test_unreadable_date_on_removed_line_is_ignored(spark):
    rows = [{"invoice_date": "not a date", "invoice": "C9"}, {"price": 3.0}]
    assert sales.monthly_revenue(kept(spark, rows)).count() == 1
    lines = make_lines(spark, rows)
    merged = S.summarize(lines, include_removed=True)
    assert merged.filter("grain = 'month'").count() == 1


def test_dates_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("3/14/2010 2:30",), ("2010-03-14 02:30:00",), ("2010-11-07 01:30:00",)], "t string")
        got = df.select(X.parse_invoice_time("t").cast("string").alias("s"), X.invoice_month("t").alias("m")).collect()
        assert [r["s"] for r in got] == ["2010-03-14 02:30:00", "2010-03-14 02:30:00", "2010-11-07 01:30:00"]
        assert {r["m"] for r in got} == {"2010-03", "2010-11"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_impossible_dates_are_unreadable(spark):
    texts = ["2023-02-29 10:00:00", "2024-02-29 10:00:00", "2023-04-31 01:00:00", "2/30/2024 1:00",
             "13/1/2010 8:26", "1/1/2010 24:00", "2021-01-01T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["ts"], r["m"]) for r in df.select(
        "t", X.try_parse_invoice_time("t").alias("ts"), X.invoice_month("t", on_error="null").alias("m")
    ).collect()}
    readable = {t for t, (ts, m) in got.items() if ts is not None}
    assert readable == {"2024-02-29 10:00:00"}
    assert all((ts is None) == (m is None) for ts, m in got.values())


def test_customer_label_is_plain_digits(spark):
    lines = make_lines(spark, [{"customer_id": 10012345}, {"customer_id": -5}, {"customer_id": None}])
    assert sorted(r["label"] for r in sales.customer_label(lines).collect()) == ["-5", "10012345"]


def test_two_averages_differ_and_agree_with_one_batch(spark):
    rows = [
        {"invoice": "1", "price": 10.0, "file_name": "a"},
        {"invoice": "1", "price": 10.0, "file_name": "b"},
        {"invoice": "2", "price": 40.0, "file_name": "b"},
    ]
    clean = kept(spark, rows)
    exact = sales.avg_order_value(clean).collect()[0][0]
    by_batch = batches.avg_order_value_by_batch(clean).collect()[0][0]
    assert exact == 30.0
    assert by_batch == pytest.approx((10.0 + 25.0) / 2)
    one = clean.withColumn("file_name", F.lit("all"))
    assert batches.avg_order_value_by_batch(one).collect()[0][0] == exact


def test_top_k_is_taken_after_merging(spark):
    rows = [
        {"description": "A", "quantity": 10, "file_name": "b0"},
        {"description": "X", "quantity": 9, "file_name": "b0"},
        {"description": "B", "quantity": 10, "file_name": "b1"},
        {"description": "X", "quantity": 9, "file_name": "b1"},
    ]
    stored = batches.summarize_batches(kept(spark, rows))
    r = analysis.results(S.merge(stored), n=1, with_counts=False)
    assert [(x["description"], x["total_quantity"]) for x in r.top_products.collect()] == [("X", 18)]


def test_merged_summaries_equal_direct_results(spark):
    rows = [
        {"invoice": str(i % 5), "description": f"P{i % 4}", "quantity": i + 1, "price": 0.5 + i,
         "customer_id": i % 3 or None, "country": ["A", "B", None][i % 3],
         "invoice_date": f"2021-0{1 + i % 3}-0{1 + i % 9} 10:00:00", "file_name": f"f{i % 2}"}
        for i in range(20)
    ]
    clean = kept(spark, rows)
    merged = analysis.sections(analysis.results(S.merge(batches.summarize_batches(clean)), with_counts=False))
    direct = analysis.sections(analysis.results(S.summarize(clean), with_counts=False))
    def norm(df):
        return sorted((r[0], r[1], round(r[2], 6)) for r in df.collect())

    assert norm(merged) == norm(direct)


def test_invoice_split_across_files(spark):
    rows = [
        {"invoice": "1", "file_name": "a"},
        {"invoice": "1", "file_name": "b"},
        {"invoice": "1", "file_name": "b"},
        {"invoice": "2", "file_name": "a"},
    ]
    got = [tuple(r) for r in batches.split_invoices(kept(spark, rows)).collect()]
    assert got == [("1", 2, 3)]


def test_line_revenue_keeps_every_row(spark):
    lines = make_lines(spark, [{"quantity": -2, "price": 1.5}, {"price": float("nan")}, {"quantity": None}])
    got = sorted((r["revenue"] is None, r["revenue"]) for r in sales.line_revenue(lines).collect())
    assert got[0] == (False, -3.0)
    assert sum(1 for r in got if r[0]) == 2


def test_large_products_fall_back_to_decimals(spark):
    rows = [{"quantity": 3_000_000_000, "price": 4_000_000.5}]
    total = sales.total_revenue(kept(spark, rows)).collect()[0][0]
    assert math.isclose(total, 3_000_000_000 * 4_000_000.5, rel_tol=1e-15)
