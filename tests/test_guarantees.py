"""Nothing is lost or changed without a word: late files, odd prices, emptied batches, snapshots."""

from __future__ import annotations

import os

import pytest

from tests.lines import make_lines
from tillroll.functions import expressions as X
from tillroll.operators import batches, cleaning, sales
from tillroll.operators import summaries as S
from tillroll.plans import analysis, reports
from tillroll.streaming import jobs


def test_files_dated_long_before_the_newest_are_counted(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "t", "ck"))
    for wave in range(3):
        make_lines(spark, [{"invoice": str(wave)}]).coalesce(1).write.parquet(f"{source}/{wave}")
        if wave:  # as if copied with its old time
            for name in os.listdir(f"{source}/{wave}"):
                path = f"{source}/{wave}/{name}"
                os.utime(path, (os.path.getmtime(path) - 30 * 86400 * wave,) * 2)
        jobs.run(jobs.start_running("row_accounting", jobs.line_stream(spark, source), table, checkpoint))
    assert tuple(jobs.row_accounting_result(spark, table).first()) == (3, 3, 0)


@pytest.mark.parametrize("price,quantity,revenue", [(0.0000004, 1_000_000, 0.4), (2e12, 3, 6e12), (0.1, 3, 0.3), (1.2345678, 10_000_000, 12345678.0)])
def test_price_of_any_size_counts_the_same_everywhere(spark, price, quantity, revenue):
    lines = make_lines(spark, [{"price": price, "quantity": quantity}])
    assert sales.line_revenue(lines).first()["revenue"] == revenue
    assert sales.total_revenue(lines).first()[0] == revenue


def test_amount_out_of_range_fails_by_name(spark):
    with pytest.raises(Exception, match="revenue out of range: 2 x 1.0E40"):
        sales.total_revenue(make_lines(spark, [{"price": 1e40, "quantity": 2}])).collect()


def test_average_is_rounded_once(spark):
    rows = [{"invoice": str(k), "price": 2.67 if k % 2 else 2.68} for k in range(9998)]
    rows += [{"invoice": "x", "price": 2.674}, {"invoice": "y", "price": 2.675}]
    assert sales.round_totals(make_lines(spark, rows)).first()["avg_order_value"] == 2.67
    exact = spark.sql("select cast(26749.999 as decimal(38,6)) t, 10000L n, cast(2.675 as decimal(38,6)) one, 1L as single")
    assert [float(v) for v in exact.select(X.rounded_mean("t", "n"), X.rounded_mean("one", "single")).first()] == [2.67, 2.68]


def test_batch_without_kept_lines_replaces_its_summary(spark, tmp_path):
    folder = str(tmp_path / "s")
    batches.write_batch_summaries(make_lines(spark, [{"file_name": "a"}, {"file_name": "b"}]), folder)
    left = batches.write_batch_summaries(make_lines(spark, [{"file_name": "a", "quantity": -1}]), folder)
    assert {r["batch"] for r in left.collect()} == {"b"}


def test_report_has_both_totals_when_nothing_is_kept(spark):
    merged = S.summarize(cleaning.clean_transactions(make_lines(spark, [{"quantity": 0}])))
    lines = reports.report_lines(analysis.results(merged)).orderBy("line_no").collect()
    assert [(r["label"], r["amount"]) for r in lines[1:4]] == [("Total Revenue (£)", 0.0), ("Average Order Value (£)", None), ("", None)]


def test_average_is_the_same_after_a_snapshot(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "t", "ck"))
    for wave, price in enumerate((10.0, 20.0)):
        make_lines(spark, [{"invoice": str(wave), "price": price}]).write.parquet(f"{source}/{wave}")
        jobs.run(jobs.start_avg_order_value(jobs.line_stream(spark, source), table, checkpoint))
    assert jobs.avg_order_value_result(spark, table).first()[0] == 15.0
    os.makedirs(f"{table}/epoch=99")  # one that is still being written
    assert jobs.compact_avg_order_value(spark, table) == 1
    assert jobs.avg_order_value_result(spark, table).first()[0] == 15.0


def test_text_that_ends_in_a_line_break_is_no_date(spark):
    texts = spark.createDataFrame([("2021-01-05 10:00:00\n",), ("1/5/2021 10:00\n",), ("1/5/2021 10:00",)], "t string")
    assert [r[0] is None for r in texts.select(X.try_parse_invoice_time("t")).collect()] == [True, True, False]
