"""Streaming jobs over small invented deliveries, stopped and restarted."""

from __future__ import annotations

import datetime

import pytest

from tests.lines import make_lines
from tillroll.streaming import jobs

T = [datetime.datetime(2021, 2, d) for d in (1, 2, 3)]


def _waves(spark):
    # Wave 2 holds a late line for an old month, a line of an invoice first
    # seen in wave 1, and a second delivery of file "a".
    return [
        make_lines(spark, [
            {"invoice": "1", "file_name": "a", "loaded_at": T[0], "price": 2.0, "quantity": 2},
            {"invoice": "2", "file_name": "a", "loaded_at": T[0], "price": 1.0, "customer_id": 9},
            {"invoice": "C3", "file_name": "a", "loaded_at": T[0]},
        ]),
        make_lines(spark, [
            {"invoice": "1", "file_name": "b", "loaded_at": T[1], "price": 5.0,
             "invoice_date": "1/15/2020 10:00"},
            {"invoice": "4", "file_name": "a", "loaded_at": T[2], "price": 3.0, "row_no": 1},
        ]),
    ]


def test_state_has_few_parts_however_many_the_session_shuffles_into(spark, tmp_path):
    _waves(spark)[0].write.parquet(f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        jobs.run(jobs.start_running("invoice_totals", jobs.line_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/t", f"{tmp_path}/ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "ck" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == jobs.STATE_PARTITIONS
