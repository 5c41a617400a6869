"""Builders of small invoice-line frames for tests (all rows invented)."""

from __future__ import annotations

import datetime

from tillroll.schema import LINE_COLUMNS, LINE_SCHEMA

DEFAULTS = {
    "invoice": "1",
    "stock_code": "S",
    "description": "MUG",
    "quantity": 1,
    "invoice_date": "2021-01-05 10:00:00",
    "price": 1.0,
    "customer_id": 7,
    "country": "Norvale",
    "file_name": "f1.csv",
    "row_no": 1,
    "loaded_at": datetime.datetime(2021, 2, 1, 0, 0),
}


def make_lines(spark, rows: list[dict]):
    full = []
    for i, r in enumerate(rows, start=1):
        d = dict(DEFAULTS, row_no=i)
        d.update(r)
        full.append(tuple(d[c] for c in LINE_COLUMNS))
    return spark.createDataFrame(full, LINE_SCHEMA)
