"""The whole job over a small hand-computed Latin-1 CSV file."""

from __future__ import annotations

import os

import pytest

from tillroll.plans import analysis

# Invented invoice lines covering each cleaning rule, quoting, a Latin-1
# accent, a null invoice, a 0.001 price, a missing date and a bad date on a
# line that cleaning removes anyway.
FIXTURE = """Invoice,Batch,Description,Quantity,InvoiceDate,Price,Customer ID,Country,StockCode
1001,0,RED MUG,6,2009-12-01 07:45:00,2.50,501.0,United Kingdom,S01
1001,0,"7"" CAFÉ TRAY, OAK",2,2009-12-01 07:45:00,10.00,501.0,United Kingdom,S02
1002,0,RED MUG,4,2009-12-31 23:59:59,2.50,,France,S03
1003,0,BLUE PEN,10,2010-01-01 00:00:00,1.00,502.0,France,S04
1003,1,"RED MUG ",1,2010-01-01 00:00:00,5.00,502.0,France,S05
1004,1,PAD,1,2010-03-15 12:00:00,0.001,503.0,,S06
1005,1,LAMP,1,,40.00,503.0,Germany,S07
c1006,1,LAMP,1,2010-03-20 09:00:00,20.00,501.0,Germany,S08
,1,PAD,2,2010-03-20 10:00:00,1.50,502.0,France,S09
C1007,1,RED MUG,3,2010-03-21 09:00:00,2.50,501.0,United Kingdom,S10
1008,1,RED MUG,0,2010-03-21 09:00:00,2.50,501.0,United Kingdom,S11
1009,1,RED MUG,-2,2010-03-21 09:00:00,2.50,501.0,United Kingdom,S12
1010,1,BLUE PEN,5,2010-03-21 09:00:00,0.00,502.0,France,S13
1011,1,BLUE PEN,5,2010-03-21 09:00:00,-1.00,502.0,France,S14
1012,1,,5,2010-03-21 09:00:00,1.00,502.0,France,S15
1013,1,NA,5,2010-03-21 09:00:00,1.00,502.0,France,S16
1014,1,LAMP,,2010-03-21 09:00:00,1.00,502.0,France,S17
C1015,1,,-1,not a date,0.00,502.0,France,S18
"""


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    os.makedirs(root / "incoming")
    (root / "incoming" / "fixture.csv").write_bytes(FIXTURE.encode("iso-8859-1"))
    return str(root)


def test_whole_job_over_files(spark, landing, tmp_path):
    out = analysis.analyze_files(spark, landing, str(tmp_path / "run"))
    got = {(r["section"], r["key"]): r["value"] for r in out.collect()}
    assert got[("rows_loaded", "")] == 18
    assert got[("rows_kept", "")] == 9
    assert got[("rows_removed", "")] == 9
    assert got[("rows_quarantined", "")] == 1
    assert got[("total_revenue", "")] == pytest.approx(123.001)
    assert got[("avg_order_value", "")] == pytest.approx(120.001 / 6)
    products = {k: v for (s, k), v in got.items() if s == "top_products"}
    assert products == {"BLUE PEN": 10, "RED MUG": 10, "PAD": 3, '7" CAFÉ TRAY, OAK': 2,
                        "LAMP": 2, "RED MUG ": 1}
    countries = {k: v for (s, k), v in got.items() if s == "revenue_by_country"}
    assert countries == pytest.approx({"Germany": 60, "United Kingdom": 35, "France": 28})
    customers = {k: v for (s, k), v in got.items() if s == "top_customers"}
    assert customers == pytest.approx({"501": 55, "503": 40.001, "502": 18})
    months = {k: v for (s, k), v in got.items() if s == "monthly_sales"}
    assert months == pytest.approx({"2009-12": 45, "2010-01": 15, "2010-03": 23.001})
    report = (tmp_path / "run" / "report")
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(report.glob("part-*")))
    assert text.startswith("=== TOTAL REVENUE ===\nTotal Revenue (£),123\nAverage Order Value (£),20\n\n")
    assert '"7"" CAFÉ TRAY, OAK",2\n' in text
    assert "\n\n=== MONTHLY SALES TREND ===\nMonth,Monthly Revenue\n2009-12,45\n" in text


HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
