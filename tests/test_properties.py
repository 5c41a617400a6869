"""Property tests: random small line sets against a plain-Python model."""

from __future__ import annotations

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.lines import make_lines
from tillroll.operators import batches, cleaning, sales
from tillroll.operators import summaries as S
from tillroll.plans import analysis

# Invented values, including the awkward ones: cancellations in several
# spellings, null and NaN numbers, near-duplicate descriptions.
INVOICES = st.sampled_from(["1", "2", "3", "C4", "c5", " C6", None])
DESCRIPTIONS = st.sampled_from(["MUG", "MUG ", "mug", "CAFÉ", "CAFÉ", "", None])
QUANTITIES = st.one_of(st.none(), st.integers(min_value=-3, max_value=50))
PRICES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -1.0, 0.001, 0.1, 2.675, 19.99, 1250.5]))
DATES = st.sampled_from(["2021-01-05 10:00:00", "2/28/2021 9:05", "12/31/2022 23:59", None])
LINE = st.fixed_dictionaries({
    "invoice": INVOICES,
    "description": DESCRIPTIONS,
    "quantity": QUANTITIES,
    "price": PRICES,
    "invoice_date": DATES,
    "customer_id": st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
    "country": st.sampled_from(["Norvale", "norvale", " Norvale", "Unknown", None]),
    "file_name": st.sampled_from(["a", "b", "c"]),
})


def _kept(r):
    q, p = r["quantity"], r["price"]
    return (
        (r["invoice"] is None or not r["invoice"].startswith("C"))
        and q is not None and q > 0
        and p is not None and p == p and p > 0
        and r["description"] is not None
    )


def _rev(r):
    return Decimal(r["quantity"]) * Decimal(repr(r["price"]))


def _month(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            return datetime.datetime.strptime(text, fmt).strftime("%Y-%m")
        except ValueError:
            pass
    raise AssertionError(text)


def _sums(rows, key, value):
    out = {}
    for r in rows:
        k = key(r)
        if k is not None:
            out[k] = out.get(k, 0) + value(r)
    return out


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(LINE, max_size=25))
def test_results_match_a_plain_model(spark, rows):
    lines = make_lines(spark, rows)
    clean = cleaning.clean_transactions(lines)
    kept = [r for r in rows if _kept(r)]
    assert clean.count() == len(kept)
    assert sales.total_revenue(clean).collect()[0][0] == float(sum((_rev(r) for r in kept), Decimal(0)))
    per_invoice = _sums(kept, lambda r: r["invoice"], _rev)
    aov = sales.avg_order_value(clean).collect()[0][0]
    if per_invoice:
        assert abs(aov - float(sum(per_invoice.values()) / len(per_invoice))) < 1e-9
    else:
        assert aov is None
    units = _sums(kept, lambda r: r["description"], lambda r: r["quantity"])
    assert {r[0]: r[1] for r in sales.product_units(clean).collect()} == units
    countries = _sums(kept, lambda r: r["country"], _rev)
    assert {r[0]: r[1] for r in sales.country_revenue(clean).collect()} == {k: float(v) for k, v in countries.items()}
    months = _sums(kept, lambda r: r["invoice_date"] and _month(r["invoice_date"]), _rev)
    assert {r[0]: r[1] for r in sales.monthly_revenue(clean).collect()} == {k: float(v) for k, v in months.items()}
    top = [r["description"] for r in sales.top_products(clean).orderBy("rank").collect()]
    expected = [k for k, _ in sorted(units.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))][:10]
    assert top == expected


@SETTINGS
@given(st.lists(LINE, max_size=25))
def test_merged_batches_equal_the_direct_summary(spark, rows):
    clean = cleaning.clean_transactions(make_lines(spark, rows))
    merged = {(r[0], r[1]): (r[2], r[3]) for r in
              S.merge(batches.summarize_batches(clean)).select("grain", "key", "units", "revenue").collect()}
    direct = {(r[0], r[1]): (r[2], r[3]) for r in
              S.summarize(clean).select("grain", "key", "units", "revenue").collect()}
    assert merged == direct
    secs = analysis.sections(analysis.results(S.summarize(make_lines(spark, rows), include_removed=True)))
    got = {(r[0], r[1]): r[2] for r in secs.collect()}
    assert got[("rows_loaded", "")] == len(rows)
    assert got[("rows_kept", "")] == sum(1 for r in rows if _kept(r))
