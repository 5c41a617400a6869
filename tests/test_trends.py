"""Order sizes, cohorts, price periods and forecasts, against equivalent SQL and on hand-made lines."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tests.helpers import assert_same_rows, duck
from tests.lines import make_lines
from tillroll.operators import trends
from tillroll.plans import queries as Q

CASES = [
    (Q.basket_size_trend, trends.BASKET_SIZE_TREND_SQL),
    (Q.cohort_retention, trends.COHORT_RETENTION_SQL),
    (Q.price_periods, trends.PRICE_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001, sql))


def test_a_price_period_outlasts_days_without_sales(spark):
    days = [(1, 2.0, 5), (1, 9.0, 1), (4, 2.0, 1), (5, 3.0, 2), (5, 2.5, 2), (6, 2.0, 1)]
    lines = make_lines(spark, [dict(invoice_date=f"2021-01-0{d} 10:00:00", price=p, quantity=n) for d, p, n in days])
    day = lambda d: datetime.date(2021, 1, d)
    found = sorted(tuple(r)[1:] for r in trends.price_periods(lines).collect())
    assert found == [(day(1), day(4), 2.0, 7, 21.0), (day(5), day(5), 2.5, 4, 11.0), (day(6), day(6), 2.0, 1, 2.0)]


def test_forecasts_follow_season_and_growth(spark):
    season = [10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 200, 300]
    rows = [
        dict(country="Norvale", invoice_date=f"{2018 + y}-{m + 1:02d}-05 10:00:00", price=float(v * 1.1**y)) for y in range(3) for m, v in enumerate(season)
    ]
    rows += [dict(country="New", invoice_date="2020-12-01 10:00:00", price=6.0), dict(country="Old", invoice_date="2018-01-01 10:00:00")]
    found = trends.revenue_forecast(trends.country_months(make_lines(spark, rows))).collect()
    by_country = {c: sorted((r for r in found if r["country"] == c), key=lambda r: r["month"]) for c in ("Norvale", "New", "Old")}
    assert len(found) == 18 and all([r["month"] for r in c] == ["2020-10", "2020-11", "2020-12", "2021-01", "2021-02", "2021-03"] for c in by_country.values())
    for r, value in zip(by_country["Norvale"], [*season[-3:], *season[:3]], strict=True):
        true = value * 1.1 ** (2 if r["revenue"] is not None else 3)
        assert abs(r["forecast"] - true) < abs(value * 1.1 ** (1 if r["revenue"] is not None else 2) - true)
    assert [(r["revenue"], r["forecast"], r["error"]) for r in by_country["New"]] == [(0, 0, 0), (0, 0, 0), (6, 0, 6), *[(None, 6, None)] * 3]
    assert all(r["forecast"] == 0 for r in by_country["Old"])


def test_held_back_months_are_forecast_about_as_well_as_by_the_year_before(spark, sf001):
    months = trends.country_months(Q.lines(spark, sf001)).toPandas()
    revenue = {(r.country, r.month): r.revenue for r in months.itertuples()}
    last = months["month"].max()
    plain = sum(abs(revenue.get((c, m), 0) - revenue.get((c, m - 12), 0)) for c in set(months["country"]) for m in range(last - 2, last + 1))
    found = Q.revenue_forecast(spark, sf001).toPandas()
    assert len(found) == 6 * months["country"].nunique() and np.isfinite(found["forecast"]).all() and (found["forecast"] >= 0).all()
    assert found["error"].sum() <= 1.25 * plain


def test_no_lines_give_no_rows(spark):
    none = make_lines(spark, [{}]).limit(0)
    for job in (trends.basket_size_trend, trends.cohort_retention, trends.price_periods):
        assert job(none).collect() == []
    assert trends.revenue_forecast(trends.country_months(none)).collect() == []
