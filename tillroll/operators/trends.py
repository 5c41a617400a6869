"""How orders, customers, prices and revenue develop from month to month."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators.sales import MONTH_SQL_EXPR, REVENUE_SQL_EXPR
from tillroll.operators.upserts import CURRENT_FILE_LINES_SQL, current_lines

#: Months that are forecast, and as many before them that are held back to measure the error.
AHEAD = 3


def dated_sales(lines: DataFrame, *needed: str) -> DataFrame:
    """The sales of each file's latest delivery that have a date and a value in the ``needed`` columns."""
    return current_lines(lines).filter(X.is_kept()).dropna(subset=["invoice_date", *needed])


def basket_size_trend(lines: DataFrame) -> DataFrame:
    """Invoices of each month with their average lines and units.

    An invoice with sales in two months counts in each, with that month's lines.
    """
    sales = dated_sales(lines, "invoice").withColumn("month", X.invoice_month("invoice_date"))
    per_invoice = sales.groupBy("month", "invoice").agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    months = per_invoice.groupBy("month").agg(F.count("*").alias("invoices"), F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    return months.select("*", *[(F.col(c) / F.col("invoices")).alias(f"{c}_per_invoice") for c in ("lines", "units")])


def _month_number(month: str) -> Column:
    """Months since the year 0, from ``yyyy-MM``."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy in later months, and what they spend.

    A customer's lines are added up by month first, so that no task sees all lines of a large account.
    """
    sales = dated_sales(lines, "customer_id").withColumn("month", X.invoice_month("invoice_date"))
    months = sales.groupBy("customer_id", "month").agg(F.sum(X.revenue_micros()).alias("micros"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = (_month_number("month") - _month_number("cohort")).alias("months_since")
    found = months.groupBy("cohort", since).agg(F.count("*").alias("customers"), X.sum_micros("micros").alias("revenue"))
    everyone = F.max("customers").over(Window.partitionBy("cohort"))  # all of them bought in the first month
    return found.select("cohort", "months_since", "customers", (F.col("customers") / everyone).alias("retention"), X.as_double("revenue").alias("revenue"))


def price_periods(lines: DataFrame) -> DataFrame:
    """The spans of days in which a product kept one price, with all its units and revenue on these days.

    The price of a day is the one at which most units were sold, or the lowest of these.
    """
    sales = dated_sales(lines).withColumn("day", X.parse_invoice_time("invoice_date").cast("date"))
    by_price = sales.groupBy("description", "day", "price").agg(F.sum("quantity").alias("units"), F.sum(X.revenue_micros()).alias("micros"))
    days = by_price.groupBy("description", "day").agg(
        F.max_by("price", F.struct("units", -F.col("price"))).alias("price"), F.sum("units").alias("units"), F.sum("micros").alias("micros")
    )
    in_order = Window.partitionBy("description").orderBy("day")
    days = days.withColumn("changed", (~F.col("price").eqNullSafe(F.lag("price").over(in_order))).cast("int"))
    days = days.withColumn("period", F.sum("changed").over(in_order))
    return (
        days.groupBy("description", "period", "price")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("units").alias("units"), X.sum_micros("micros").alias("revenue"))
        .select("description", "first_day", "last_day", "price", "units", X.as_double("revenue").alias("revenue"))
    )


def country_months(lines: DataFrame) -> DataFrame:
    """``country``, ``month`` (its number since the year 0) and ``revenue`` for each month in which a country has sales."""
    sales = dated_sales(lines, "country").groupBy("country", X.invoice_month("invoice_date").alias("month")).agg(X.sum_revenue().alias("revenue"))
    return sales.select("country", _month_number("month").alias("month"), X.as_double("revenue").alias("revenue"))


def forecast_months(history: np.ndarray) -> np.ndarray:
    """The AHEAD months that follow a history of monthly revenue.

    The same months of the year before count half. The other half is their mean
    with those of two years before, raised to the last year's level, and moved on by
    a part of that year's growth. Under two years of history only the year before counts, and
    under one year the mean of the last months.
    """
    if len(history) < 12:
        return np.full(AHEAD, history[-AHEAD:].mean() if len(history) else 0.0)
    year_before, last_year = history[-24:-12], history[-12:]
    same = last_year[:AHEAD]
    if len(history) < 24 or not year_before.sum() or not last_year.sum():
        return same
    growth = last_year.sum() / year_before.sum()
    usual = (same + year_before[:AHEAD] * growth) / 2
    return (same + usual * np.clip(np.sqrt(growth), 0.8, 1.25)) / 2


def revenue_forecast(months: DataFrame) -> DataFrame:
    """Each country's revenue in the last AHEAD months and the AHEAD to come, with forecasts made without them.

    ``months`` comes from ``country_months`` and is read twice, so it should be
    a stored table. A country is one task's work: one row for each month.
    """
    latest = months.agg(F.max("month")).first()[0]

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        history = np.zeros(latest - rows["month"].min() + 1)
        history[rows["month"] - rows["month"].min()] = rows["revenue"]
        true = np.zeros(AHEAD)
        true[AHEAD - min(AHEAD, len(history)) :] = history[-AHEAD:]
        found = np.concatenate((forecast_months(history[:-AHEAD]), forecast_months(history)))
        number = latest + 1 + np.arange(-AHEAD, AHEAD)
        revenue = [*true.tolist(), *[None] * AHEAD]
        error = [*np.abs(found[:AHEAD] - true).tolist(), *[None] * AHEAD]
        names = [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in number.tolist()]
        columns = {"country": rows["country"].iloc[0], "month": names, "revenue": revenue, "forecast": found, "error": error}
        return pd.DataFrame(columns).astype({"revenue": "Float64", "error": "Float64"})

    return months.groupBy("country").applyInPandas(forecast, "country string, month string, revenue double, forecast double, error double")


_SALES_SQL = f"""
SELECT *, {REVENUE_SQL_EXPR} AS rev, {MONTH_SQL_EXPR} AS month,
       CAST(COALESCE(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS DATE) AS day
FROM ({CURRENT_FILE_LINES_SQL})
WHERE (invoice IS NULL OR invoice NOT LIKE 'C%') AND quantity > 0 AND price > 0 AND NOT isnan(price)
  AND description IS NOT NULL AND invoice_date IS NOT NULL
"""

BASKET_SIZE_TREND_SQL = f"""
SELECT month, COUNT(DISTINCT invoice) AS invoices, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(*) / COUNT(DISTINCT invoice) AS lines_per_invoice, SUM(quantity) / COUNT(DISTINCT invoice) AS units_per_invoice
FROM ({_SALES_SQL}) WHERE invoice IS NOT NULL GROUP BY month
"""

COHORT_RETENTION_SQL = f"""
WITH sales AS (SELECT * FROM ({_SALES_SQL}) WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, MIN(month) AS cohort FROM sales GROUP BY customer_id),
sizes AS (SELECT cohort, COUNT(*) AS everyone FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INT) AS months_since,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT customer_id) / ANY_VALUE(everyone) AS retention, CAST(SUM(rev) AS DOUBLE) AS revenue
FROM sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month
"""

PRICE_PERIODS_SQL = f"""
WITH sales AS ({_SALES_SQL}),
by_price AS (SELECT description, day, price, SUM(quantity) AS units FROM sales GROUP BY ALL),
prices AS (
  SELECT description, day, price FROM by_price
  QUALIFY ROW_NUMBER() OVER (PARTITION BY description, day ORDER BY units DESC, price) = 1),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY description ORDER BY day)
            - ROW_NUMBER() OVER (PARTITION BY description, price ORDER BY day) AS run FROM prices)
SELECT n.description, MIN(n.day) AS first_day, MAX(n.day) AS last_day, n.price, CAST(SUM(s.quantity) AS BIGINT) AS units, CAST(SUM(s.rev) AS DOUBLE) AS revenue
FROM numbered n JOIN sales s ON s.description = n.description AND s.day = n.day GROUP BY n.description, n.price, n.run
"""
