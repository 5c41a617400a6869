"""Distinct customers of any period, from one small stored summary for each month.

A month's summary is a theta sketch: it keeps the customers with the smallest
hashes, at most 2^SKETCH_BITS of them. Sketches of several months add up to that
of a quarter or a year, and two of them tell how many customers both periods
share, which counts alone cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators.cleaning import KEPT_LINES_SQL
from tillroll.operators.sales import MONTH_SQL_EXPR

#: Estimates are off by 0.8% in the usual case; being off by 5% is more than six times that.
SKETCH_BITS = 14


def summarize_customers(clean: DataFrame) -> DataFrame:
    """``month`` and ``customers``, a sketch of its known customers, from kept lines."""
    known = clean.dropna(subset=["customer_id", "invoice_date"]).select(X.invoice_month("invoice_date").alias("month"), "customer_id")
    return known.groupBy("month").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def customers_in_periods(months: DataFrame) -> DataFrame:
    """Customers of each two months, quarters or years, and those that both have, from monthly sketches.

    Each period is also paired with itself. Periods without a known customer are absent.
    """
    year, number = F.substring("month", 1, 4), F.substring("month", 6, 2).cast("int")
    quarter = F.concat(year, F.lit("-Q"), F.ceil(number / 3).cast("string"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), period.alias("period")) for kind, period in (("month", F.col("month")), ("quarter", quarter), ("year", year))])
    periods = months.select(F.explode(kinds).alias("p"), "customers").groupBy("p.kind", "p.period").agg(F.theta_union_agg("customers", SKETCH_BITS).alias("sketch"))
    periods = periods.withColumn("customers", F.theta_sketch_estimate("sketch").cast("double"))
    other = periods.select("kind", *[F.col(c).alias(f"other_{c}") for c in ("period", "sketch", "customers")])
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", "other_sketch")).cast("double")
    pairs = periods.join(other, "kind").filter("period <= other_period")
    return pairs.select("period", "other_period", "customers", "other_customers", shared.alias("shared"))


#: Exact counts, which the estimates come close to.
CUSTOMERS_IN_PERIOD_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, {MONTH_SQL_EXPR} AS month FROM ({KEPT_LINES_SQL}) WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
p AS (
  SELECT 'month' AS kind, month AS period, customer_id FROM m
  UNION SELECT 'quarter', month[:4] || '-Q' || CAST((CAST(month[6:] AS INT) + 2) // 3 AS VARCHAR), customer_id FROM m
  UNION SELECT 'year', month[:4], customer_id FROM m),
n AS (SELECT kind, period, COUNT(*) AS customers FROM p GROUP BY ALL)
SELECT a.period, b.period AS other_period, a.customers, b.customers AS other_customers,
       (SELECT COUNT(*) FROM p x JOIN p y USING (customer_id) WHERE x.period = a.period AND y.period = b.period) AS shared
FROM n a JOIN n b ON a.kind = b.kind AND a.period <= b.period
"""
