"""Scores of known customers by how recently, how often and how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators.sales import KEPT_REVENUE_SQL

SCORES = 5
#: Ranges of values that are ranked by themselves, of about as many customers each.
RANGES = 200


def customer_purchases(clean: DataFrame) -> DataFrame:
    """``last_purchase``, ``invoices`` and exact ``total_spent`` per known customer.

    Lines without an invoice or a date do not count.
    """
    known = clean.dropna(subset=["customer_id", "invoice", "invoice_date"])
    per_invoice = known.groupBy("customer_id", "invoice", "invoice_date").agg(F.sum(X.revenue_micros()).alias("micros"))
    return per_invoice.groupBy("customer_id").agg(
        F.max(X.parse_invoice_time("invoice_date")).cast("date").alias("last_purchase"),
        F.count_distinct("invoice").alias("invoices"),
        X.sum_micros("micros").alias("total_spent"),
    )


def _score(customers: DataFrame, measure: Column, count: int) -> Column:
    """1 + floor(SCORES x the share of customers with a lower value).

    A higher value never scores lower, so the lowest value of each score tells
    all scores. To find them, equal values are counted together and ranked
    within ranges, so that no task sorts all customers.
    """
    values = customers.select(measure.alias("value")).groupBy("value").agg(F.count("*").alias("customers"))
    position = F.col("value").cast("double")
    bounds = customers.select(measure.cast("double").alias("value")).approxQuantile("value", [k / RANGES for k in range(1, RANGES)], 0.2 / RANGES)
    in_range = F.size(F.filter(F.lit(sorted(set(bounds))), lambda bound: bound <= position))
    ranged = values.withColumn("range", in_range)
    before = (Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("customers").alias("total"))
    lower_ranges = totals.select("range", F.sum("total").over(Window.orderBy("range").rowsBetween(*before)).alias("in_lower_ranges"))
    in_same_range = F.sum("customers").over(Window.partitionBy("range").orderBy("value").rowsBetween(*before))
    ranked = ranged.withColumn("in_same_range", in_same_range).join(lower_ranges, "range")
    lower = F.coalesce("in_lower_ranges", F.lit(0)) + F.coalesce("in_same_range", F.lit(0))
    scored = ranked.withColumn("lower", lower).withColumn("score", F.expr(f"int(1 + {SCORES} * lower div {count})"))
    lowest = scored.groupBy("score").agg(F.min("value").alias("value")).orderBy(F.desc("score")).collect()  # SCORES rows at most
    return F.coalesce(*[F.when(measure >= F.lit(r["value"]), r["score"]) for r in lowest])


def customer_scores(customers: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 for each of the three figures of ``customer_purchases``; equal figures score alike.

    ``customers`` is read several times, so it should be a stored table.
    """
    count = customers.count()
    scores = {"recency_score": F.unix_date("last_purchase"), "frequency_score": F.col("invoices"), "spend_score": F.col("total_spent")}
    scored = {name: _score(customers, measure, count) if count else F.lit(0) for name, measure in scores.items()}
    return customers.withColumns(scored).withColumn("total_spent", X.as_double("total_spent"))


CUSTOMER_SCORES_SQL = f"""
WITH customers AS (
  SELECT customer_id,
         CAST(MAX(COALESCE(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), try_strptime(invoice_date, '%m/%d/%Y %H:%M'))) AS DATE) AS last_purchase,
         COUNT(DISTINCT invoice) AS invoices, SUM(rev) AS spent
  FROM ({KEPT_REVENUE_SQL})
  WHERE customer_id IS NOT NULL AND invoice IS NOT NULL AND invoice_date IS NOT NULL
  GROUP BY customer_id)
SELECT customer_id, last_purchase, invoices, CAST(spent AS DOUBLE) AS total_spent,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY invoices) - 1) // COUNT(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY spent) - 1) // COUNT(*) OVER () AS INT) AS spend_score
FROM customers
"""
