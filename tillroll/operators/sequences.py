"""Products that customers buy one after another, on two invoices in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators.cleaning import KEPT_LINES_SQL
from tillroll.operators.running import add_before

#: A sequence is listed if at least one customer in so many bought it.
ONE_IN = 100


def purchased_products(clean: DataFrame) -> DataFrame:
    """Each ``description`` on an invoice of a known customer, with the earliest ``time`` it has there."""
    known = clean.dropna(subset=["customer_id", "invoice", "invoice_date"])
    return known.groupBy("customer_id", "invoice", "description").agg(F.min(X.parse_invoice_time("invoice_date")).alias("time"))


def purchase_sequences(products: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Pairs of products that at least one customer in ``one_in`` bought on one invoice and the very next.

    A customer's invoices follow each other by their earliest time, then by
    their text. A product that too few customers bought is in no such pair and
    is left out before pairs are formed. ``share`` is the part of the first
    product's customers who went on to the second. ``products`` is read several
    times, so it should be a stored table.
    """
    customers = products.select("customer_id").distinct().count()
    buyers = products.select("customer_id", "description").distinct().groupBy("description").agg(F.count("*").alias("buyers"))
    # at most one_in times as many products as a customer buys on average, so they fit every task
    frequent = F.broadcast(buyers.filter(F.col("buyers") * one_in >= customers).withColumn("product", F.row_number().over(Window.orderBy("description"))))
    baskets = products.join(frequent, "description").groupBy("customer_id", "invoice").agg(F.collect_list("product").alias("basket"))
    invoices = products.groupBy("customer_id", "invoice").agg(F.min("time").alias("time")).withColumn("day", F.to_date("time"))
    last = {"last": ("max", F.struct("time", "invoice"))}
    steps = add_before(invoices, ["customer_id"], "day", ["time", "invoice"], last).select("customer_id", "invoice", F.col("last.invoice").alias("last"))
    before = baskets.select("customer_id", F.col("invoice").alias("last"), F.col("basket").alias("earlier"))
    bought = steps.join(baskets, ["customer_id", "invoice"]).join(before, ["customer_id", "last"])
    # whole baskets go to the customer's product, as a row for each pair of products would be many times as much
    onward = bought.select("customer_id", F.explode("earlier").alias("product"), "basket").groupBy("customer_id", "product")
    pairs = onward.agg(F.array_distinct(F.flatten(F.collect_list("basket"))).alias("next")).select("product", F.explode("next").alias("next"))
    counted = pairs.groupBy("product", "next").agg(F.count("*").alias("customers")).filter(F.col("customers") * one_in >= customers)
    named = counted.join(frequent, "product").join(frequent.select(F.col("product").alias("next"), F.col("description").alias("next_description")), "next")
    return named.select("description", "next_description", "customers", (F.col("customers") / F.col("buyers")).alias("share"))


PURCHASE_SEQUENCES_SQL = f"""
WITH k AS (
  SELECT customer_id, invoice, description,
         COALESCE(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS bought
  FROM ({KEPT_LINES_SQL}) WHERE customer_id IS NOT NULL AND invoice IS NOT NULL AND invoice_date IS NOT NULL),
purchases AS (SELECT customer_id, invoice, MIN(bought) AS bought FROM k GROUP BY ALL),
steps AS (SELECT customer_id, invoice, LEAD(invoice) OVER (PARTITION BY customer_id ORDER BY bought, invoice) AS next FROM purchases),
pairs AS (
  SELECT DISTINCT s.customer_id, a.description, b.description AS next_description
  FROM steps s JOIN k a ON a.customer_id = s.customer_id AND a.invoice = s.invoice
  JOIN k b ON b.customer_id = s.customer_id AND b.invoice = s.next)
SELECT description, next_description, COUNT(*) AS customers,
       COUNT(*) / (SELECT COUNT(DISTINCT customer_id) FROM k WHERE k.description = pairs.description) AS share
FROM pairs GROUP BY description, next_description
HAVING COUNT(*) * {ONE_IN} >= (SELECT COUNT(DISTINCT customer_id) FROM k)
"""
