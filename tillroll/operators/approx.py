"""Approximate answers from bounded summaries instead of exact totals.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), which
combines sketches map-side and shuffles a few kilobytes per partition.

Weighted top-k goes over the lines twice. The first pass finds candidates: each
partition keeps a bounded number of keys, and whenever it has to drop some it
remembers the largest weight it dropped. No key can have lost more than the sum
of those. The second pass gives the candidates their exact totals. If a key that
was dropped everywhere could still belong to the answer, as with many keys of
about the same weight, the totals of all keys are taken instead.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.functions import expressions as X

#: Keys that a partition keeps; it holds at most twice as many at a time.
DEFAULT_CAPACITY = 65536


def approx_invoice_count(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null invoice texts."""
    return clean.agg(F.approx_count_distinct("invoice", rsd).cast("double").alias("invoices"))


def approx_known_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null customer numbers."""
    return clean.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))


def _summarize(capacity: int):
    def summarize(batches):
        held, lost = None, 0.0
        for pdf in batches:
            sums = pdf.groupby("k", sort=False)["w"].sum()
            held = sums if held is None else held.add(sums, fill_value=0.0)
            if len(held) > 2 * capacity:
                held = held.sort_values(ascending=False, kind="stable")
                lost += float(held.iloc[capacity])
                held = held.iloc[:capacity]
        if held is not None:
            yield pd.DataFrame({"k": held.index, "w": held.to_numpy(dtype="float64"), "lost": 0.0})
            yield pd.DataFrame({"k": pd.Series([None], dtype="object"), "w": [0.0], "lost": [lost]})

    return summarize


def exact_totals(pairs: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The ``total`` of each key ``k``, or of a few keys only.

    These go to the lines. The other way round, all lines of a key would meet in
    one task before they are added up.
    """
    some = pairs if only is None else pairs.join(F.broadcast(only), "k", "left_semi")
    return some.groupBy("k").agg(F.sum("w").alias("total"))


def heavy_hitters(df: DataFrame, key: str, weight: Column, n: int = 10, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """The ``n`` keys of the largest total ``weight`` (never negative), with exact totals as ``total``.

    If the bounded summaries cannot rule out that a key is missing, or leave more
    than ``capacity`` candidates, all keys get exact totals, which takes a full shuffle; a larger ``capacity`` avoids it.
    """
    pairs = df.select(F.col(key).alias("k"), weight.cast("double").alias("w")).filter(F.col("k").isNotNull())
    kind = pairs.schema["k"].dataType.simpleString()
    summary = pairs.mapInPandas(_summarize(capacity), f"k {kind}, w double, lost double").persist(StorageLevel.DISK_ONLY)
    merged = summary.filter(F.col("k").isNotNull()).groupBy("k").agg(F.sum("w").alias("least"))
    lost = summary.agg(F.coalesce(F.sum("lost"), F.lit(0.0))).first()[0]
    top = [r["least"] for r in merged.orderBy(F.desc("least")).limit(n).collect()]
    # a key can have ``lost`` more than was kept of it
    candidates = merged.filter(F.col("least") + lost >= F.lit(top[-1] if top else 0.0)).select("k")

    def largest(totals: DataFrame) -> list[Row]:
        return totals.orderBy(F.desc("total"), F.asc("k")).limit(n).collect()

    few = candidates.limit(capacity + 1).count() <= capacity
    found = largest(exact_totals(pairs, candidates)) if few else []
    summary.unpersist()
    if not few or lost > 0 and (len(found) < n or found[-1]["total"] < lost):
        found = largest(exact_totals(pairs))
    return df.sparkSession.createDataFrame(found, f"k {kind}, total double").withColumnRenamed("k", key)


def approx_top_products(clean: DataFrame, n: int = 10, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    return heavy_hitters(clean, "description", F.col("quantity"), n, capacity).withColumnRenamed("total", "units")


def approx_top_customers(clean: DataFrame, n: int = 10, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    spend = X.revenue_micros().cast("double") / F.lit(float(X.MICROS_PER_UNIT))
    return heavy_hitters(clean, "customer_id", spend, n, capacity).withColumnRenamed("total", "spent")


# Equivalent SQL (DuckDB): the exact values the estimates approximate.
EXACT_INVOICE_COUNT_SQL = """
SELECT CAST(COUNT(DISTINCT invoice) AS DOUBLE) AS invoices FROM invoice_lines
WHERE (invoice IS NULL OR NOT starts_with(invoice, 'C'))
  AND quantity > 0 AND price > 0 AND NOT isnan(price) AND description IS NOT NULL
"""

EXACT_KNOWN_CUSTOMERS_SQL = """
SELECT CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS customers FROM invoice_lines
WHERE (invoice IS NULL OR NOT starts_with(invoice, 'C'))
  AND quantity > 0 AND price > 0 AND NOT isnan(price) AND description IS NOT NULL
"""
