"""Stored chunk results from earlier runs: pick the latest, stack, merge.

A chunk result holds a chunk's two scalars and four keyed lists
(``top_products``, ``revenue_by_country``, ``active_customers``,
``monthly_sales``). Merging sums the lists per key across chunks and takes
top-k cuts afterwards; the average order value of a merge is the unweighted
mean of the chunks' averages, as the chunked analysis reports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import top_n

CHUNK_COLUMNS = [
    "chunk_id",
    "batch_no",
    "chunk_no",
    "computed_at",
    "total_revenue",
    "avg_order_value",
    "top_products",
    "revenue_by_country",
    "active_customers",
    "monthly_sales",
]


def latest_chunk_results(chunks: DataFrame) -> DataFrame:
    """One row per (batch_no, chunk_no): the latest stored result.

    ``max_by`` over (computed_at, chunk_id) keeps the whole stored row --
    lists in their stored order -- and combines map-side, so one shuffle of
    at most one row per chunk key and partition.
    """
    row = F.struct(*[F.col(c) for c in CHUNK_COLUMNS])
    latest = chunks.groupBy("batch_no", "chunk_no").agg(
        F.max_by(row, F.struct("computed_at", "chunk_id")).alias("r")
    )
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in CHUNK_COLUMNS])


def _entries() -> F.Column:
    """All list elements of a chunk row as (grain, key, units, revenue)."""

    def entry(grain, key, units, revenue):
        return F.struct(
            F.lit(grain).alias("grain"),
            key.cast("string").alias("key"),
            units.cast("bigint").alias("units"),
            revenue.cast("double").alias("revenue"),
        )

    none = F.lit(None)
    return F.concat(
        F.transform("top_products", lambda x: entry("product", x["description"], x["total_quantity"], none)),
        F.transform("revenue_by_country", lambda x: entry("country", x["country"], none, x["total_revenue"])),
        F.transform("active_customers", lambda x: entry("customer", x["customer_id"], none, x["total_spent"])),
        F.transform("monthly_sales", lambda x: entry("month", x["month"], none, x["monthly_revenue"])),
    )


def union_summaries(chunks: DataFrame) -> DataFrame:
    """Every list element of every stored chunk row as one long table.

    One scan: the four lists are concatenated per row and exploded once.
    A chunk stored twice appears under each of its chunk ids.
    """
    return chunks.select("chunk_id", F.explode(_entries()).alias("e")).select(
        "chunk_id", "e.grain", "e.key", "e.units", "e.revenue"
    )


def merge_stored_chunk_results(chunks: DataFrame, n: int = 10) -> DataFrame:
    """Final totals and ranked tables over all stored chunk rows.

    Rows are ``(section, key, value)``; every stored row counts, a chunk
    stored twice included (use ``latest_chunk_results`` first to drop reruns).
    """
    scalars = chunks.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("avg_order_value").alias("avg_order_value"),
    )
    long = union_summaries(chunks)
    merged = long.groupBy("grain", "key").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("revenue")
    )

    def of(g):
        return merged.filter(F.col("grain") == g)

    products = top_n(
        of("product").select("key", F.col("units").alias("v")), [F.desc("v"), F.asc("key")], n
    )
    countries = of("country").select("key", F.col("revenue").alias("v"))
    customers = top_n(
        of("customer").select("key", F.col("key").cast("bigint").alias("k"), F.col("revenue").alias("v")),
        [F.desc("v"), F.asc("k")],
        n,
    )
    months = of("month").select("key", F.col("revenue").alias("v"))

    def section(df, name):
        return df.select(F.lit(name).alias("section"), "key", F.col("v").cast("double").alias("value"))

    parts = [
        scalars.select(F.lit("total_revenue").alias("section"), F.lit("").alias("key"),
                       F.coalesce("total_revenue", F.lit(0.0)).alias("value")),
        scalars.filter(F.col("avg_order_value").isNotNull()).select(
            F.lit("avg_order_value").alias("section"), F.lit("").alias("key"),
            F.col("avg_order_value").alias("value")),
        section(products, "top_products"),
        section(countries, "revenue_by_country"),
        section(customers, "top_customers"),
        section(months, "monthly_sales"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB) over a view named ``chunk_results``.
LATEST_CHUNK_RESULTS_SQL = """
SELECT chunk_id, batch_no, chunk_no, computed_at, total_revenue, avg_order_value,
       top_products, revenue_by_country, active_customers, monthly_sales
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_no, chunk_no
                                   ORDER BY computed_at DESC, chunk_id DESC) AS rn
      FROM chunk_results)
WHERE rn = 1
"""

UNION_SUMMARIES_SQL = """
SELECT chunk_id, 'product' AS grain, e.description AS key, CAST(e.total_quantity AS BIGINT) AS units,
       CAST(NULL AS DOUBLE) AS revenue
FROM (SELECT chunk_id, UNNEST(top_products) AS e FROM chunk_results)
UNION ALL
SELECT chunk_id, 'country', e.country, CAST(NULL AS BIGINT), e.total_revenue
FROM (SELECT chunk_id, UNNEST(revenue_by_country) AS e FROM chunk_results)
UNION ALL
SELECT chunk_id, 'customer', CAST(e.customer_id AS VARCHAR), CAST(NULL AS BIGINT), e.total_spent
FROM (SELECT chunk_id, UNNEST(active_customers) AS e FROM chunk_results)
UNION ALL
SELECT chunk_id, 'month', e.month, CAST(NULL AS BIGINT), e.monthly_revenue
FROM (SELECT chunk_id, UNNEST(monthly_sales) AS e FROM chunk_results)
"""

MERGE_STORED_CHUNK_RESULTS_SQL = f"""
WITH u AS ({UNION_SUMMARIES_SQL}),
m AS (SELECT grain, key, SUM(units) AS units, SUM(revenue) AS revenue FROM u GROUP BY grain, key)
SELECT 'total_revenue' AS section, '' AS key, COALESCE(SUM(total_revenue), 0.0) AS value FROM chunk_results
UNION ALL
SELECT 'avg_order_value', '', AVG(avg_order_value) FROM chunk_results HAVING COUNT(avg_order_value) > 0
UNION ALL
SELECT * FROM (SELECT 'top_products', key, CAST(units AS DOUBLE) FROM m WHERE grain = 'product'
               ORDER BY units DESC, key LIMIT 10)
UNION ALL
SELECT 'revenue_by_country', key, revenue FROM m WHERE grain = 'country'
UNION ALL
SELECT * FROM (SELECT 'top_customers', key, revenue FROM m WHERE grain = 'customer'
               ORDER BY revenue DESC, CAST(key AS BIGINT) LIMIT 10)
UNION ALL
SELECT 'monthly_sales', key, revenue FROM m WHERE grain = 'month'
"""
