"""The six sales results and their keyed building blocks.

Each function takes *kept* lines (see ``cleaning.clean_transactions``) unless
its docstring says otherwise. Sums of money are exact decimals and turn into
doubles only in the returned columns, so results do not depend on how lines
are split into files or partitions. A null key is left out of its own result
only; total revenue still counts the line.

Keyed sums are plain ``groupBy().agg()``: Spark combines map-side before the
shuffle, which also absorbs hot keys (one wholesale customer, one dominant
country) without salting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators.cleaning import KEPT_LINES_SQL


def line_revenue(lines: DataFrame) -> DataFrame:
    """Every loaded line (no cleaning) with its revenue as a double."""
    return lines.select(
        "file_name",
        "row_no",
        "loaded_at",
        "quantity",
        "price",
        X.as_double(X.line_revenue()).alias("revenue"),
    )


def total_revenue(clean: DataFrame) -> DataFrame:
    """One row: the revenue of all kept lines, 0 when nothing is kept."""
    total = F.coalesce(X.sum_revenue(), F.lit(0).cast("decimal(38,6)"))
    return clean.agg(X.as_double(total).alias("total_revenue"))


def invoice_revenue(clean: DataFrame) -> DataFrame:
    """Exact revenue per non-null invoice text (decimal ``revenue``)."""
    return (
        clean.filter(F.col("invoice").isNotNull())
        .groupBy("invoice")
        .agg(X.sum_revenue().alias("revenue"))
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    return invoice_revenue(clean).select("invoice", X.as_double("revenue").alias("revenue"))


def avg_order_value(clean: DataFrame) -> DataFrame:
    """One row: mean revenue per invoice (each invoice counted once)."""
    sums = invoice_revenue(clean)
    return sums.agg(X.mean(F.sum("revenue"), F.count(F.lit(1))).alias("avg_order_value"))


def product_units(clean: DataFrame) -> DataFrame:
    """Units per description (products are told apart by description only)."""
    return clean.groupBy("description").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity")
    )


def country_revenue_exact(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(X.sum_revenue().alias("total_revenue"))
    )


def country_revenue(clean: DataFrame) -> DataFrame:
    return country_revenue_exact(clean).select(
        "country", X.as_double("total_revenue").alias("total_revenue")
    )


def customer_spend_exact(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(X.sum_revenue().alias("total_spent"))
    )


def customer_spend(clean: DataFrame) -> DataFrame:
    return customer_spend_exact(clean).select(
        "customer_id", X.as_double("total_spent").alias("total_spent")
    )


def monthly_revenue_exact(clean: DataFrame, on_error: str = "fail") -> DataFrame:
    """Revenue per ``yyyy-MM`` month; lines without a date are left out.

    Dates are read only here, after cleaning, so an unreadable date on a
    removed line never fails the job. One aggregation: each dated line's
    month is read with plain string functions and combined map-side.
    """
    month = X.invoice_month("invoice_date", on_error)
    grouped = (
        clean.filter(F.col("invoice_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(X.sum_revenue().alias("monthly_revenue"))
    )
    # With on_error="fail" every dated line has a month, so there is no null
    # group to drop (a filter on the month would be pushed below the
    # aggregate and read every date twice).
    return grouped if on_error == "fail" else grouped.filter(F.col("month").isNotNull())


def monthly_revenue(clean: DataFrame, on_error: str = "fail") -> DataFrame:
    return monthly_revenue_exact(clean, on_error).select(
        "month", X.as_double("monthly_revenue").alias("monthly_revenue")
    )


# --- ranking ----------------------------------------------------------------


def top_n(keyed: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    ``limit`` after ``orderBy`` plans as a distributed top-k
    (``TakeOrderedAndProject``); the rank is numbered afterwards over at most
    ``n`` rows.
    """
    head = keyed.orderBy(*order).limit(n)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(keyed: DataFrame, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """Number every row of a small keyed result in ``order``.

    Only used for bounded key domains (countries, calendar months), whose
    aggregated result holds a few hundred rows at any data size, so one
    partition numbers them after the distributed aggregate.
    """
    return keyed.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    order = [F.desc("total_quantity"), F.asc("description")]
    return top_n(product_units(clean), order, n).select("rank", "description", "total_quantity")


def revenue_by_country(clean: DataFrame, n: int | None = None) -> DataFrame:
    exact = country_revenue_exact(clean)
    order = [F.desc("total_revenue"), F.asc("country")]
    ranked = rank_all(exact, order) if n is None else top_n(exact, order, n)
    return ranked.select(
        "rank", "country", X.as_double("total_revenue").alias("total_revenue")
    )


def top_customers(clean: DataFrame, n: int = 10) -> DataFrame:
    order = [F.desc("total_spent"), F.asc("customer_id")]
    return top_n(customer_spend_exact(clean), order, n).select(
        "rank", "customer_id", X.as_double("total_spent").alias("total_spent")
    )


def monthly_sales(clean: DataFrame) -> DataFrame:
    ranked = rank_all(monthly_revenue_exact(clean), [F.asc("month")], "position")
    return ranked.select(
        "position", "month", X.as_double("monthly_revenue").alias("monthly_revenue")
    )


# --- headline figures -----------------------------------------------------------


def headline_exact(lines: DataFrame) -> DataFrame:
    """Row counts, total revenue and average order value from *all* lines.

    One shuffle: lines are first combined per invoice (count loaded, count
    kept, exact kept revenue), then the per-invoice rows fold into one row.
    Lines with a null invoice form one group, which map-side combining
    reduces to one row per partition before the shuffle.
    """
    kept = X.is_kept()
    per_invoice = lines.groupBy("invoice").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(kept).alias("k"),
        X.sum_revenue(kept).alias("rev"),
    )
    is_order = F.col("invoice").isNotNull() & (F.col("k") > 0)
    return per_invoice.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("rows_analysed"),
        F.coalesce(X.money_sum("rev"), F.lit(0).cast("decimal(38,6)")).alias("total_revenue"),
        F.sum(F.when(is_order, F.col("rev"))).cast("decimal(38,6)").alias("order_revenue"),
        F.count_if(is_order).alias("orders"),
    )


def headline_metrics(lines: DataFrame) -> DataFrame:
    """rows_loaded, rows_removed, rows_analysed, total_revenue, avg_order_value."""
    h = headline_exact(lines)
    return h.select(
        "rows_loaded",
        (F.col("rows_loaded") - F.col("rows_analysed")).cast("bigint").alias("rows_removed"),
        "rows_analysed",
        X.as_double("total_revenue").alias("total_revenue"),
        X.mean("order_revenue", "orders").alias("avg_order_value"),
    )


def round_totals(lines: DataFrame) -> DataFrame:
    """The two headline figures rounded half away from zero to 2 places."""
    h = headline_exact(lines)
    return h.select(
        X.as_double(X.round_half_up("total_revenue")).alias("total_revenue"),
        X.as_double(X.rounded_mean("order_revenue", "orders")).alias("avg_order_value"),
    )


def parse_invoice_date(lines: DataFrame) -> DataFrame:
    """Each distinct non-null date text with its wall-clock timestamp;
    unreadable text fails the job naming the value."""
    texts = lines.select("invoice_date").filter(F.col("invoice_date").isNotNull()).distinct()
    return texts.select("invoice_date", X.parse_invoice_time("invoice_date").alias("invoice_time"))


def invoice_month(lines: DataFrame) -> DataFrame:
    texts = lines.select("invoice_date").filter(F.col("invoice_date").isNotNull()).distinct()
    return texts.select("invoice_date", X.invoice_month("invoice_date").alias("month"))


def customer_label(lines: DataFrame) -> DataFrame:
    ids = lines.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return ids.select("customer_id", X.customer_label("customer_id").alias("label"))


# Equivalent SQL (DuckDB) over a view named ``invoice_lines``.
REVENUE_SQL_EXPR = "CAST(quantity AS DECIMAL(19,0)) * CAST(price AS DECIMAL(18,6))"

KEPT_REVENUE_SQL = f"SELECT *, {REVENUE_SQL_EXPR} AS rev FROM ({KEPT_LINES_SQL})"

MONTH_SQL_EXPR = (
    "strftime(COALESCE(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), "
    "try_strptime(invoice_date, '%m/%d/%Y %H:%M')), '%Y-%m')"
)

LINE_REVENUE_SQL = f"""
SELECT file_name, row_no, loaded_at, quantity, price,
       CASE WHEN price IS NULL OR isnan(price) OR quantity IS NULL THEN NULL
            ELSE CAST({REVENUE_SQL_EXPR} AS DOUBLE) END AS revenue
FROM invoice_lines
"""

TOTAL_REVENUE_SQL = f"""
SELECT CAST(COALESCE(SUM(rev), 0) AS DOUBLE) AS total_revenue FROM ({KEPT_REVENUE_SQL})
"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice, CAST(SUM(rev) AS DOUBLE) AS revenue
FROM ({KEPT_REVENUE_SQL}) WHERE invoice IS NOT NULL GROUP BY invoice
"""

AVG_ORDER_VALUE_SQL = f"""
SELECT CAST(SUM(t) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_order_value
FROM (SELECT SUM(rev) AS t FROM ({KEPT_REVENUE_SQL}) WHERE invoice IS NOT NULL GROUP BY invoice)
"""

PRODUCT_UNITS_SQL = f"""
SELECT description, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM ({KEPT_LINES_SQL}) GROUP BY description
"""

COUNTRY_REVENUE_SQL = f"""
SELECT country, CAST(SUM(rev) AS DOUBLE) AS total_revenue
FROM ({KEPT_REVENUE_SQL}) WHERE country IS NOT NULL GROUP BY country
"""

CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, CAST(SUM(rev) AS DOUBLE) AS total_spent
FROM ({KEPT_REVENUE_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MONTHLY_REVENUE_SQL = f"""
SELECT {MONTH_SQL_EXPR} AS month, CAST(SUM(rev) AS DOUBLE) AS monthly_revenue
FROM ({KEPT_REVENUE_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC, description) AS INT) AS rank,
       description, total_quantity
FROM ({PRODUCT_UNITS_SQL}) ORDER BY rank LIMIT 10
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s DESC, country) AS INT) AS rank,
       country, CAST(s AS DOUBLE) AS total_revenue
FROM (SELECT country, SUM(rev) AS s FROM ({KEPT_REVENUE_SQL})
      WHERE country IS NOT NULL GROUP BY country)
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s DESC, customer_id) AS INT) AS rank,
       customer_id, CAST(s AS DOUBLE) AS total_spent
FROM (SELECT customer_id, SUM(rev) AS s FROM ({KEPT_REVENUE_SQL})
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY rank LIMIT 10
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY month) AS INT) AS position, month, monthly_revenue
FROM ({MONTHLY_REVENUE_SQL})
"""

HEADLINE_METRICS_SQL = f"""
SELECT CAST((SELECT COUNT(*) FROM invoice_lines) AS BIGINT) AS rows_loaded,
       CAST((SELECT COUNT(*) FROM invoice_lines) - (SELECT COUNT(*) FROM ({KEPT_LINES_SQL})) AS BIGINT)
         AS rows_removed,
       CAST((SELECT COUNT(*) FROM ({KEPT_LINES_SQL})) AS BIGINT) AS rows_analysed,
       ({TOTAL_REVENUE_SQL}) AS total_revenue,
       ({AVG_ORDER_VALUE_SQL}) AS avg_order_value
"""

ROUND_TOTALS_SQL = f"""
SELECT CAST(ROUND(COALESCE((SELECT SUM(rev) FROM ({KEPT_REVENUE_SQL})), 0), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND((SELECT CAST(SUM(t) AS DECIMAL(38,6)) / NULLIF(COUNT(*), 0)
              FROM (SELECT SUM(rev) AS t FROM ({KEPT_REVENUE_SQL})
                    WHERE invoice IS NOT NULL GROUP BY invoice)), 2) AS DOUBLE) AS avg_order_value
"""

PARSE_INVOICE_DATE_SQL = """
SELECT DISTINCT invoice_date,
       CAST(COALESCE(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS TIMESTAMP) AS invoice_time
FROM invoice_lines WHERE invoice_date IS NOT NULL
"""

INVOICE_MONTH_SQL = f"""
SELECT DISTINCT invoice_date, {MONTH_SQL_EXPR} AS month
FROM invoice_lines WHERE invoice_date IS NOT NULL
"""

CUSTOMER_LABEL_SQL = """
SELECT DISTINCT customer_id, CAST(customer_id AS VARCHAR) AS label
FROM invoice_lines WHERE customer_id IS NOT NULL
"""
