"""The whole analysis: six sales results and row counts as one long table.

Results are rows ``(section, key, value)``: the scalar sections
(``rows_loaded``, ``rows_kept``, ``rows_removed``, ``total_revenue``,
``avg_order_value``) carry key ``''``; the ranked sections are
``top_products`` (10), ``revenue_by_country`` (all), ``top_customers`` (10)
and ``monthly_sales`` (all months). Every section is derived from one merged
summary (see ``operators.summaries``), so the input is scanned and shuffled
once whatever the number of results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators import cancellations
from tillroll.operators import summaries as S
from tillroll.operators.sales import rank_all, top_n


@dataclass
class Results:
    """The six results as lazy frames, with exact decimal money."""

    total_revenue: DataFrame  # one row: total_revenue
    avg_order_value: DataFrame  # one row: avg_order_value, and rounded; null when no invoice is kept
    top_products: DataFrame  # rank, description, total_quantity
    revenue_by_country: DataFrame  # rank, country, total_revenue
    top_customers: DataFrame  # rank, customer_id, total_spent
    monthly_sales: DataFrame  # position, month, monthly_revenue
    counts: DataFrame | None  # one row: rows_loaded, rows_kept, rows_removed


def results(merged: DataFrame, n: int = 10, with_counts: bool = True) -> Results:
    """Derive the six results from a merged summary."""
    total = S.grain(merged, "total").agg(
        F.coalesce(X.money_sum("revenue"), F.lit(0).cast("decimal(38,6)")).alias("total_revenue"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("kept_lines"), F.lit(0)).cast("bigint").alias("rows_kept"),
    )
    avg = S.grain(merged, "invoice").agg(
        X.mean(F.sum("revenue"), F.count(F.lit(1))).alias("avg_order_value"),
        X.rounded_mean(X.money_sum("revenue"), F.count(F.lit(1))).alias("rounded"),
    )
    products = top_n(
        S.grain(merged, "product").select(
            F.col("key").alias("description"), F.col("units").alias("total_quantity")
        ),
        [F.desc("total_quantity"), F.asc("description")],
        n,
    ).select("rank", "description", "total_quantity")
    countries = rank_all(
        S.grain(merged, "country").select(
            F.col("key").alias("country"), F.col("revenue").alias("total_revenue")
        ),
        [F.desc("total_revenue"), F.asc("country")],
    ).select("rank", "country", "total_revenue")
    customers = top_n(
        S.grain(merged, "customer").select(
            F.col("key").cast("bigint").alias("customer_id"), F.col("revenue").alias("total_spent")
        ),
        [F.desc("total_spent"), F.asc("customer_id")],
        n,
    ).select("rank", "customer_id", "total_spent")
    months = rank_all(
        S.grain(merged, "month").select(
            F.col("key").alias("month"), F.col("revenue").alias("monthly_revenue")
        ),
        [F.asc("month")],
        "position",
    ).select("position", "month", "monthly_revenue")
    counts = None
    if with_counts:
        counts = total.select(
            "rows_loaded",
            "rows_kept",
            (F.col("rows_loaded") - F.col("rows_kept")).cast("bigint").alias("rows_removed"),
        )
    return Results(
        total.select("total_revenue"),
        avg,
        products,
        countries,
        customers,
        months,
        counts,
    )


def _scalar(df: DataFrame, column: str, section: str | None = None) -> DataFrame:
    return df.select(
        F.lit(section or column).alias("section"),
        F.lit("").alias("key"),
        X.as_double(column).alias("value"),
    )


def _table(df: DataFrame, section: str, key: str, value: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col(key).cast("string").alias("key"),
        X.as_double(value).alias("value"),
    )


def sections(r: Results, extra_counts: list[DataFrame] | None = None) -> DataFrame:
    """All results as ``(section, key, value)`` rows."""
    parts: list[DataFrame] = []
    if r.counts is not None:
        for c in ("rows_loaded", "rows_kept", "rows_removed"):
            parts.append(_scalar(r.counts, c))
    parts.extend(extra_counts or [])
    parts.append(_scalar(r.total_revenue, "total_revenue"))
    parts.append(_scalar(r.avg_order_value.filter(F.col("avg_order_value").isNotNull()), "avg_order_value"))
    parts.append(_table(r.top_products, "top_products", "description", "total_quantity"))
    parts.append(_table(r.revenue_by_country, "revenue_by_country", "country", "total_revenue"))
    parts.append(_table(r.top_customers, "top_customers", "customer_id", "total_spent"))
    parts.append(_table(r.monthly_sales, "monthly_sales", "month", "monthly_revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write a summary once, in a part for each grain, and return it read back.

    Storing the summary cuts the lineage: the report, the exported tables and
    the returned sections all read it instead of rescanning lines, and each of
    them only the part for its own grain.
    """
    summary.repartitionByRange("grain", "key").write.mode("overwrite").partitionBy("grain").parquet(path)
    return summary.sparkSession.read.schema(summary.schema).parquet(path)


def summary_store(lines: DataFrame, path: str, on_error: str = "fail") -> DataFrame:
    """Summarise all loaded lines once and store the summary."""
    return store_summary(S.summarize(lines, include_removed=True, on_error=on_error), path)


def analyze_summary(merged: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Sections from a merged summary; with ``out_dir``, also write the text
    report and the four result tables there."""
    r = results(merged)
    if out_dir is not None:
        from tillroll.plans import reports

        reports.write_report(r, f"{out_dir}/report")
        reports.write_tables(r, f"{out_dir}/tables")
    return sections(r)


def analyze_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Whole job over loaded lines: clean once, summarise once, and derive the
    sections, the report and the result tables from that one summary."""
    merged = summary_store(lines, f"{out_dir}/summary")
    return analyze_summary(merged, out_dir)


def analyze_ingested(ingested: DataFrame, out_dir: str) -> DataFrame:
    """Whole job over ingested CSV records (see ``sources.csv_files``).

    Quarantined records count as loaded and removed; kept lines are the
    typed lines passing the cleaning rules, and months come from the typed
    ``invoice_time``.
    """
    kept = (F.col("status") == "ok") & X.is_kept()
    summary = S.summarize(ingested, keep=kept, month=X.month_of("invoice_time"))
    merged = store_summary(summary, f"{out_dir}/summary")
    quarantined = ingested.filter(F.col("status") == "quarantined").agg(
        F.count(F.lit(1)).alias("rows_quarantined")
    )
    r = results(merged)
    from tillroll.plans import reports

    reports.write_report(r, f"{out_dir}/report")
    reports.write_tables(r, f"{out_dir}/tables")
    return sections(r, extra_counts=[_scalar(quarantined, "rows_quarantined")])


def analyze_files(spark, root: str, out_dir: str) -> DataFrame:
    """Whole job over delivered CSV files under ``root``: ingest (typed lines
    and quarantine), clean once, summarise once, write the report and the
    result tables, and return the sections."""
    from tillroll.sources import csv_files

    csv_files.write_ingest(
        csv_files.typed_transactions(csv_files.csv_scan(spark, root), keep_raw=True),
        f"{out_dir}/ingest",
    )
    return analyze_ingested(csv_files.read_ingest(spark, f"{out_dir}/ingest"), out_dir)


# Equivalent SQL (DuckDB) over a view named ``invoice_lines``.
def _sections_sql(with_counts: bool) -> str:
    from tillroll.operators.cleaning import KEPT_LINES_SQL
    from tillroll.operators.sales import KEPT_REVENUE_SQL, MONTH_SQL_EXPR

    counts = f"""
SELECT 'rows_loaded' AS section, '' AS key, CAST(COUNT(*) AS DOUBLE) AS value FROM invoice_lines
UNION ALL SELECT 'rows_kept', '', CAST(COUNT(*) AS DOUBLE) FROM ({KEPT_LINES_SQL})
UNION ALL SELECT 'rows_removed', '',
  CAST((SELECT COUNT(*) FROM invoice_lines) - (SELECT COUNT(*) FROM ({KEPT_LINES_SQL})) AS DOUBLE)
UNION ALL
"""
    body = f"""
SELECT 'total_revenue' AS section, '' AS key, CAST(COALESCE(SUM(rev), 0) AS DOUBLE) AS value
FROM ({KEPT_REVENUE_SQL})
UNION ALL
SELECT 'avg_order_value', '', CAST(SUM(t) AS DOUBLE) / COUNT(*)
FROM (SELECT SUM(rev) AS t FROM ({KEPT_REVENUE_SQL}) WHERE invoice IS NOT NULL GROUP BY invoice)
HAVING COUNT(*) > 0
UNION ALL
SELECT * FROM (SELECT 'top_products', description, CAST(SUM(quantity) AS DOUBLE)
               FROM ({KEPT_LINES_SQL}) GROUP BY description
               ORDER BY SUM(quantity) DESC, description LIMIT 10)
UNION ALL
SELECT 'revenue_by_country', country, CAST(SUM(rev) AS DOUBLE)
FROM ({KEPT_REVENUE_SQL}) WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT * FROM (SELECT 'top_customers', CAST(customer_id AS VARCHAR), CAST(SUM(rev) AS DOUBLE)
               FROM ({KEPT_REVENUE_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
               ORDER BY SUM(rev) DESC, customer_id LIMIT 10)
UNION ALL
SELECT 'monthly_sales', {MONTH_SQL_EXPR}, CAST(SUM(rev) AS DOUBLE)
FROM ({KEPT_REVENUE_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 2
"""
    return (counts if with_counts else "") + body


ANALYZE_LINES_SQL = _sections_sql(True)

MERGED_SECTIONS_SQL = _sections_sql(False)


def net_sales_report(current: DataFrame, out_dir: str) -> DataFrame:
    """The six results over current lines, with cancelled units taken off the sales that they cancel.

    Adds ``unmatched_units``, the cancelled units that found no sale. The result
    is written as a table to ``out_dir/report``.
    """
    spark = current.sparkSession
    matches = cancellations.matched_cancellations(current)
    matches.write.mode("overwrite").parquet(f"{out_dir}/matches")
    matches = spark.read.schema(matches.schema).parquet(f"{out_dir}/matches")
    summary = store_summary(S.summarize(cancellations.net_sales(current, matches)), f"{out_dir}/summary")
    unmatched = _scalar(cancellations.unmatched_units(matches), "unmatched_units")
    report = sections(results(summary, with_counts=False), [unmatched])
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.schema(report.schema).parquet(f"{out_dir}/report")
