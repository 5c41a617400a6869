"""Per-batch figures, where a batch is one delivered file (``file_name``).

Both deliveries of a file belong to the same batch. These jobs reproduce the
per-chunk view of the analysis -- per-batch row counts, per-batch invoice
means and their unweighted mean -- and store per-batch summaries that merge
into the overall results without rereading lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators import summaries as S
from tillroll.operators.cleaning import KEPT_LINES_SQL
from tillroll.operators.sales import KEPT_REVENUE_SQL, MONTH_SQL_EXPR
from tillroll.plans import analysis
from tillroll.sources.storage import settings

BATCH = "file_name"
#: Shuffled lines unfold into an entry for every grain, and a task keeps a total for each key among them.
SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def batch_row_accounting(lines: DataFrame, batch: str = BATCH) -> DataFrame:
    """Per batch: rows loaded, kept by cleaning, and removed."""
    counts = lines.groupBy(batch).agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(X.is_kept()).alias("kept")
    )
    return counts.select(
        F.col(batch).alias("batch"),
        F.col("loaded").cast("bigint"),
        F.col("kept").cast("bigint"),
        (F.col("loaded") - F.col("kept")).cast("bigint").alias("removed"),
    )


def batch_invoice_sums(clean: DataFrame, batch: str = BATCH) -> DataFrame:
    """Exact revenue per (batch, invoice); an invoice in two batches counts in both."""
    return (
        clean.filter(F.col("invoice").isNotNull())
        .groupBy(batch, "invoice")
        .agg(X.sum_revenue().alias("revenue"))
    )


def batch_means_exact(clean: DataFrame, batch: str = BATCH) -> DataFrame:
    sums = batch_invoice_sums(clean, batch)
    return sums.groupBy(batch).agg(
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        X.money_sum("revenue").alias("revenue"),
    ).withColumn("mean_invoice_total", F.try_divide(F.col("revenue"), F.col("invoices")))


def batch_invoice_means(clean: DataFrame, batch: str = BATCH) -> DataFrame:
    """Per batch: distinct invoices, their revenue and mean invoice total."""
    m = batch_means_exact(clean, batch)
    return m.select(
        F.col(batch).alias("batch"),
        "invoices",
        X.as_double("revenue").alias("revenue"),
        X.as_double("mean_invoice_total").alias("mean_invoice_total"),
    )


def avg_order_value_by_batch(clean: DataFrame, batch: str = BATCH) -> DataFrame:
    """Unweighted mean over batches of each batch's mean invoice total.

    This is the figure a chunked run reports; it moves with the batching,
    unlike ``sales.avg_order_value``.
    """
    m = batch_means_exact(clean, batch)
    return m.agg(F.avg(X.as_double("mean_invoice_total")).alias("avg_order_value"))


def split_invoices(clean: DataFrame, batch: str = BATCH) -> DataFrame:
    """Invoices whose kept lines arrived in more than one file."""
    per = (
        clean.filter(F.col("invoice").isNotNull())
        .groupBy("invoice", batch)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per.groupBy("invoice")
        .agg(F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("n").cast("bigint").alias("lines"))
        .filter(F.col("files") > 1)
    )


def summarize_batches(lines: DataFrame, batch: str = BATCH) -> DataFrame:
    """Per-batch summary rows (exact decimal revenue); every batch has its ``total`` row, kept lines or not."""
    return S.summarize(lines, batch=batch, include_removed=True).withColumnRenamed(batch, "batch")


def write_batch_summaries(lines: DataFrame, folder: str, batch: str = BATCH) -> DataFrame:
    """Store per-batch summaries of loaded lines in ``folder``, one partition per batch.

    Dynamic partition overwrite replaces exactly the batches being written,
    so rerunning a batch replaces that batch's summary, also when none of its
    lines are kept any more, and leaves the others. Range partitioning keeps a
    batch's rows together yet lets a batch with a large share of the data be
    written by several tasks. Rows are sorted by grain, so that a scan for one
    grain skips most of the others. The name stays a column of its own, as a
    partition cannot have an empty one.
    """
    spark = lines.sparkSession
    summary = summarize_batches(lines, batch).repartitionByRange("batch", "grain", "key").sortWithinPartitions("batch", "grain", "key")
    with settings(spark, SMALL_TASKS):
        summary.withColumn("part", F.col("batch")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(folder)
    return read_batch_summaries(spark, folder)


def read_batch_summaries(spark, folder: str) -> DataFrame:
    """Stored summaries of the batches that have kept lines."""
    stored = spark.read.schema(
        "grain string, key string, units bigint, revenue decimal(38,6), lines bigint, "
        "kept_lines bigint, batch string"
    ).parquet(folder)
    return stored.filter(F.col("kept_lines") > 0)


def batch_summaries(stored: DataFrame) -> DataFrame:
    """Stored summaries in the published shape (revenue as double)."""
    return stored.select(
        "batch", "grain", "key", "units", X.as_double("revenue").alias("revenue")
    )


def merge_summaries(stored: DataFrame) -> DataFrame:
    """Overall sections from stored per-batch summaries (top-k after merging)."""
    return analysis.sections(analysis.results(S.merge(stored), with_counts=False))


# Equivalent SQL (DuckDB) over a view named ``invoice_lines``.
BATCH_ROW_ACCOUNTING_SQL = """
SELECT file_name AS batch, CAST(COUNT(*) AS BIGINT) AS loaded,
       CAST(COUNT(*) FILTER (WHERE COALESCE((invoice IS NULL OR NOT starts_with(invoice, 'C'))
            AND quantity > 0 AND price > 0 AND NOT isnan(price) AND description IS NOT NULL, FALSE)) AS BIGINT) AS kept,
       CAST(COUNT(*) FILTER (WHERE NOT COALESCE((invoice IS NULL OR NOT starts_with(invoice, 'C'))
            AND quantity > 0 AND price > 0 AND NOT isnan(price) AND description IS NOT NULL, FALSE)) AS BIGINT) AS removed
FROM invoice_lines GROUP BY file_name
"""

BATCH_INVOICE_MEANS_SQL = f"""
SELECT file_name AS batch, CAST(COUNT(*) AS BIGINT) AS invoices, CAST(SUM(t) AS DOUBLE) AS revenue,
       CAST(SUM(t) AS DOUBLE) / COUNT(*) AS mean_invoice_total
FROM (SELECT file_name, invoice, SUM(rev) AS t FROM ({KEPT_REVENUE_SQL})
      WHERE invoice IS NOT NULL GROUP BY file_name, invoice)
GROUP BY file_name
"""

AVG_ORDER_VALUE_BY_BATCH_SQL = f"""
SELECT AVG(mean_invoice_total) AS avg_order_value FROM ({BATCH_INVOICE_MEANS_SQL})
"""

SPLIT_INVOICES_SQL = f"""
SELECT invoice, CAST(COUNT(DISTINCT file_name) AS BIGINT) AS files, CAST(COUNT(*) AS BIGINT) AS lines
FROM ({KEPT_LINES_SQL}) WHERE invoice IS NOT NULL
GROUP BY invoice HAVING COUNT(DISTINCT file_name) > 1
"""

BATCH_SUMMARIES_SQL = f"""
WITH k AS (SELECT *, {MONTH_SQL_EXPR} AS month FROM ({KEPT_REVENUE_SQL})),
e AS (
  SELECT file_name, 'total' AS grain, '' AS key, quantity, rev FROM k
  UNION ALL SELECT file_name, 'invoice', invoice, quantity, rev FROM k WHERE invoice IS NOT NULL
  UNION ALL SELECT file_name, 'product', description, quantity, rev FROM k
  UNION ALL SELECT file_name, 'country', country, quantity, rev FROM k WHERE country IS NOT NULL
  UNION ALL SELECT file_name, 'customer', CAST(customer_id AS VARCHAR), quantity, rev FROM k
            WHERE customer_id IS NOT NULL
  UNION ALL SELECT file_name, 'month', month, quantity, rev FROM k WHERE month IS NOT NULL)
SELECT file_name AS batch, grain, key, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(rev) AS DOUBLE) AS revenue
FROM e GROUP BY file_name, grain, key
"""
