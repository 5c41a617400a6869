"""What files that were delivered again changed, line by line and in the monthly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators.sales import MONTH_SQL_EXPR, REVENUE_SQL_EXPR
from tillroll.operators.upserts import CURRENT_FILE_LINES_SQL, current_lines
from tillroll.schema import LINE_COLUMNS

DELIVERY_COLUMNS = ["file_name", "loaded_at", "row_no"]
VALUE_COLUMNS = [c for c in LINE_COLUMNS if c not in DELIVERY_COLUMNS]


def redelivery_changes(lines: DataFrame) -> DataFrame:
    """Lines that a delivery of a file added, removed or changed against the one before it.

    Each delivery meets the next one by file, time and line number, so a large
    file is compared by many tasks. Lines of files that came only once stay
    where they are.
    """
    of_file = Window.partitionBy("file_name").orderBy("loaded_at")
    deliveries = lines.select("file_name", "loaded_at").distinct()
    steps = deliveries.withColumn("loaded_before", F.lag("loaded_at").over(of_file)).dropna()
    values = F.struct(*VALUE_COLUMNS)
    replaced = steps.select("file_name", F.col("loaded_at").alias("replaced_at"), F.col("loaded_before").alias("loaded_at"))

    def rows(of: DataFrame) -> DataFrame:
        return lines.join(F.broadcast(of), ["file_name", "loaded_at"], "left_semi").select(*LINE_COLUMNS).distinct()

    later = rows(steps).select(*DELIVERY_COLUMNS, values.alias("new"))
    earlier = rows(replaced).join(F.broadcast(replaced), ["file_name", "loaded_at"]).select("file_name", F.col("replaced_at").alias("loaded_at"), "row_no", values.alias("old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in VALUE_COLUMNS]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    compared = later.join(earlier, DELIVERY_COLUMNS, "full").withColumn("change", change)
    changed = compared.withColumn("changed_columns", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")))
    return changed.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0)).select(*DELIVERY_COLUMNS, "change", "changed_columns")


def net_monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales, cancelled value and what remains, per month, from the latest delivery of each file.

    A cancellation counts in its own month. A cancelled line without a quantity
    or price adds nothing, and lines without a date are left out.
    """
    counted = current_lines(lines).filter(F.col("invoice_date").isNotNull() & (X.is_kept() | X.cancellation_fails()))
    cancelled, micros = X.cancellation_fails(), X.revenue_micros()
    by_date = counted.groupBy("invoice_date").agg(F.sum(F.when(~cancelled, micros)).alias("sold"), F.sum(F.when(cancelled, -micros)).alias("returned"))
    by_month = by_date.groupBy(X.invoice_month("invoice_date").alias("month")).agg(
        F.coalesce(X.sum_micros("sold"), F.lit(0)).alias("gross"), F.coalesce(X.sum_micros("returned"), F.lit(0)).alias("cancelled")
    )
    return by_month.select(
        "month",
        X.as_double("gross").alias("gross_revenue"),
        X.as_double("cancelled").alias("cancelled_value"),
        X.as_double(F.col("gross") - F.col("cancelled")).alias("net_revenue"),
    )


NET_MONTHLY_SALES_SQL = f"""
WITH counted AS (
  SELECT {MONTH_SQL_EXPR} AS month, COALESCE(invoice LIKE 'C%', FALSE) AS cancelled,
         CASE WHEN quantity IS NULL OR price IS NULL OR isnan(price) THEN 0 ELSE {REVENUE_SQL_EXPR} END AS rev
  FROM ({CURRENT_FILE_LINES_SQL})
  WHERE invoice_date IS NOT NULL
    AND (invoice LIKE 'C%' OR (quantity > 0 AND price > 0 AND NOT isnan(price) AND description IS NOT NULL)))
SELECT month, CAST(COALESCE(SUM(rev) FILTER (NOT cancelled), 0) AS DOUBLE) AS gross_revenue,
       CAST(COALESCE(-SUM(rev) FILTER (cancelled), 0) AS DOUBLE) AS cancelled_value, CAST(SUM(rev) AS DOUBLE) AS net_revenue
FROM counted GROUP BY month
"""

REDELIVERY_CHANGES_SQL = f"""
WITH rows AS (SELECT DISTINCT {", ".join(LINE_COLUMNS)} FROM invoice_lines),
steps AS (
  SELECT file_name, loaded_at, LAG(loaded_at) OVER (PARTITION BY file_name ORDER BY loaded_at) AS loaded_before
  FROM (SELECT DISTINCT file_name, loaded_at FROM invoice_lines)),
later AS (SELECT r.* FROM rows r JOIN steps s USING (file_name, loaded_at) WHERE loaded_before IS NOT NULL),
earlier AS (SELECT r.* REPLACE (s.loaded_at AS loaded_at) FROM rows r JOIN steps s ON r.file_name = s.file_name AND r.loaded_at = s.loaded_before),
compared AS (
  SELECT file_name, loaded_at, row_no,
         CASE WHEN e.file_name IS NULL THEN 'added' WHEN l.file_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN e.file_name IS NULL OR l.file_name IS NULL THEN [] ELSE list_filter(
           [{", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM e.{c} THEN '{c}' END" for c in VALUE_COLUMNS)}], lambda c: c IS NOT NULL) END AS changed_columns
  FROM later l FULL JOIN earlier e USING (file_name, loaded_at, row_no))
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
"""
