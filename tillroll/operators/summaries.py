"""Mergeable summaries: partial totals per grain and key, and their merge.

A summary row is ``(grain, key, units, revenue, lines, kept_lines)``, where
``grain`` is one of ``total``, ``invoice``, ``product``, ``country``,
``customer`` or ``month``. A batch's summary can be stored, and summaries of
any set of batches merge into the overall results by summing per grain and
key -- top-k cuts are taken only after merging, and keeping the invoice grain
makes the merged average order value exact even when an invoice is split
across batches.

Lines are first combined by all that an order has in common (invoice, country,
customer and date), and only these few groups expand into an entry for each of
those grains; products are combined on their own. A stream allows a single
aggregation, so there every line expands. Removed lines count in ``total`` only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import expressions as X

SUMMARY_KEYS = ["grain", "key"]


def _entry(grain: str, key: Column) -> Column:
    return F.struct(F.lit(grain).alias("grain"), key.cast("string").alias("key"))


def summarize(
    lines: DataFrame,
    batch: str | None = None,
    include_removed: bool = False,
    on_error: str = "fail",
    keep: Column | None = None,
    month: Column | None = None,
) -> DataFrame:
    """Summary of ``lines`` per batch column (or overall when ``batch`` is None).

    With ``include_removed`` the input is *all* loaded lines: removed lines
    contribute only to the ``total`` grain's ``lines`` counter. Otherwise the
    input must already be clean. ``keep`` overrides the cleaning predicate
    and ``month`` the month expression (by default read from the
    ``invoice_date`` text, only for kept lines). ``revenue`` stays an exact
    decimal. One aggregation, so the same code serves streaming jobs.
    """
    if keep is not None:
        kept = F.coalesce(keep, F.lit(False))
    elif include_removed:
        kept = F.coalesce(X.is_kept(), F.lit(False))
    else:
        kept = F.lit(True)
    by_batch = [batch] if batch else []
    date = F.col("invoice_date") if month is None else month
    rows = lines.select(
        *by_batch,
        kept.alias("kept"),
        *[F.when(kept, F.col(c)).alias(c) for c in ("invoice", "description", "country", "customer_id")],
        F.when(kept, date).alias("date"),
        F.when(kept, F.col("quantity")).alias("units"),
        F.when(kept, X.revenue_micros()).alias("revenue"),
        F.lit(1).cast("bigint").alias("lines"),
    )
    order = {
        "total": F.lit(""),
        "invoice": F.col("invoice"),
        "country": F.col("country"),
        "customer": X.customer_label("customer_id"),
        "month": F.col("date") if month is not None else X.invoice_month("date", on_error),
    }
    product = {"product": F.col("description")}
    if lines.isStreaming:
        entries = _entries(rows, by_batch, order | product)
    else:
        orders = _combined(rows, [*by_batch, "kept", "invoice", "country", "customer_id", "date"])
        products = _combined(rows.filter("kept"), [*by_batch, "kept", "description"])
        entries = _entries(orders, by_batch, order).unionByName(_entries(products, by_batch, product))
    summary = entries.groupBy(*by_batch, *SUMMARY_KEYS).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(X.sum_micros("revenue"), F.lit(0).cast("decimal(38,6)")).alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("lines"))), F.lit(0)).cast("bigint").alias("kept_lines"),
    )
    # A null key (a line without a customer, say) gives no row for that grain.
    return summary.filter((F.col("grain") == "total") | F.col("key").isNotNull())


def _combined(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("units", "revenue", "lines")])


def _entries(rows: DataFrame, by_batch: list[str], grains: dict[str, Column]) -> DataFrame:
    """Each row once for every grain, with its key there."""
    entries = F.explode(F.array(*[_entry(name, key) for name, key in grains.items()]))
    values = ["units", "revenue", "lines", "kept"]
    return rows.select(*by_batch, *values, entries.alias("e")).select(*by_batch, "e.grain", "e.key", *values)


def merge(summaries: DataFrame) -> DataFrame:
    """Sum stored summaries per grain and key (a batch stored twice counts twice)."""
    return summaries.groupBy(*SUMMARY_KEYS).agg(
        F.sum("units").cast("bigint").alias("units"),
        X.money_sum("revenue").alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("kept_lines").cast("bigint").alias("kept_lines"),
    )


def grain(merged: DataFrame, name: str) -> DataFrame:
    return merged.filter(F.col("grain") == name)
