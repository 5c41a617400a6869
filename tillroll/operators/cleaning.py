"""The four cleaning rules, row accounting and the rejected-lines side table.

A line is kept when its invoice does not start with upper-case ``C`` (a null
invoice is kept), its quantity and price are positive numbers (null and NaN
fail) and it has a description. Nothing is deduplicated or trimmed: repeated
rows, loader copies and second deliveries all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.schema import LINE_COLUMNS, RULES


def drop_cancellations(lines: DataFrame) -> DataFrame:
    """Lines whose invoice is not a cancellation (``C`` prefix, case-sensitive)."""
    return lines.filter(X.passes_cancellation())


def positive_quantity(lines: DataFrame) -> DataFrame:
    return lines.filter(X.passes_quantity())


def positive_price(lines: DataFrame) -> DataFrame:
    return lines.filter(X.passes_price())


def described_only(lines: DataFrame) -> DataFrame:
    return lines.filter(X.passes_description())


def clean_transactions(lines: DataFrame) -> DataFrame:
    """All four rules at once, as one filter on their conjunction."""
    return lines.filter(X.is_kept())


def known_customers(clean: DataFrame) -> DataFrame:
    """Kept lines that name a customer (used for the customer results)."""
    return clean.filter(F.col("customer_id").isNotNull())


def row_accounting(lines: DataFrame) -> DataFrame:
    """Rows loaded, kept and removed, from a single scan."""
    counts = lines.agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.count_if(X.is_kept()).alias("cleaned_rows"),
    )
    return counts.select(
        F.col("original_rows").cast("bigint"),
        F.col("cleaned_rows").cast("bigint"),
        (F.col("original_rows") - F.col("cleaned_rows")).cast("bigint").alias("removed_rows"),
    )


def cleaning_rule_counts(lines: DataFrame) -> DataFrame:
    """Rows failing each rule (a row failing two rules counts under both).

    One aggregate pass computes the four counters; they are then turned into
    four rows, so empty input still gives four zero rows.
    """
    fails = X.rule_failures()
    counts = lines.agg(*[F.count_if(fails[r]).alias(r) for r in RULES])
    stacked = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return counts.selectExpr(f"stack({len(RULES)}, {stacked}) as (rule, failing)").select(
        "rule", F.col("failing").cast("bigint")
    )


def failure_reasons() -> F.Column:
    """Array of the rule names a row fails, in rule order."""
    fails = X.rule_failures()
    return F.filter(
        F.array(*[F.when(fails[r], F.lit(r)) for r in RULES]), lambda r: r.isNotNull()
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Removed lines with the list of rules each one fails."""
    return lines.filter(~F.coalesce(X.is_kept(), F.lit(False))).select(*LINE_COLUMNS, failure_reasons().alias("reasons"))


def write_rejected_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the rejected lines as a Parquet side table and return it read back."""
    rejected_lines(lines).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


# Equivalent SQL (DuckDB) over a view named ``invoice_lines``.
KEPT_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE (invoice IS NULL OR NOT starts_with(invoice, 'C'))
  AND quantity > 0 AND price > 0 AND NOT isnan(price)
  AND description IS NOT NULL
"""

ROW_ACCOUNTING_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS original_rows,
       CAST((SELECT COUNT(*) FROM ({KEPT_LINES_SQL})) AS BIGINT) AS cleaned_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM ({KEPT_LINES_SQL})) AS BIGINT) AS removed_rows
FROM invoice_lines
"""

CLEANING_RULE_COUNTS_SQL = """
SELECT 'cancellation' AS rule, CAST(COUNT(*) FILTER (WHERE starts_with(invoice, 'C')) AS BIGINT) AS failing FROM invoice_lines
UNION ALL SELECT 'quantity', CAST(COUNT(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'price', CAST(COUNT(*) FILTER (WHERE price IS NULL OR isnan(price) OR price <= 0) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'description', CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) FROM invoice_lines
"""

DROP_CANCELLATIONS_SQL = """
SELECT * FROM invoice_lines WHERE invoice IS NULL OR NOT starts_with(invoice, 'C')
"""

POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"

POSITIVE_PRICE_SQL = "SELECT * FROM invoice_lines WHERE price > 0 AND NOT isnan(price)"

DESCRIBED_ONLY_SQL = "SELECT * FROM invoice_lines WHERE description IS NOT NULL"

KNOWN_CUSTOMERS_SQL = f"SELECT * FROM ({KEPT_LINES_SQL}) WHERE customer_id IS NOT NULL"

REJECTED_LINES_SQL = """
SELECT *, list_filter([
    CASE WHEN starts_with(invoice, 'C') THEN 'cancellation' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
    CASE WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'price' END,
    CASE WHEN description IS NULL THEN 'description' END], lambda x: x IS NOT NULL) AS reasons
FROM invoice_lines
WHERE NOT COALESCE((invoice IS NULL OR NOT starts_with(invoice, 'C'))
  AND quantity > 0 AND price > 0 AND NOT isnan(price) AND description IS NOT NULL, FALSE)
"""
