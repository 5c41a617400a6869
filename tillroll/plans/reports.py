"""Sinks: the text report and the four ranked result tables as CSV.

Only bounded results reach these sinks (ten products, ten customers, the
countries and the calendar months), so each is written as a single file.
Money is written as plain decimal text, never in exponent form; customer
numbers as digits. Fields keep their spaces; a field holding a comma, a quote
or a line break is quoted, with ``""`` for a quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.schema import (
    AVG_ORDER_VALUE_LABEL,
    DISPLAY_HEADERS,
    REPORT_TITLES,
    TOTAL_REVENUE_LABEL,
)

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def plain_number(c: Column) -> Column:
    """Decimal or integer as plain text without trailing zeros (12.50 -> 12.5)."""
    text = c.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(text.contains("."), trimmed).otherwise(text)


def csv_field(c: Column) -> Column:
    """A value as one CSV field, quoted only where needed."""
    return F.to_csv(F.struct(c.cast("string").alias("v")), CSV_OPTIONS)


def _ranked_rows(r, table: str) -> DataFrame:
    """(order, label, amount_text, amount) rows of one ranked table."""
    if table == "top_products":
        df, order, label, amount = r.top_products, "rank", "description", "total_quantity"
    elif table == "revenue_by_country":
        df, order, label, amount = r.revenue_by_country, "rank", "country", "total_revenue"
    elif table == "top_customers":
        df, order, label, amount = r.top_customers, "rank", "customer_id", "total_spent"
    else:
        df, order, label, amount = r.monthly_sales, "position", "month", "monthly_revenue"
    return df.select(
        F.col(order).cast("bigint").alias("order"),
        F.col(label).cast("string").alias("label"),
        plain_number(F.col(amount)).alias("amount_text"),
        X.as_double(amount).alias("amount"),
    )


def _text_line(section: int, line: int, text: str) -> tuple:
    return (section, line, text, text, None)


def report_lines(r) -> DataFrame:
    """The report as rows ``(line_no, label, amount)`` plus the line ``text``."""
    spark = r.top_products.sparkSession
    fixed_schema = "section int, line bigint, text string, label string, amount double"
    fixed_rows = [_text_line(0, 0, REPORT_TITLES["totals"])]
    tables = ["top_products", "revenue_by_country", "top_customers", "monthly_sales"]
    for i, table in enumerate(tables, start=1):
        fixed_rows.append((i, -2, "", "", None))
        fixed_rows.append(_text_line(i, -1, REPORT_TITLES[table]))
        head, value = DISPLAY_HEADERS[table]
        fixed_rows.append(_text_line(i, 0, f"{head},{value}"))
    fixed = spark.createDataFrame(fixed_rows, fixed_schema)

    totals = r.total_revenue.select(
        F.lit(0).alias("section"),
        F.lit(1).cast("bigint").alias("line"),
        F.lit(TOTAL_REVENUE_LABEL).alias("label"),
        X.round_half_up("total_revenue"),
    ).toDF("section", "line", "label", "v")
    avg = r.avg_order_value.select(
        F.lit(0).alias("section"),
        F.lit(2).cast("bigint").alias("line"),
        F.lit(AVG_ORDER_VALUE_LABEL).alias("label"),
        F.col("rounded"),
    ).toDF("section", "line", "label", "v")
    heads = totals.unionByName(avg).select(
        "section",
        "line",
        F.concat(csv_field(F.col("label")), F.lit(","), F.coalesce(plain_number(F.col("v")), F.lit(""))).alias("text"),
        csv_field(F.col("label")).alias("label"),
        X.as_double("v").alias("amount"),
    )
    body = None
    for i, table in enumerate(tables, start=1):
        rows = _ranked_rows(r, table).select(
            F.lit(i).alias("section"),
            F.col("order").alias("line"),
            F.concat(csv_field(F.col("label")), F.lit(","), F.col("amount_text")).alias("text"),
            csv_field(F.col("label")).alias("label"),
            "amount",
        )
        body = rows if body is None else body.unionByName(rows)
    everything = fixed.unionByName(heads).unionByName(body)
    # The report holds a bounded number of lines, numbered in one partition.
    numbered = everything.withColumn(
        "line_no", F.row_number().over(Window.orderBy("section", "line")).cast("bigint")
    )
    return numbered.select("line_no", "label", "amount", "text")


def write_report(r, path: str) -> DataFrame:
    """Write the report as one UTF-8 text file under ``path``; return its lines."""
    lines = report_lines(r)
    lines.repartition(1).sortWithinPartitions("line_no").select("text").write.mode(
        "overwrite"
    ).text(path)
    return lines.select("line_no", "label", "amount")


def write_tables(r, folder: str) -> DataFrame:
    """Write each ranked table to ``folder/<name>`` as CSV with display headers,
    replacing any earlier copy; return the records read back."""
    spark = r.top_products.sparkSession
    read_back = None
    for table in ["top_products", "revenue_by_country", "top_customers", "monthly_sales"]:
        head, value = DISPLAY_HEADERS[table]
        path = f"{folder}/{table}"
        (
            _ranked_rows(r, table)
            .repartition(1)
            .sortWithinPartitions("order")
            .select(F.col("label").alias(head), F.col("amount_text").alias(value))
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .option("header", "true")
            .option("encoding", "UTF-8")
            .csv(path)
        )
        back = (
            spark.read.options(**CSV_OPTIONS)
            .option("header", "true")
            .option("multiLine", "true")
            .option("encoding", "UTF-8")
            .schema("label string, amount string")
            .csv(path)
            .withColumn("_seq", F.monotonically_increasing_id())
        )
        # One small file per table: records come back in written order.
        back = back.select(
            F.lit(table).alias("result"),
            F.row_number().over(Window.orderBy("_seq")).cast("bigint").alias("position"),
            "label",
            F.col("amount").try_cast("double").alias("amount"),
        )
        read_back = back if read_back is None else read_back.unionByName(back)
    return read_back
