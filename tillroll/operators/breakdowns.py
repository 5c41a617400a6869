"""Breakdowns beside the six results: by country and month, returns, repeat customers, product names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import expressions as X


def country_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per country and month over kept lines that have both."""
    by_date = (
        clean.filter(F.col("country").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("country", "invoice_date")
        .agg(F.sum(X.revenue_micros()).alias("micros"))
    )
    by_month = by_date.groupBy("country", X.invoice_month("invoice_date").alias("month"))
    return by_month.agg(X.as_double(X.sum_micros("micros")).alias("revenue"))


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Returned units and their value per description over all cancelled lines.

    A cancelled line holds negative quantities, so both are positive as a rule.
    A missing quantity or price adds nothing.
    """
    cancelled = lines.filter(X.cancellation_fails() & F.col("description").isNotNull())
    value = F.coalesce(X.sum_revenue(), F.lit(0).cast("decimal(38,6)"))
    return cancelled.groupBy("description").agg(
        (-F.coalesce(F.sum("quantity"), F.lit(0))).cast("bigint").alias("units"),
        (F.lit(0.0) - X.as_double(value)).alias("value"),
    )


def customer_repeat_rate(clean: DataFrame) -> DataFrame:
    """Per month, the known customers and how many of them bought in another month as well."""
    dated = clean.filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    dates = dated.select("customer_id", "invoice_date").distinct()
    months = dates.select("customer_id", X.invoice_month("invoice_date").alias("month")).distinct()
    seen = months.withColumn("months", F.count("*").over(Window.partitionBy("customer_id")))
    rates = seen.groupBy("month").agg(F.count("*").alias("customers"), F.count_if(F.col("months") > 1).alias("repeat_customers"))
    return rates.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


@F.pandas_udf(T.StringType())
def product_name(texts: pd.Series) -> pd.Series:
    """A description without what drifts: composed, lower-cased, and without white space."""
    return texts.map(lambda t: "".join(unicodedata.normalize("NFC", t).lower().split()))


def product_code_variants(lines: DataFrame) -> DataFrame:
    """Descriptions per stock code, and how many of the code's descriptions are the same name as each.

    Names are the same if only case, white space or Unicode composition differ.
    Spark has no Unicode normalisation, so distinct descriptions go through pandas.
    """
    pairs = lines.filter(F.col("description").isNotNull()).groupBy("stock_code", "description").agg(F.count("*").alias("lines"))
    same = Window.partitionBy("stock_code", "name")
    named = pairs.withColumn("name", product_name("description")).withColumn("variants", F.count("*").over(same))
    return named.select("stock_code", "description", "lines", "variants")
