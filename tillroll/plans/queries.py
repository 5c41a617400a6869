"""Named jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder that holds the
``invoice_lines``, ``invoice_files`` and ``chunk_results`` Parquet tables, and
returns the job's result as a lazy ``DataFrame``. Jobs that write tables put
them in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    approx,
    baskets,
    batches,
    breakdowns,
    chunks,
    cleaning,
    corrections,
    customers,
    deliveries,
    misspellings,
    periods,
    prices,
    sales,
    sequences,
    trends,
)
from tillroll.plans import analysis, reports
from tillroll.sources.storage import read_lines, run_folder, stored, table_path


def lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_lines(spark, table_path(tables, "invoice_lines"))


def kept(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_transactions(lines(spark, tables))


# --- cleaning -----------------------------------------------------------------


def drop_cancellations(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.drop_cancellations(lines(spark, tables))


def positive_quantity(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.positive_quantity(lines(spark, tables))


def positive_price(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.positive_price(lines(spark, tables))


def described_only(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.described_only(lines(spark, tables))


def clean_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return kept(spark, tables)


def known_customers(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.known_customers(kept(spark, tables))


def row_accounting(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.row_accounting(lines(spark, tables))


def cleaning_rule_counts(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.cleaning_rule_counts(lines(spark, tables))


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "rejected_lines")
    return cleaning.write_rejected_lines(lines(spark, tables), out)


# --- sales results ------------------------------------------------------------


def line_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return sales.line_revenue(lines(spark, tables))


def total_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return sales.total_revenue(kept(spark, tables))


def invoice_totals(spark: SparkSession, tables: str) -> DataFrame:
    return sales.invoice_totals(kept(spark, tables))


def avg_order_value(spark: SparkSession, tables: str) -> DataFrame:
    return sales.avg_order_value(kept(spark, tables))


def product_units(spark: SparkSession, tables: str) -> DataFrame:
    return sales.product_units(kept(spark, tables))


def country_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return sales.country_revenue(kept(spark, tables))


def customer_spend(spark: SparkSession, tables: str) -> DataFrame:
    return sales.customer_spend(kept(spark, tables))


def monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return sales.monthly_revenue(kept(spark, tables))


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    return sales.top_products(kept(spark, tables))


def revenue_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return sales.revenue_by_country(kept(spark, tables))


def top_customers(spark: SparkSession, tables: str) -> DataFrame:
    return sales.top_customers(kept(spark, tables))


def monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return sales.monthly_sales(kept(spark, tables))


def headline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return sales.headline_metrics(lines(spark, tables))


def round_totals(spark: SparkSession, tables: str) -> DataFrame:
    return sales.round_totals(lines(spark, tables))


def parse_invoice_date(spark: SparkSession, tables: str) -> DataFrame:
    return sales.parse_invoice_date(lines(spark, tables))


def invoice_month(spark: SparkSession, tables: str) -> DataFrame:
    return sales.invoice_month(lines(spark, tables))


def customer_label(spark: SparkSession, tables: str) -> DataFrame:
    return sales.customer_label(lines(spark, tables))


# --- per-batch figures and mergeable summaries ---------------------------------


def batch_row_accounting(spark: SparkSession, tables: str) -> DataFrame:
    return batches.batch_row_accounting(lines(spark, tables))


def batch_invoice_means(spark: SparkSession, tables: str) -> DataFrame:
    return batches.batch_invoice_means(kept(spark, tables))


def avg_order_value_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    return batches.avg_order_value_by_batch(kept(spark, tables))


def split_invoices(spark: SparkSession, tables: str) -> DataFrame:
    return batches.split_invoices(kept(spark, tables))


def batch_summaries(spark: SparkSession, tables: str) -> DataFrame:
    folder = run_folder(spark, "batch_summaries")
    return batches.batch_summaries(batches.write_batch_summaries(lines(spark, tables), folder))


def merge_summaries(spark: SparkSession, tables: str) -> DataFrame:
    folder = run_folder(spark, "batch_summaries")
    return batches.merge_summaries(batches.write_batch_summaries(lines(spark, tables), folder))


# --- the whole job and its sinks --------------------------------------------------


def analyze_lines(spark: SparkSession, tables: str) -> DataFrame:
    return analysis.analyze_lines(lines(spark, tables), run_folder(spark, "analyze_lines"))


def report_lines(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "report_lines")
    merged = analysis.summary_store(lines(spark, tables), f"{out}/summary")
    return reports.write_report(analysis.results(merged), f"{out}/report")


def export_tables(spark: SparkSession, tables: str) -> DataFrame:
    out = run_folder(spark, "export_tables")
    merged = analysis.summary_store(lines(spark, tables), f"{out}/summary")
    return reports.write_tables(analysis.results(merged), f"{out}/tables")


# --- stored chunk results ------------------------------------------------------------


def chunk_results(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "chunk_results"))


def latest_chunk_results(spark: SparkSession, tables: str) -> DataFrame:
    return chunks.latest_chunk_results(chunk_results(spark, tables))


def union_summaries(spark: SparkSession, tables: str) -> DataFrame:
    return chunks.union_summaries(chunk_results(spark, tables))


def merge_stored_chunk_results(spark: SparkSession, tables: str) -> DataFrame:
    return chunks.merge_stored_chunk_results(chunk_results(spark, tables))


# --- approximate answers --------------------------------------------------------------


def approx_invoice_count(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_invoice_count(kept(spark, tables))


def approx_known_customers(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_known_customers(kept(spark, tables))


def approx_top_products(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_top_products(kept(spark, tables))


def approx_top_customers(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_top_customers(kept(spark, tables))


# --- upserted stores ------------------------------------------------------------------


def _in_two_steps(deliveries: DataFrame) -> list[DataFrame]:
    """Earlier and later deliveries, about half of the lines each, as two runs would get them."""
    middle = deliveries.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    early = F.unix_micros(F.col("loaded_at").cast("timestamp")) <= F.lit(middle)
    return [deliveries.filter(early), deliveries.filter(~early)]


# --- breakdowns beside the six results --------------------------------------------------


def country_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return breakdowns.country_monthly_revenue(kept(spark, tables))


def returns_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return breakdowns.returns_by_product(lines(spark, tables))


def customer_repeat_rate(spark: SparkSession, tables: str) -> DataFrame:
    return breakdowns.customer_repeat_rate(kept(spark, tables))


def product_code_variants(spark: SparkSession, tables: str) -> DataFrame:
    return breakdowns.product_code_variants(lines(spark, tables))


def customer_scores(spark: SparkSession, tables: str) -> DataFrame:
    return customers.customer_scores(stored(customers.customer_purchases(kept(spark, tables)), "customer-purchases"))


def frequent_product_sets(spark: SparkSession, tables: str) -> DataFrame:
    return baskets.frequent_product_sets(stored(baskets.invoice_products(kept(spark, tables)), "invoice-products"))


# --- files delivered again ----------------------------------------------------------------


def redelivery_changes(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries.redelivery_changes(lines(spark, tables))


def net_monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries.net_monthly_sales(lines(spark, tables))


def corrected_sales_summary(spark: SparkSession, tables: str) -> DataFrame:
    store = run_folder(spark, "corrected_sales_summary")
    for deliveries in _in_two_steps(lines(spark, tables)):
        corrections.apply_deliveries(spark, store, deliveries)
    return corrections.read_totals(spark, store)


# --- customers and products over time -------------------------------------------------------


def customers_in_period(spark: SparkSession, tables: str) -> DataFrame:
    return periods.customers_in_periods(stored(periods.summarize_customers(kept(spark, tables)), "customers-by-month"))


def purchase_sequences(spark: SparkSession, tables: str) -> DataFrame:
    return sequences.purchase_sequences(stored(sequences.purchased_products(kept(spark, tables)), "purchased-products"))


def misspelt_products(spark: SparkSession, tables: str) -> DataFrame:
    return misspellings.misspelt_products(stored(misspellings.product_names(lines(spark, tables)), "product-names"))


def basket_size_trend(spark: SparkSession, tables: str) -> DataFrame:
    return trends.basket_size_trend(lines(spark, tables))


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    return trends.cohort_retention(lines(spark, tables))


def price_periods(spark: SparkSession, tables: str) -> DataFrame:
    return trends.price_periods(lines(spark, tables))


def revenue_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return trends.revenue_forecast(stored(trends.country_months(lines(spark, tables)), "country-months"))
