"""Column names, types and fixed labels shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a loaded invoice-lines table, in table order.
LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "file_name",
    "row_no",
    "loaded_at",
]

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Exact money: a price is taken at its shortest decimal form, a quantity is a
# whole number, and their product is rounded once, to six decimal places.
PRICE_TYPE = T.DecimalType(38, 18)
QUANTITY_TYPE = T.DecimalType(19, 0)
MONEY_TYPE = T.DecimalType(38, 6)

# Names of the four cleaning rules, in reporting order.
RULES = ["cancellation", "quantity", "price", "description"]

# Header names of a delivered CSV file, mapped to our column names.
CSV_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# Field texts that mean "missing" in a delivered CSV file (matched exactly,
# untrimmed), in addition to the empty field.
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "#N/A", "<NA>"]

# Typed columns whose text can be malformed, in the order they are listed.
CHECKED_FIELDS = ["Quantity", "InvoiceDate", "Price", "Customer ID"]

TYPED_COLUMNS = [
    "path",
    "record_no",
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_time",
    "price",
    "customer_id",
    "country",
]

# Display headers of the four ranked result tables: (label, amount).
DISPLAY_HEADERS = {
    "top_products": ("Description", "Total Quantity"),
    "revenue_by_country": ("Country", "Total Revenue"),
    "top_customers": ("Customer ID", "Total Spent"),
    "monthly_sales": ("Month", "Monthly Revenue"),
}

# Section titles of the text report, in report order.
REPORT_TITLES = {
    "totals": "=== TOTAL REVENUE ===",
    "top_products": "=== TOP 10 PRODUCTS BY QUANTITY ===",
    "revenue_by_country": "=== REVENUE BY COUNTRY ===",
    "top_customers": "=== TOP 10 CUSTOMERS BY REVENUE ===",
    "monthly_sales": "=== MONTHLY SALES TREND ===",
}

# Labels of the two headline rows of the report's totals section.
TOTAL_REVENUE_LABEL = "Total Revenue (£)"
AVG_ORDER_VALUE_LABEL = "Average Order Value (£)"
