"""Each invoice-lines job against its DuckDB equivalent SQL at sf0.01."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duck
from tillroll.operators import cleaning, sales
from tillroll.plans import queries as Q

CASES = [
    (Q.drop_cancellations, cleaning.DROP_CANCELLATIONS_SQL),
    (Q.positive_quantity, cleaning.POSITIVE_QUANTITY_SQL),
    (Q.positive_price, cleaning.POSITIVE_PRICE_SQL),
    (Q.described_only, cleaning.DESCRIBED_ONLY_SQL),
    (Q.clean_transactions, cleaning.KEPT_LINES_SQL),
    (Q.known_customers, cleaning.KNOWN_CUSTOMERS_SQL),
    (Q.row_accounting, cleaning.ROW_ACCOUNTING_SQL),
    (Q.cleaning_rule_counts, cleaning.CLEANING_RULE_COUNTS_SQL),
    (Q.rejected_lines, cleaning.REJECTED_LINES_SQL),
    (Q.line_revenue, sales.LINE_REVENUE_SQL),
    (Q.total_revenue, sales.TOTAL_REVENUE_SQL),
    (Q.invoice_totals, sales.INVOICE_TOTALS_SQL),
    (Q.avg_order_value, sales.AVG_ORDER_VALUE_SQL),
    (Q.product_units, sales.PRODUCT_UNITS_SQL),
    (Q.country_revenue, sales.COUNTRY_REVENUE_SQL),
    (Q.customer_spend, sales.CUSTOMER_SPEND_SQL),
    (Q.monthly_revenue, sales.MONTHLY_REVENUE_SQL),
    (Q.top_products, sales.TOP_PRODUCTS_SQL),
    (Q.revenue_by_country, sales.REVENUE_BY_COUNTRY_SQL),
    (Q.top_customers, sales.TOP_CUSTOMERS_SQL),
    (Q.monthly_sales, sales.MONTHLY_SALES_SQL),
    (Q.headline_metrics, sales.HEADLINE_METRICS_SQL),
    (Q.round_totals, sales.ROUND_TOTALS_SQL),
    (Q.parse_invoice_date, sales.PARSE_INVOICE_DATE_SQL),
    (Q.invoice_month, sales.INVOICE_MONTH_SQL),
    (Q.customer_label, sales.CUSTOMER_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001, sql))
