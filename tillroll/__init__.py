"""tillroll: retail invoice-line analytics as composable Spark DataFrame jobs.

The library reads invoice lines (as loaded tables or as delivered CSV files),
applies the four cleaning rules, and computes the six sales results -- total
revenue, average order value, top products, revenue by country, top customers
and monthly sales -- together with row accounting, mergeable per-batch
summaries, reports, upserted stores and streaming versions of each result.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions``; the same code runs on ``local[*]`` and on a cluster.
"""

__version__ = "0.1.0"
