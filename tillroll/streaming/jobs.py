"""Streaming versions of the sales results, row counts, upserts and ingest.

Invoice lines arrive as Parquet files in a folder (any nesting); each job is
a Structured Streaming query whose progress lives in its checkpoint folder
and whose result lives in a changelog table (see ``changelog``). Nothing is
dropped for lateness: there is no watermark, and a line counts in its own
month however late it arrives. Keyed state grows with the number of keys
(invoices, customers); on a cluster, use the RocksDB state store provider.

The aggregations are the batch operators applied to a streaming frame --
Spark turns each ``groupBy().agg()`` into a stateful aggregation that combines
rows within the micro-batch before touching state, so a hot key (one
wholesale account holding a tenth of the lines) costs one state update per
partition and trigger.

Each ``start_*`` returns the running ``StreamingQuery``; ``run`` starts a
job with ``availableNow`` (process what has arrived, in several triggers,
then stop) and waits for it. Rerunning with the same checkpoint resumes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import expressions as X
from tillroll.operators import cleaning, sales, upserts
from tillroll.operators import summaries as S
from tillroll.plans import analysis
from tillroll.schema import LINE_SCHEMA
from tillroll.sources import csv_files
from tillroll.sources.storage import settings
from tillroll.streaming import changelog


#: Files count however old they are: a reader's own limit would leave out late ones without a word.
MAX_FILE_AGE = "36500d"
#: State is kept in so many parts at most. Every trigger loads and saves each of them, however few keys it holds.
STATE_PARTITIONS = 24


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(frame: DataFrame, mode: str, sink: Callable, checkpoint: str, once: bool = True, state: bool = False) -> StreamingQuery:
    """Start a query that hands each trigger's rows to ``sink``. ``state`` tells that it remembers keys between triggers."""
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer
    spark = frame.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # a query keeps the settings that it was started with
    with settings(spark, {"spark.sql.shuffle.partitions": str(min(STATE_PARTITIONS, partitions) if state else partitions)}):
        return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- keyed running sums --------------------------------------------------------------
# name -> (result DDL, key columns, aggregation over a line stream)

def _row_accounting(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count(F.lit(1)).alias("original_rows"), F.count_if(X.is_kept()).alias("cleaned_rows")
    )


def _total_revenue(lines: DataFrame) -> DataFrame:
    return cleaning.clean_transactions(lines).agg(X.sum_revenue().alias("total_revenue"))


RUNNING = {
    "row_accounting": ("original_rows bigint, cleaned_rows bigint", [], _row_accounting),
    "total_revenue": ("total_revenue decimal(38,6)", [], _total_revenue),
    "product_units": (
        "description string, total_quantity bigint",
        ["description"],
        lambda s: sales.product_units(cleaning.clean_transactions(s)),
    ),
    "country_revenue": (
        "country string, total_revenue decimal(38,6)",
        ["country"],
        lambda s: sales.country_revenue_exact(cleaning.clean_transactions(s)),
    ),
    "customer_spend": (
        "customer_id bigint, total_spent decimal(38,6)",
        ["customer_id"],
        lambda s: sales.customer_spend_exact(cleaning.clean_transactions(s)),
    ),
    "monthly_revenue": (
        "month string, monthly_revenue decimal(38,6)",
        ["month"],
        lambda s: sales.monthly_revenue_exact(cleaning.clean_transactions(s)),
    ),
    "invoice_totals": (
        "invoice string, revenue decimal(38,6)",
        ["invoice"],
        lambda s: sales.invoice_revenue(cleaning.clean_transactions(s)),
    ),
    "sales_summary": (
        "grain string, key string, units bigint, revenue decimal(38,6), lines bigint, kept_lines bigint",
        ["grain", "key"],
        lambda s: S.summarize(s, include_removed=True),
    ),
}


def start_running(
    name: str, stream: DataFrame, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Start the running aggregate ``name`` (a key of ``RUNNING``): state in
    the checkpoint, changed rows of each trigger appended to ``table``."""
    _, _, build = RUNNING[name]
    return _start(build(stream), "update", changelog.epoch_writer(table), checkpoint, once, state=True)


def current(spark: SparkSession, name: str, table: str) -> DataFrame:
    """The current exact values of the running aggregate ``name``."""
    ddl, keys, _ = RUNNING[name]
    return changelog.latest(spark, table, ddl, keys)


def row_accounting_result(spark: SparkSession, table: str) -> DataFrame:
    cur = current(spark, "row_accounting", table).agg(
        F.coalesce(F.max("original_rows"), F.lit(0)).cast("bigint").alias("original_rows"),
        F.coalesce(F.max("cleaned_rows"), F.lit(0)).cast("bigint").alias("cleaned_rows"),
    )
    return cur.select(
        "original_rows",
        "cleaned_rows",
        (F.col("original_rows") - F.col("cleaned_rows")).cast("bigint").alias("removed_rows"),
    )


def total_revenue_result(spark: SparkSession, table: str) -> DataFrame:
    cur = current(spark, "total_revenue", table)
    return cur.agg(X.as_double(F.coalesce(F.max("total_revenue"), F.lit(0))).alias("total_revenue"))


def keyed_result(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Keyed running sums with money as doubles, as the batch queries return."""
    ddl, _, _ = RUNNING[name]
    cur = current(spark, name, table)
    money = [f.split()[0] for f in ddl.split(", ") if "decimal" in f]
    return cur.select(*[X.as_double(c).alias(c) if c in money else F.col(c) for c in cur.columns])


def sales_summary_result(spark: SparkSession, table: str) -> DataFrame:
    """The six results and row counts, as ``analyze_lines`` returns them."""
    return analysis.sections(analysis.results(current(spark, "sales_summary", table)))


# --- average order value: exact over whole invoices ------------------------------------


AVG_ORDER_VALUE_DELTAS = "new_invoices bigint, revenue decimal(38,6)"


def start_avg_order_value(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running mean revenue per invoice.

    The mean needs the revenue of kept lines with an invoice (a plain sum)
    and the number of distinct invoices. The second comes from a streaming
    de-duplication on ``invoice``, whose state remembers every invoice seen,
    so each invoice is counted once across files, triggers and restarts.
    Each trigger appends its two deltas to the changelog.
    """
    kept = cleaning.clean_transactions(stream).filter(F.col("invoice").isNotNull())
    firsts = kept.dropDuplicates(["invoice"]).select(
        F.lit(1).cast("bigint").alias("new_invoices"), F.lit(0).cast("decimal(38,0)").alias("revenue")
    )
    amounts = kept.select(
        F.lit(0).cast("bigint").alias("new_invoices"), X.revenue_micros().alias("revenue")
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        delta = batch.agg(
            F.coalesce(F.sum("new_invoices"), F.lit(0)).cast("bigint").alias("new_invoices"),
            F.coalesce(X.sum_micros("revenue"), F.lit(0).cast("decimal(38,6)")).alias("revenue"),
        )
        changelog.epoch_writer(table)(delta, epoch_id)

    return _start(amounts.unionByName(firsts), "append", write, checkpoint, once, state=True)


def avg_order_value_result(spark: SparkSession, table: str) -> DataFrame:
    log = changelog.read_changelog(spark, table, AVG_ORDER_VALUE_DELTAS)
    return log.agg(
        X.mean(X.money_sum("revenue"), F.sum("new_invoices")).alias("avg_order_value")
    )


def compact_avg_order_value(spark: SparkSession, table: str) -> int | None:
    """Snapshot the finished epochs of the average order value as one sum."""
    return changelog.compact(spark, table, AVG_ORDER_VALUE_DELTAS)


# --- current lines of each file --------------------------------------------------------


def start_current_file_lines(stream: DataFrame, store: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge each trigger's deliveries into the current-lines store.

    The merge is idempotent (a replayed trigger changes nothing) and keeps a
    file's latest delivery even when that delivery spans several triggers.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upserts.upsert_file_lines(batch.sparkSession, store, batch)

    return _start(stream, "append", merge, checkpoint, once)


# --- CSV files arriving in a folder ----------------------------------------------------


def csv_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, glob: str = "*.csv"
) -> DataFrame:
    """The paths of CSV files arriving under ``folder``; their content is not read here."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("path")


def start_ingest(stream: DataFrame, folder: str, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Scan and type each trigger's new files under ``folder`` and write typed
    rows and quarantine to ``out/epoch=<id>``. Files arrive whole, so each is
    read as in a batch; only the names of a trigger's files are collected."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        files = [r["path"] for r in batch.collect()]
        if files:
            records = csv_files.csv_scan(batch.sparkSession, folder, files)
            csv_files.write_ingest(csv_files.typed_transactions(records, keep_raw=True), changelog.epoch_path(out, epoch_id))

    return _start(stream, "append", write, checkpoint, once)


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """Everything ingested so far, across epochs."""
    return changelog.read_changelog(spark, out, csv_files.INGEST_SCHEMA).drop("epoch")
