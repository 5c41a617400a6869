"""Sales totals that follow redelivered files by the lines that changed.

A store holds the current lines of each file and, for every delivery applied, by
how much it moved the totals. A file delivered again is compared with what the
store has of it, and only lines that one of the two lacks are summarised: those
that are new add to the totals, and those that are gone take away from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators import summaries as S
from tillroll.operators import upserts
from tillroll.operators.batches import BATCH_SUMMARIES_SQL
from tillroll.operators.cleaning import clean_transactions
from tillroll.schema import LINE_COLUMNS
from tillroll.sources import versions
from tillroll.sources.storage import stored

CHANGES = "grain string, key string, lines bigint, units bigint, revenue decimal(38,6)"
#: What the totals are made from; a line that differs only in other columns changes nothing.
SUMMARISED = ["invoice", "description", "quantity", "price", "customer_id", "country", "invoice_date"]


def _added_up(changes: DataFrame) -> DataFrame:
    """One row for each grain and key, without those that no sale is left for."""
    amounts = [F.sum("lines").alias("lines"), F.sum("units").alias("units"), X.money_sum("revenue").alias("revenue")]
    return changes.groupBy("grain", "key").agg(*amounts).filter((F.col("lines") != 0) | (F.col("units") != 0) | (F.col("revenue") != 0))


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """By how much ``lines``, ``units`` and ``revenue`` of each grain and key change from one set of lines to another.

    Only files that were there before are compared line by line; all lines of other files are new.
    """
    known = F.broadcast(before.select("file_name").distinct())
    first, again = (after.join(known, "file_name", how) for how in ("left_anti", "left_semi"))
    first, again, before = (clean_transactions(lines).select(*SUMMARISED) for lines in (first, again, before))
    new = S.summarize(first.unionAll(again.exceptAll(before))).select("grain", "key", "lines", "units", "revenue")
    gone = S.summarize(before.exceptAll(again))
    return _added_up(new.unionByName(gone.select("grain", "key", *[(-F.col(c)).alias(c) for c in ("lines", "units", "revenue")])))


def apply_deliveries(spark: SparkSession, store: str, deliveries: DataFrame) -> None:
    """Bring the lines and totals in ``store`` up to date with delivered lines.

    Changes to the totals are written first, and count once the lines of the
    same version are finished. So a job that was stopped leaves both as they
    were, and applying a delivery again changes nothing. ``deliveries`` is read
    several times, so it should be a stored table.
    """
    lines, totals = f"{store}/lines", f"{store}/totals"
    before = upserts.read_current_lines(spark, lines, upserts.of_files("file_name", deliveries))
    after = stored(upserts.sorted_current_lines(before.unionByName(deliveries.select(*LINE_COLUMNS))), "delivered-lines")
    number = max(versions.next_version(spark, part) for part in (lines, totals))
    versions.write_version(versions.in_ranges(summary_changes(before, after), ["grain", "key"]), totals, number)
    upserts.add_lines_version(after, lines, number)
    versions.merge_versions(spark, totals, CHANGES, ["grain", "key"], _added_up, versions.finished(spark, lines))


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals of all sales among the current lines, for each ``grain`` and ``key`` that has any."""
    changes = versions.read_versions(spark, f"{store}/totals", CHANGES, versions.finished(spark, f"{store}/lines"))
    return _added_up(changes).select("grain", "key", "lines", "units", X.as_double("revenue").alias("revenue"))


def _corrected_summary_sql() -> str:
    """The summaries of current lines, added up over all files."""
    return f"""
WITH invoice_lines AS ({upserts.CURRENT_FILE_LINES_SQL}),
{BATCH_SUMMARIES_SQL.strip().removeprefix("WITH ").split("SELECT file_name AS batch, grain")[0]}
SELECT grain, key, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(rev) AS DOUBLE) AS revenue
FROM e GROUP BY grain, key
"""


CORRECTED_SALES_SUMMARY_SQL = _corrected_summary_sql()
