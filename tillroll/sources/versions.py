"""Stores that grow by numbered versions, which are merged as they pile up.

Each change to a store writes one more version and leaves the earlier ones as
they are; a version counts once it is finished. After every MERGE_EVERY versions
these are also written as one, after MERGE_EVERY times as many those again, and
so on. A reader takes the widest merged version that fits, so it opens a few for
each digit of their number. A merge that was stopped is passed over, and its
parts are read instead. Only one job may write to a store at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import numbered_folders

MERGE_EVERY = 10


def _folder(store: str, width: int) -> str:
    """Where the versions are that each stand for ``width`` versions."""
    return store.rstrip("/") if width == 1 else f"{store.rstrip('/')}/_merged/width={width}"


def finished(spark: SparkSession, store: str, width: int = 1) -> set[int]:
    return {number for number, done in numbered_folders(spark, _folder(store, width), "version=").items() if done}


def next_version(spark: SparkSession, store: str) -> int:
    """The number after all those that were begun."""
    return 1 + max(numbered_folders(spark, store, "version="), default=0)


def in_ranges(rows: DataFrame, by: list[str], once: bool = False) -> DataFrame:
    """The rows sorted by ``by``, so that a scan for a few keys skips most of what is written. A key with
    a large share of the rows goes to many tasks, and small ones stay together. With ``once``, equal rows
    become one; they lie in the same range, so that takes no shuffle of its own."""
    ranges = rows.repartitionByRange(*by)
    return (ranges.distinct() if once else ranges).sortWithinPartitions(*by)


def write_version(rows: DataFrame, store: str, number: int, width: int = 1) -> None:
    """Write a version, its rows in the order that they have (see ``in_ranges``)."""
    rows.write.parquet(f"{_folder(store, width)}/version={number}")


def cover(spark: SparkSession, store: str, counted: set[int], after: int = 0) -> dict[int, list[int]]:
    """The fewest versions that stand for all those ``counted`` beyond ``after``, by their width."""
    found: dict[int, list[int]] = {}
    at, widths = max(counted, default=0), {1: counted}
    while (width := max(widths) * MERGE_EVERY) <= at:
        widths[width] = finished(spark, store, width)
    while at > after:
        width = max((w for w, done in widths.items() if at in done and at - w >= after), default=None)
        if width:
            found.setdefault(width, []).append(at)
        at -= width or 1
    return found


def read_versions(spark: SparkSession, store: str, schema: str, counted: set[int] | None = None, after: int = 0) -> DataFrame:
    """The rows of all finished versions (or of those ``counted``) beyond ``after``, with their ``version``."""
    counted = finished(spark, store) if counted is None else counted
    parts = [
        spark.read.schema(f"{schema}, version bigint").parquet(_folder(store, width)).filter(F.col("version").isin(numbers))
        for width, numbers in cover(spark, store, counted, after).items()
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"{schema}, version bigint")


def merge_versions(
    spark: SparkSession, store: str, schema: str, by: list[str], merge: Callable[[DataFrame], DataFrame], counted: set[int] | None = None
) -> None:
    """Write the newest versions as one wherever their number is due. ``merge`` makes one version's rows of several's."""
    counted = finished(spark, store) if counted is None else counted
    newest = max(counted, default=0)
    width = MERGE_EVERY
    while newest and newest % width == 0:
        write_version(in_ranges(merge(read_versions(spark, store, schema, counted, newest - width)), by), store, newest, width)
        width *= MERGE_EVERY
