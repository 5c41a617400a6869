"""Running totals within groups of which one may hold most of the rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_running_total(df: DataFrame, group: str, size: Column, order: list[str], name: str) -> DataFrame:
    """Add, as ``name``, the total size of the rows of the same group that come before.

    A group is dealt by a hash of ``order`` over as many chunks as the square
    root of the number of rows. A chunk is summed by itself and then moved on by
    the totals of the chunks before it, so no task sees a whole group. Rows that
    are equal in ``order`` come in any order. ``group`` must not hold nulls.
    """
    chunks = max(1, math.isqrt(df.count()))
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks))).withColumn("_size", size.cast("long"))
    before = (Window.unboundedPreceding, -1)
    totals = (
        dealt.groupBy(group, "_chunk")
        .agg(F.sum("_size").alias("_total"))
        .select(
            group,
            "_chunk",
            F.coalesce(F.sum("_total").over(Window.partitionBy(group).orderBy("_chunk").rowsBetween(*before)), F.lit(0)).alias("_earlier"),
        )
    )
    own = F.coalesce(F.sum("_size").over(Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(*before)), F.lit(0))
    summed = dealt.withColumn("_own", own)
    return (
        summed.join(totals, [group, "_chunk"])
        .withColumn(name, F.col("_own") + F.col("_earlier"))
        .select(*df.columns, name)
    )
