"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import stored



def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node in ``links``.

    ``links`` has long columns ``a`` and ``b``. Large and small stars are formed
    in turn until nothing changes: each node's larger neighbours, then its
    smaller ones, are tied to the smallest node that it knows. The number of
    links never grows, and the number of passes grows with the logarithm of the
    longest chain. No task sees all neighbours of a node at once.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links"
    )
    mark = _mark(edges)
    while mark[0]:
        edges = stored(_small_star(_large_star(edges)), "stars")
        last, mark = mark, _mark(edges)
        if mark == last:
            break
    tied = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return tied.union(edges.select("b", "b").distinct())


def _mark(edges: DataFrame) -> tuple[int, int | None]:
    """The same for two sets of links only if they are equal, but for a chance of about 2^-64."""
    return tuple(edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
