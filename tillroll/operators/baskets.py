"""Products that are often bought on the same invoice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import stored

#: A set is listed if at least one basket in so many holds it.
ONE_IN = 100
#: Sets that are looked up in a batch of baskets at a time.
SETS_AT_ONCE = 4096


def invoice_products(clean: DataFrame) -> DataFrame:
    """The distinct ``invoice`` and ``description`` pairs of kept lines: each invoice is a basket."""
    return clean.filter(F.col("invoice").isNotNull()).select("invoice", "description").distinct()


def _one_longer(sets: np.ndarray) -> np.ndarray:
    """Every union of two sets that differ in their last product only. ``sets`` has a sorted row for each, and its rows are sorted."""
    starts = np.append(True, (sets[1:, :-1] != sets[:-1, :-1]).any(axis=1))
    ends = np.append(np.flatnonzero(starts)[1:], len(sets))[np.cumsum(starts) - 1]
    partners = ends - np.arange(len(sets)) - 1
    left = np.repeat(np.arange(len(sets)), partners)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    return np.hstack([sets[left], sets[right, -1:]])


def _holding(baskets: DataFrame, sets: np.ndarray, products: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets that at least ``needed`` baskets hold, and how many do. Baskets stay where they are; only counts are moved."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), np.int64)
        for batch in batches:
            basket = np.repeat(np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy())
            holds = np.zeros((products, -(-batch.num_rows // 64) * 64), bool)
            holds[batch["items"].flatten().to_numpy(), basket] = True
            bits = np.packbits(holds, axis=1).view(np.uint64)
            for k in range(0, len(sets), SETS_AT_ONCE):
                first, *others = sets[k : k + SETS_AT_ONCE].T
                held = bits[first]
                for other in others:
                    held &= bits[other]
                total[k : k + SETS_AT_ONCE] += np.bitwise_count(held).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["place", "n"])

    counts = baskets.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    frequent = counts.filter(F.col("n") >= needed).orderBy("place").toArrow()
    return sets[frequent["place"].to_numpy()], frequent["n"].to_numpy()


def frequent_product_sets(pairs: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Sets of two or more products that at least one basket in ``one_in`` holds.

    A product that is too rare by itself is in no such set, so baskets are
    gathered from the others only. However large an invoice is, its basket then
    holds at most ``one_in`` times as many products as the average one. Sets
    grow by one product at a time, since all parts of a frequent set are
    frequent; each time, all baskets are looked through for the longer ones.
    ``lift`` compares a set with what chance would give. ``pairs`` is read
    several times, so it should be a stored table.
    """
    spark = pairs.sparkSession
    baskets = pairs.select("invoice").distinct().count()
    needed = max(1, -(-baskets // one_in))
    frequent = pairs.groupBy("description").agg(F.count("*").alias("holding")).filter(F.col("holding") >= needed)
    single = stored(frequent.withColumn("item", F.row_number().over(Window.orderBy("description")) - 1), "frequent-products")
    products = single.count()
    gathered = pairs.join(F.broadcast(single), "description").groupBy("invoice").agg(F.collect_list("item").alias("items"))
    items = stored(gathered.select("items"), "baskets") if products > 1 else None
    found, sets = [], np.arange(products)[:, None]
    while len(sets) > 1:
        sets, held = _holding(items, _one_longer(sets), products, needed)
        found.append(pa.table({"items": pa.array(list(sets.astype(np.int32)), pa.list_(pa.int32())), "invoices": pa.array(held, pa.int64())}))
    schema = "items array<int>, invoices bigint"
    longer = spark.createDataFrame(pa.concat_tables(found), schema) if found else spark.createDataFrame([], schema)
    each = longer.withColumn("item", F.explode("items")).join(F.broadcast(single), "item")
    named = each.groupBy("items", "invoices").agg(
        F.sort_array(F.collect_list("description")).alias("products"), F.product(F.col("holding") / baskets).alias("by_chance")
    )
    support = F.col("invoices") / baskets
    return named.select("products", "invoices", support.alias("support"), (support / F.col("by_chance")).alias("lift"))
