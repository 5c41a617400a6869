"""Sales priced far from what their product usually costs.

Each delivered file keeps a quantile sketch of every product's prices. Merged
over the files, these give a price in the middle of all of a product's sales,
and a file that is delivered again only has its own sketches replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import expressions as X
from tillroll.operators import upserts

PRICES = "file_name string, description string, prices binary"
#: Size of a sketch: ranks are off by 0.3% in the usual case, where 2% would still do.
SKETCH_SIZE = 1000
#: A price is unusual if it is more than so many times the usual one, or less than that part of it.
TIMES = 5


def summarize_prices(lines: DataFrame) -> DataFrame:
    """A sketch of the prices of each file's products. Lines that are no sales have no product here, so that every file has a row."""
    sold = F.when(X.is_kept(), F.col("description")).alias("description")
    return lines.groupBy("file_name", sold).agg(F.kll_sketch_agg_double(F.when(X.is_kept(), F.col("price")), SKETCH_SIZE).alias("prices"))


def upsert_prices(spark: SparkSession, lines_store: str, price_store: str, deliveries: DataFrame) -> None:
    """Apply deliveries to the lines store, and replace the price sketches of the files they touched."""
    upserts.upsert_summaries(spark, lines_store, price_store, PRICES, ["file_name", "description"], deliveries, summarize_prices)


def usual_prices(spark: SparkSession, price_store: str) -> DataFrame:
    """``description`` and ``usual_price``, a price about as many sales lie below as above.

    Merging sketches involves chance, so store the result before using it more than once.
    """
    sketches = upserts.read_summaries(spark, price_store, PRICES, "file_name").dropna(subset=["description"])
    merged = sketches.groupBy("description").agg(F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    return merged.select("description", F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("usual_price"))


def unusual_prices(current: DataFrame, usual: DataFrame) -> DataFrame:
    """The sales among ``current`` lines whose price is over TIMES the usual price, or under that part of it."""
    price, normal = X.price_decimal("price"), X.price_decimal("usual_price")
    far = (price > TIMES * normal) | (TIMES * price < normal)
    sales = current.filter(X.is_kept()).select("file_name", "row_no", "description", "price")
    return sales.join(usual, "description").filter(far).select("file_name", "row_no", "description", "price", "usual_price")
