"""Mixing of sources to target weights by Pfair scheduling.

A source's documents form blocks. Block k of a source that is due n of a cycle's
c slots is released at slot floor(k c / n) and has to come before slot
ceil((k + 1) c / n). Earliest deadline first among the released blocks meets
every deadline, so at each moment a source has had its share to within less than
one block.

The schedule repeats with each cycle, so one cycle is worked out from the
weights, and every block's slot follows from its number. A share is a whole
number of slots, but the weights are not rounded: a source's blocks are larger or
smaller by what its number of slots is off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.ranks import add_running_total
from tillroll.sources.storage import stored

#: Characters in a block of average size.
BLOCK_CHARS = 65_536
#: Slots in a cycle, about; each source has one at least.
CYCLE = 1000
#: A schedule of up to so many slots is sent to every task.
SENT_SLOTS = 100_000

#: The lane that gets each slot of a cycle, from ``lanes``, an array with the number of slots of each lane.
TURNS_SQL = """
aggregate(
  sequence(0, cycle - 1),
  struct(transform(lanes, n -> 0) as taken, cast(array() as array<int>) as turns),
  (done, slot) -> transform(
    array(array_min(transform(
      filter(sequence(0, size(lanes) - 1), l -> done.taken[l] < lanes[l] and done.taken[l] * cycle div lanes[l] <= slot),
      l -> struct(((done.taken[l] + 1) * cycle + lanes[l] - 1) div lanes[l] as due, l as lane))).lane),
    next -> struct(
      transform(done.taken, (n, l) -> n + if(l = next, 1, 0)) as taken,
      concat(done.turns, array(next)) as turns))[0],
  done -> done.turns)
"""


def volume() -> Column:
    """What a document adds to its source's volume: its characters, and 1 so that none is free."""
    return F.coalesce(F.char_length("text"), F.lit(0)).cast("long") + 1


def target_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source`` and ``weight`` from the volume of each source, raised to ``power``.

    With 1 each source has its natural share, with 0 all have the same; between
    them small sources gain and large ones give way.
    """
    named = docs.select(F.coalesce("source", F.lit("")).alias("source"), volume().alias("size"))
    return named.groupBy("source").agg(F.pow(F.sum("size"), F.lit(power)).alias("weight"))


def schedule(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """A row for each source: ``lane``, its ``share``, how many ``slots`` of a ``cycle`` it has, and which (``turns``, ascending).

    Shares are in proportion to the weights. A source listed more than once has
    the sum of its weights, and one without a positive weight is left out.
    Sources due one slot are scheduled as one lane and take its slots in turn:
    with one block in a cycle, a source is within a block of its share anywhere.
    """
    everything = Window.partitionBy(F.lit(0))  # as many rows as there are sources
    amount = F.col("weight").cast("double")
    usable = weights.filter((amount > 0) & (amount < float("inf"))).groupBy(F.coalesce("source", F.lit("")).alias("lane")).agg(F.sum(amount).alias("weight"))
    shares = usable.withColumn("share", F.col("weight") / F.sum("weight").over(everything))
    slots = shares.withColumn("slots", F.greatest(F.lit(1), F.round(F.col("share") * cycle)).cast("long"))
    group = F.when(F.col("slots") > 1, F.col("lane"))  # null for those with one slot
    sizes = slots.groupBy(group.alias("group")).agg(F.sum("slots").alias("slots"))
    together = sizes.agg(F.sort_array(F.collect_list(F.struct("group", "slots"))).alias("groups"), F.sum("slots").alias("cycle"))
    turns = together.select("groups", "cycle", F.col("groups.slots").alias("lanes")).withColumn("order", F.expr(TURNS_SQL))
    dealt = turns.select("groups", "cycle", F.posexplode("order").alias("slot", "number")).select("cycle", "slot", F.get("groups", F.col("number"))["group"].alias("group"))
    of_group = dealt.groupBy("group", "cycle").agg(F.sort_array(F.collect_list(F.col("slot").cast("long"))).alias("turns"))
    place = F.row_number().over(Window.partitionBy(group).orderBy("lane")) - 1
    lanes = slots.withColumns({"group": group, "place": place}).join(of_group.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    own = F.when(F.col("group").isNull(), F.array(F.get("turns", F.col("place")))).otherwise(F.col("turns"))
    return lanes.select("lane", "share", "slots", "cycle", own.alias("turns"))


def mix(docs: DataFrame, weights: DataFrame, cycle: int = CYCLE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to each document its place in the mixture; in the order of ``slot`` the sources interleave.

    New columns, which replace any of the same name: ``lane``, ``share`` (of the
    whole mixture), ``block`` (number within the lane), ``released`` and ``due``
    (the block's first slot and the slot before which it has to come), and ``slot``.

    Every source is a lane, and every document stays. Sources that ``weights``
    doesn't list with a positive weight have no slot and come last. A source that
    has run out leaves its later slots empty, and the others go on in their
    proportions. A null source counts as an empty name. A document of several
    blocks stands where its first one does.
    """
    made = ["lane", "share", "block", "released", "due", "slot"]
    docs = docs.drop(*made)
    lanes = stored(schedule(weights, cycle), "mixture-lanes")
    slots = lanes.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    lanes = lanes.withColumnRenamed("lane", "_lane")
    before = add_running_total(docs.withColumn("lane", F.coalesce("source", F.lit(""))), "lane", volume(), ["doc_id"], "_before")
    placed = before.join(F.broadcast(lanes) if slots <= SENT_SLOTS else lanes, F.col("lane") == F.col("_lane"), "left")
    # the volume of a cycle, dealt by exact share, over the source's slots in it
    size = F.col("share") * F.col("cycle") * block_chars / F.col("slots")
    blocks = placed.withColumn("block", F.floor(F.col("_before") / size))
    return blocks.select(
        *docs.columns,
        "lane",
        "share",
        "block",
        F.expr("block * cycle div slots").alias("released"),
        F.expr("((block + 1) * cycle + slots - 1) div slots").alias("due"),
        F.expr("block div slots * cycle + turns[cast(block % slots as int)]").alias("slot"),
    )


def interleave(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The documents in the order of the mixture: any run of files or rows holds the sources by their weights."""
    return mix(docs, weights).orderBy(F.asc_nulls_last("slot"), "lane", "doc_id").select(*docs.columns)
