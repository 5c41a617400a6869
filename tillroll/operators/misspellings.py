"""Product names that differ by one or two letters.

Only names that share something rare are compared. Of two near names the same is
left once the right letters, two at most, are left out of each, so every way of
leaving them out is tried. Names are often made of the same few words, and still
hardly any others share such a rest.

The ways grow with the square of a name's length, so a long name is cut into
three pieces instead. Two edits leave one piece whole, and the other name has it
at most two letters further on or back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.breakdowns import product_name

MAX_EDITS = 2
#: Two edits leave one of so many pieces whole.
_PIECES = MAX_EDITS + 1
#: Names up to this length are tried without letters.
_SHORT = 48


def product_names(lines: DataFrame) -> DataFrame:
    """``name`` and its number of ``lines``: descriptions without case, white space and Unicode form. Empty names are left out."""
    described = lines.filter(F.col("description").isNotNull()).groupBy("description").agg(F.count("*").alias("lines"))
    named = described.select(product_name("description").alias("name"), "lines").groupBy("name")
    return named.agg(F.sum("lines").alias("lines")).filter("name <> ''")


def _pieces(name: str) -> Column:
    """Where a near name could have one of its pieces, what stands there in this name; this name's own pieces, too."""
    length, reach = F.char_length(name), F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))

    def piece(of_length: Column, number: int, shift: Column) -> Column:
        size = F.floor(of_length / _PIECES).cast("int")
        start = number * size + 1 + shift
        own = size if number < _PIECES - 1 else of_length - number * size
        return F.when(start > 0, F.xxhash64(of_length, F.lit(number), F.substring(name, start, own)))

    def places(number: int) -> Column:
        return F.flatten(F.transform(reach, lambda more: F.transform(reach, lambda shift: piece(length + more, number, shift))))

    return F.array_distinct(F.array_compact(F.concat(*map(places, range(_PIECES)))))


def _without_letters(name: str) -> Column:
    """The name, and all that is left of it without one or two of its letters."""

    def without(text: Column, at: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text)))

    def one_less(text: Column, start: Column) -> Column:
        return F.transform(F.sequence(start, F.greatest(F.char_length(text), start)), lambda at: without(text, at))

    once = one_less(F.col(name), F.lit(1))
    twice = F.flatten(F.transform(once, lambda text, place: one_less(text, place + 1)))  # the second is never before the first
    return F.array_distinct(F.concat(F.array(name), once, twice))


def shared_keys(names: DataFrame) -> DataFrame:
    """``id`` of a name (its digest, as names can be long) and ``shared``: near names have at least one of these in common."""
    names = names.select("name", F.md5("name").alias("id"))
    short = names.filter(F.char_length("name") <= _SHORT + MAX_EDITS)
    long = names.filter(F.char_length("name") > _SHORT)
    rests = short.select("id", F.explode(F.transform(_without_letters("name"), lambda rest: F.xxhash64(rest))).alias("shared"))
    return rests.unionByName(long.select("id", F.explode(_pieces("name")).alias("shared")))


def misspelt_products(names: DataFrame) -> DataFrame:
    """Pairs of names that one or two inserted, deleted or replaced letters turn into each other, once each.

    ``name`` is the one with more lines (on a tie the first in code-point
    order), and ``similar_name`` the likelier mistake. ``names`` is read several
    times, so it should be a stored table. Its joins are by shuffle: names pack
    well, and a table that looks small enough to send to every task can be too
    large to unpack in one place.
    """
    keys = shared_keys(names)
    pairs = keys.join(keys.withColumnRenamed("id", "other_id").hint("merge"), "shared").filter("id < other_id").select("id", "other_id").distinct()
    known = names.select(F.md5("name").alias("id"), "name", "lines")
    others = known.select(F.col("id").alias("other_id"), F.col("name").alias("other"), F.col("lines").alias("other_lines"))
    counted = pairs.join(known.hint("merge"), "id").join(others.hint("merge"), "other_id")
    counted = counted.withColumn("edits", F.levenshtein("name", "other", MAX_EDITS)).filter(F.col("edits") > 0)
    swap = (F.col("other_lines") > F.col("lines")) | ((F.col("other_lines") == F.col("lines")) & (F.col("other") < F.col("name")))

    def either(one: str, two: str) -> Column:
        return F.when(swap, F.col(one)).otherwise(F.col(two))

    return counted.select(
        either("other", "name").alias("name"),
        either("name", "other").alias("similar_name"),
        "edits",
        either("other_lines", "lines").alias("lines"),
        either("lines", "other_lines").alias("similar_lines"),
    )
