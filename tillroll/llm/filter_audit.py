"""What each of five filters removes alone, after others, and in every order.

A filter's yield depends on what ran before it. The audit finds which filters
each document fails and counts documents by that; every order of the filters can
then be worked out from these few counts, without another look at a text.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.term_matrix import count_terms, number_columns, row_totals
from tillroll.sources.storage import settings, stored

#: The filters: too few words, too many repeated words, too many capitals, marks of code or markup, copies.
FILTERS = "ABCDE"
MIN_WORDS = 100
#: Smallest share of distinct words, and largest of capitals, in hundredths.
MIN_DISTINCT = 80
MAX_CAPITALS = 10
MARKS = "#$%&*|"
#: A row of term counts stands for megabytes of text, so few are held at a time.
ONE_BY_ONE = {"spark.sql.parquet.columnarReaderBatchSize": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "1"}

_LAST = 2**63 - 1


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``failed`` for every document: a bit for each of FILTERS, the first one lowest.

    A: under 100 words, parted at ASCII white space. B: under 80% of the words
    are distinct. C: over 10% of the code points are A-Z. D: has any of MARKS.
    E: a document with a smaller id has the same text. A null text counts as
    empty, and a null id as the largest of all; of rows with the same id and
    text none is a copy of another.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text")).select(
        F.coalesce("doc_id", F.lit(_LAST)).alias("place"),
        "doc_id",
        "lang",
        "text",
        F.sha2("text", 256).alias("digest"),
        (100 * F.char_length(F.regexp_replace("text", "[^A-Z]+", "")) > MAX_CAPITALS * F.char_length("text")).alias("c"),
        reduce(Column.__or__, [F.contains("text", F.lit(mark)) for mark in MARKS]).alias("d"),
    )
    shards = stored(count_terms(rows), "term-counts")
    with settings(docs.sparkSession, ONE_BY_ONE):
        counted = stored(row_totals(number_columns(shards)), "document-totals")
    # joined by id and text, not by text alone: a text that a third of all documents share must not meet in one task
    first = counted.groupBy("digest").agg(F.min("place").alias("place")).withColumn("e", F.lit(False))
    failures = [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT * F.col("n_words"),
        F.col("c"),
        F.col("d"),
        F.coalesce("e", F.lit(True)),
    ]
    failed = sum(F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures))
    return counted.join(first, ["place", "digest"], "left").select("doc_id", "lang", failed.alias("failed"))


def audit_filters(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language, order of the filters and step: how many documents stay, go, and why.

    ``kept`` pass this step and all before it. Of the documents that fail this
    step's filter, ``removed`` had passed all before, and ``redundant`` had not;
    ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are
    removed documents with that label. ``shapley`` adds up what the filter
    removes over all orders. A null language counts as an empty one, and a null
    or missing label as 0. Without documents there are no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic")).dropna(subset=["doc_id"])
    groups = (
        failed.join(marks, "doc_id", "left")
        .groupBy(F.coalesce("lang", F.lit("")).alias("part"), "failed")
        .agg(F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    orders = ["".join(order) for order in permutations(FILTERS)]
    # what a step sees depends only on which filters ran before it, so 80 cases stand for all 600 steps
    steps = [(order, step + 1, sum(1 << FILTERS.index(f) for f in order[:step]), 1 << FILTERS.index(order[step])) for order in orders for step in range(len(FILTERS))]
    cases = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(own).alias("own")) for before, own in sorted({s[2:] for s in steps})])
    seen = groups.withColumn("case", F.explode(cases)).select("*", "case.before", "case.own")
    earlier = F.col("failed").bitwiseAND(F.col("before")) != 0
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0

    def total(amount: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(amount)).otherwise(0))

    # a document that fails k filters goes at each of them in one of k orders
    in_all_orders = F.when(fails, F.col("n") * F.lit(len(orders)) / F.bit_count("failed")).otherwise(0)
    totals = seen.groupBy("part", "before", "own").agg(
        total("n", ~earlier & ~fails).alias("kept"),
        total("n", ~earlier & fails).alias("removed"),
        total("n", earlier & fails).alias("redundant"),
        total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
        total("good", ~earlier & fails).alias("good_lost"),
        total("toxic", ~earlier & fails).alias("toxic_lost"),
        F.sum(in_all_orders.cast("long")).alias("shapley"),
    )
    named = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return totals.join(F.broadcast(named), ["before", "own"]).select("part", "filter_order", "step", *totals.columns[3:])
