"""A sparse document-term matrix over a whole corpus, in shards of compressed sparse rows.

Texts are first counted against a dictionary of their own shard. The words of all
shards then get one number each across the corpus, and the shards' columns are
renumbered by it where they are; only the distinct words cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import BLANK, flat, owners, small_batches, spans

#: Bytes of text in a shard; a longer text is a shard by itself.
SHARD_BYTES = 4 << 20
#: Bits of a word's hash that its number is made from.
CODE_BITS = 60


def words_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> pa.Array:
    """The marked runs of bytes as an array of words, without a step for each word."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def count_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """End of each text's row, the columns and counts of all rows, and the word of each column."""
    data, offsets = flat(texts)
    inside = ~BLANK[data]
    starts, ends = spans(inside, offsets)
    terms = words_of(data, starts, ends, inside).dictionary_encode()
    width = max(1, len(terms.dictionary))
    cells, counts = np.unique(owners(starts, offsets) * width + terms.indices.to_numpy(), return_counts=True)
    return np.searchsorted(cells, np.arange(1, len(texts) + 1) * width), cells % width, counts, terms.dictionary


def _one_row(shard: int, **lists: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"shard": pa.array([shard]), **{name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in lists.items()}})


def count_terms(docs: DataFrame) -> DataFrame:
    """Shards of the documents' term counts, with columns numbered within each shard.

    Row i of a shard has the ``columns`` and ``counts`` from ``row_ends[i - 1]``
    (0 for the first) up to ``row_ends[i]``. ``words`` has the word of each
    column, and ``rows`` the other columns of ``docs`` for each row. A null text
    has no words; every document has a row. Store the shards before using them
    more than once, as their numbers depend on how ``docs`` is read.
    """
    kept = [c for c in docs.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, size=SHARD_BYTES):
            row_ends, columns, counts, words = count_rows(batch["text"])
            numbers = {"row_ends": row_ends, "columns": columns, "counts": counts}
            rows = pa.StructArray.from_arrays([batch[c] for c in kept], names=kept)
            yield _one_row(shard, rows=rows, **{name: pa.array(v, pa.int32()) for name, v in numbers.items()}, words=words.cast(pa.large_string()).cast(pa.string()))
            shard += 1

    row = ", ".join(f"`{c}`: {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(count, f"shard long, rows array<struct<{row}>>, row_ends array<int>, columns array<int>, counts array<int>, words array<string>")


def _code(word: Column, bits: int) -> Column:
    """A number from ``bits`` bits of the word's hash, with room above it for words that share them."""
    return F.shiftleft(F.pmod(F.xxhash64(word), F.lit(1 << bits)), 63 - bits)


def later_words(shards: DataFrame, bits: int = CODE_BITS) -> dict[str, int]:
    """The words of the corpus whose code a smaller word has too, each with how many smaller words have it.

    By chance there are about 4,000 of them among 100 billion distinct words.
    """
    words = shards.select(F.explode("words").alias("word")).distinct().withColumn("code", _code(F.col("word"), bits))
    shared = [r["code"] for r in words.groupBy("code").count().filter("count > 1").collect()]
    if not shared:
        return {}
    rank = F.row_number().over(Window.partitionBy("code").orderBy("word")) - 1
    clashing = words.filter(F.col("code").isin(shared)).select("word", rank.alias("rank")).filter("rank > 0").collect()
    if max(r["rank"] for r in clashing) >= 1 << (63 - bits):
        raise ValueError(f"too many words share one of the {1 << bits} codes")
    return {r["word"]: r["rank"] for r in clashing}


def _terms(shards: DataFrame, bits: int) -> Column:
    """The corpus-wide number of each of a shard's ``words``: equal words have equal numbers, and only they."""
    later = later_words(shards, bits)
    if not later:
        return F.transform("words", lambda word: _code(word, bits))
    ranks = F.create_map(*[F.lit(v) for item in later.items() for v in item])
    return F.transform("words", lambda word: _code(word, bits) + F.coalesce(ranks[word], F.lit(0)))


def dictionary(shards: DataFrame, bits: int = CODE_BITS) -> DataFrame:
    """Each ``word`` of the corpus with its number ``term``."""
    pairs = F.arrays_zip(F.col("words").alias("word"), _terms(shards, bits).alias("term"))
    return shards.select(F.inline(pairs).alias("word", "term")).distinct()


def number_columns(shards: DataFrame, bits: int = CODE_BITS) -> DataFrame:
    """The shards with columns numbered by the dictionary of the corpus instead of by their own words.

    A word's number follows from its hash, so only the words of the dictionary
    cross the network, to find the few that would share a number.
    ``row_sums`` has the sum of each row's counts.
    """
    numbered = shards.select("shard", "rows", "row_ends", "columns", "counts", _terms(shards, bits).alias("terms"))

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                ends, columns, counts, terms = (row[name].flatten() for name in ("row_ends", "columns", "counts", "terms"))
                upto = np.concatenate(([0], np.cumsum(counts.to_numpy(), dtype=np.int64)))[np.concatenate(([0], ends.to_numpy()))]
                made = [pa.ListArray.from_arrays([0, len(values)], values) for values in (terms.take(columns), pa.array(np.diff(upto)))]
                yield pa.RecordBatch.from_arrays(
                    [row["shard"], row["rows"], row["row_ends"], made[0], row["counts"], made[1]],
                    names=["shard", "rows", "row_ends", "columns", "counts", "row_sums"],
                )

    rows = shards.schema["rows"].dataType.simpleString()
    return numbered.mapInArrow(renumber, f"shard long, rows {rows}, row_ends array<int>, columns array<long>, counts array<int>, row_sums array<long>")


def row_totals(matrix: DataFrame) -> DataFrame:
    """``n_words``, the sum of each document's row, and ``n_distinct``, how many of its cells are not zero."""
    cells = F.zip_with("row_ends", F.concat(F.array(F.lit(0)), "row_ends"), lambda end, before: (end - before).cast("long"))
    documents = F.arrays_zip(F.col("rows").alias("row"), F.col("row_sums").alias("n_words"), cells.alias("n_distinct"))
    return matrix.select(F.inline(documents).alias("row", "n_words", "n_distinct")).filter("row is not null").select("row.*", "n_words", "n_distinct")
