"""Packing of documents into training sequences of one length.

Documents become token ids, those longer than a sequence are cut, and the
pieces are placed by shortest-pack-first over the histogram of their lengths.
The histogram has at most as many rows as a sequence has tokens, whatever the
number of documents; only it is seen by the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.ranks import add_running_total
from tillroll.llm.text import small_batches
from tillroll.llm.tokens import encoder
from tillroll.sources.storage import stored

CAPACITY = 4096
END_ID = 2
#: Documents that are packed together where their order is to be kept, and what tells such a stretch.
STRETCH_DOCS = 10_000
STRETCH = ["_file", "_block", "_part"]

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, ids_crc32 long"
SLOTS = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, keep: tuple[str, ...] = ()) -> DataFrame:
    """The token ids of each document, in pieces of at most ``capacity`` ids.

    The ids are little-endian unsigned 32-bit numbers, ``end_id`` the last of a
    document. A null or empty text is that one id. ``start`` counts the ids of
    the document before the piece. Each piece has the columns ``keep`` of its document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, end_id.to_bytes(4, "little")
        for batch in small_batches(batches):
            rows, documents = [], []
            for number, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)):
                ids = encode(text) + end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start : start + 4 * capacity]
                    rows.append((doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece, crc32(piece)))
                    documents.append(number)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            kept = [batch[name].take(pa.array(documents)) for name in keep]
            yield pa.RecordBatch.from_arrays(columns + kept, names=["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", *keep])

    used = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep)
    kinds = [f"{name} {used.schema[name].dataType.simpleString()}" for name in keep]
    return used.mapInArrow(cut, ", ".join([PIECES, *kinds]))


def place_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as rows of SLOTS.

    Longest lengths first, each goes to the sequences that are shortest so far,
    or opens as many as it can fill by itself if none has room. Sequences that are filled alike are
    handled as one pattern with a count: of a length's pieces, those of rank
    ``first_rank`` to ``last_rank`` go to the sequences from ``first_sequence``
    on, one to each, at ``offset``.
    """
    slots, patterns, opened = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if patterns and patterns[0][0] + length <= capacity:
                used, first, count = heapq.heappop(patterns)
            else:
                used, first, count = 0, opened, -(-left // (capacity // length))
                opened += count
            filled = min(count, left)
            slots.append((length, rank, rank + filled - 1, first, used))
            if used + length < capacity:
                heapq.heappush(patterns, (used + length, first, filled))
            if filled < count:
                heapq.heappush(patterns, (used, first + filled, count - filled))
            rank, left = rank + filled, left - filled
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Pieces follow each other from offset 0 without gaps, and no sequence holds
    more than ``capacity`` tokens. Lengths must lie between 1 and ``capacity``.
    Repeated rows are pieces of their own.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    slots = pieces.sparkSession.createDataFrame(place_lengths(histogram, capacity), SLOTS)
    ranked = add_running_total(pieces, "length", F.lit(1), ["doc_id", "start"], "_rank")
    at = (ranked["length"] == slots["length"]) & ranked["_rank"].between(slots["first_rank"], slots["last_rank"])
    return ranked.join(F.broadcast(slots), at).select(
        *(ranked[c] for c in pieces.columns),
        (slots["first_sequence"] + ranked["_rank"] - slots["first_rank"]).alias("sequence_id"),
        slots["offset"],
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Every document in sequences of CAPACITY tokens: a row for each piece, with its ids if wanted.

    Encoding takes most of the time, so the pieces are stored once before they
    are counted, ranked and placed.
    """
    pieces = stored(cut_documents(docs, tokenizer_file), "token-pieces")
    return pack(pieces if with_ids else pieces.drop("ids"))


def _place_stretch(histogram: pa.Table) -> pa.Table:
    """``place_lengths`` for the pieces of one stretch."""
    slots = place_lengths(dict(zip(histogram["length"].to_pylist(), histogram["count"].to_pylist(), strict=True)), CAPACITY)
    names = [field.split()[0] for field in SLOTS.split(", ")]
    columns = {name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*slots, strict=True), strict=True)}
    return pa.table({c: pa.repeat(histogram[c][0], len(slots)) for c in STRETCH} | columns)


def pack_in_order(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """As ``pack_documents``, with the sequences in the order in which the documents lie in their files.

    Documents that lie together, STRETCH_DOCS at most, form a stretch, which is
    packed by itself. So every piece stays within its stretch, and what is mixed
    in the files is mixed in the sequences. Within a stretch, a sequence has the
    place of the piece that it begins with, its longest. Token ids are moved
    once, after all places are known.
    """
    place = {"_file": F.input_file_name(), "_block": F.input_file_block_start(), "_row": F.monotonically_increasing_id()}
    documents = docs.select("doc_id", "text").withColumns(place)
    pieces = stored(cut_documents(documents, tokenizer_file, keep=tuple(place)), "token-pieces")
    light = pieces.select("start", "length", *place, F.floor(F.col("_row") / STRETCH_DOCS).alias("_part"))
    stretches = ", ".join(f"{c} {light.schema[c].dataType.simpleString()}" for c in STRETCH)
    slots = light.groupBy(*STRETCH, "length").count().groupBy(*STRETCH).applyInArrow(_place_stretch, f"{stretches}, {SLOTS}")
    ranked = light.withColumn("rank", F.row_number().over(Window.partitionBy(*STRETCH, "length").orderBy("_row", "start")) - 1)
    placed = ranked.join(slots, [*STRETCH, "length"]).filter("rank between first_rank and last_rank")
    placed = placed.withColumn("sequence", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
    begins = F.min(F.when(F.col("offset") == 0, F.struct("_row", "start"))).over(Window.partitionBy(*STRETCH, "sequence"))
    placed = placed.withColumn("begins", begins).withColumn("number", F.dense_rank().over(Window.partitionBy(*STRETCH).orderBy("begins")))
    placed = stored(placed.select(*STRETCH, "_row", "start", "number", "offset"), "packed-pieces")
    in_order = Window.orderBy(F.length("_file"), "_file", "_block", "_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a stretch
    before = placed.groupBy(*STRETCH).agg(F.max("number").alias("most")).select(*STRETCH, F.coalesce(F.sum("most").over(in_order), F.lit(0)).alias("before"))
    numbered = placed.join(before, STRETCH).select("_row", "start", (F.col("before") + F.col("number") - 1).alias("sequence_id"), "offset")
    # by shuffle at every size: places grow with the documents
    return pieces.join(numbered.hint("merge"), ["_row", "start"]).select("doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "sequence_id", "offset")
