"""Token-id files: shards of Simple-8b blocks in ascending document order.

A shard is a row of blocks. All numbers in it are little-endian and of 64 bits,
so every word is aligned. A block has

* its header: the number of documents, ids, groups, words and escaped numbers;
* the id of each document (NO_ID for a null) and its number of token ids;
* for each group of 1,024 ids the word with which it begins;
* the words, then the escaped numbers (see ``simple8b``);
* BLOCK_END, eight bytes.

Spark's text writer puts the blocks into files, with BLOCK_END as the line end:
it works on any file system that Spark knows, and a task that is run again
leaves no second copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import simple8b
from tillroll.llm.text import small_batches
from tillroll.llm.tokens import encoder

END_ID = 1
#: A block takes documents until it has this many ids; a longer document has a block of its own.
BLOCK_IDS = 65_536
BLOCK_END = "ENDBLOCK"
NO_ID = -(2**63)
_HEADER = 5


def block(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """The block of some documents, given their token ids as little-endian unsigned 32-bit numbers."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    words, begins, escaped = simple8b.encode(ids)
    header = [len(doc_ids), len(ids), len(begins), len(words), len(escaped)]
    names = [NO_ID if d is None else d for d in doc_ids]
    return np.array([*header, *names, *(len(t) // 4 for t in texts), *begins], "<i8").tobytes() + words.astype("<u8").tobytes() + escaped.astype("<u8").tobytes()


def blocks(shard: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, memoryview, np.ndarray]]:
    """For each block of a shard its header, the documents' ids, their counts, and the rest as numbers."""
    at = 0
    while at < len(shard):
        header = np.frombuffer(shard, "<i8", _HEADER, at)
        docs, _, groups, words, escaped = map(int, header)
        size = 2 * docs + groups + words + escaped
        rest = np.frombuffer(shard, "<i8", size, at + 8 * _HEADER)
        yield header, rest[:docs], rest[docs : 2 * docs], rest[2 * docs :]
        at += 8 * (_HEADER + size) + len(BLOCK_END)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text and write the ids, ``end_id`` after each document, as shards in a new folder.

    Shards and the documents in them ascend by ``doc_id``, nulls first; a null
    text is empty; repeated rows are written as often as they come.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, end = encoder(tokenizer_file).encode, end_id.to_bytes(4, "little")
        names, texts, size = [], [], 0

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block(names, texts)], pa.binary())], names=["block"])

        for batch in small_batches(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                names.append(doc_id)
                texts.append(to_ids(text) + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield done()
                    names, texts, size = [], [], 0
        if names:
            yield done()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = ordered.mapInArrow(encode, "block binary").select(F.col("block").cast("string"))
    shards.write.option("lineSep", BLOCK_END).text(folder)


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select(F.col("path").alias("shard"), "content")


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """For each shard the number of ids in all shards before it, from the blocks' headers alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [sum(int(header[1]) for header, *_ in blocks(c.as_buffer())) for c in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["shard"], pa.array(totals, pa.int64())], names=["shard", "n_ids"])

    totals = _shards(spark, folder).mapInArrow(count, "shard string, n_ids long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row for each file
    return totals.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of all shards: ``doc_id``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``shard``, and ``start_in_shard``, the ids that come before in that shard."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
                start = 0
                for header, names, sizes, rest in blocks(content.as_buffer()):
                    _, size, groups, words, _ = map(int, header)
                    coded = rest[groups:].astype(np.uint64)
                    ids = simple8b.decode(coded[:words], rest[:groups], coded[words:], size).astype("<u4").tobytes()
                    ends = np.cumsum(sizes)
                    own = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NO_ID), pa.array(own, pa.binary()), pa.array([shard] * len(own)), pa.array(start + ends - sizes)],
                        names=["doc_id", "ids", "shard", "start_in_shard"],
                    )
                    start += size

    return _shards(spark, folder).mapInArrow(decode, "doc_id long, ids binary, shard string, start_in_shard long")
