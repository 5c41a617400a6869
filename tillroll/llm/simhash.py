"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most four bits agree in at least four of their
eight bytes. An inverted index of positional bytes finds such pairs: its
postings are keyed by three positions and their bytes, chosen so that any four
shared positions hold one of the keys. Within a posting the shared bytes of a
pair are tallied, pairs with fewer than four are dropped, and the others are
verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components
from tillroll.llm.text import small_batches
from tillroll.sources.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_BYTES = 8

#: With the positions in three circles, the triples that lie in one circle, or two in one and one in the next.
KEY_POSITIONS = [t for t in combinations(range(_BYTES), 3) if (c := sorted(p % 3 for p in t))[0] == c[2] or tuple(c) in {(0, 0, 1), (1, 1, 2), (0, 2, 2)}]


def fingerprints(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is set if it is set in over half of the hashes of the text's shingles.

    A-Z are lower-cased, words parted at ASCII white space, and repeated
    shingles count each time. Fewer words than a shingle has are one shingle; no
    word, as in an empty or null text, gives 0.
    """
    out = np.zeros((len(texts), _BYTES), np.uint8)
    for row, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        last = ends[shingle_words - 1 :].tolist() or [len(joined)]
        first = [0, *(ends + 1).tolist()]
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, _BYTES), axis=1)
        out[row] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes))
    return out.view(">i8").ravel().astype(np.int64)


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a long with the 64 bits, for each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = fingerprints(batch["text"].to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, "doc_id long, fingerprint long")


def _near(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the others share enough positional bytes with one, and differ in few enough bits."""
    differing = others ^ one
    shared = (differing.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
    near = shared >= _BYTES - max_bits
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def connect(posting: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a posting that near pairs connect, one fewer than there are in each group."""
    links, left = [], posting
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _near(one, left, max_bits)
            if near.any():
                found = left[near]
                links += [(one, other) for other in found]
                reached += list(found)
                left = left[~near]
    return links


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints, through which all those within ``max_bits`` (0 to 4) are connected.

    A posting of many fingerprints yields fewer links than it has members, never all its pairs.
    """

    def tally(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(begins, len(keys)))
        twos = begins[sizes == 2]
        a, b = prints[twos], prints[twos + 1]
        differing = a ^ b
        near = ((differing.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1) >= _BYTES - max_bits) & (np.bitwise_count(differing) <= max_bits)
        more = [x for k, n in zip(begins[sizes > 2], sizes[sizes > 2], strict=True) for x in connect(prints[k : k + n], max_bits)]
        more = np.array(more, np.uint64).reshape(-1, 2)
        ends = [np.concatenate((x[near], more[:, side])).view(np.int64) for side, x in enumerate((a, b))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # of the last key so far, whose posting may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, prints = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or held and held[-1][0][0] != keys[0]:
                held.append((keys[:cut], prints[:cut]))
                yield from tally(*map(np.concatenate, zip(*held, strict=True)))
                held = []
            held.append((keys[cut:], prints[cut:]))
        if held:
            yield from tally(*map(np.concatenate, zip(*held, strict=True)))

    at = lambda p: F.shiftrightunsigned("fingerprint", 8 * (_BYTES - 1 - p)).bitwiseAND(F.lit(255))
    keys = [F.lit(n * 2**24) + at(i) * F.lit(2**16) + at(j) * F.lit(2**8) + at(k) for n, (i, j, k) in enumerate(KEY_POSITIONS)]
    postings = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
    return postings.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(count, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Texts without words are linked like others. A
    repeated row gives a repeated result; a null ``doc_id`` never names a group
    unless all its members have none.
    """
    prints = stored(add_fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Of rows with that same id one stays.

    Rows without an id count as the same document if their texts are equal, and
    stay only if no document with an id is in their group.
    """
    no_id = F.lit(2**62) + F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1))
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), no_id))
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words, max_bits)
    kept = found.filter("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    once = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0)))
    return keyed.join(kept, "_key", "left_semi").withColumn("_copy", once).filter("_copy = 1").drop("_copy", "_key")
