"""Document fingerprints from content-defined chunks.

A gear hash over the last bytes of a text decides where chunks end, so chunks
after an insertion or deletion are the same as before. Below the normal size a
boundary needs more zero bits than above it, which keeps sizes close together.
A fingerprint is the set of the chunks' digests with their lengths; how much of
the shorter text the two sets share, by length, tells how far one is contained
in the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tillroll.llm.text import flat, small_batches

#: Bytes of a chunk. A boundary is never looked for within the first LEAST, all that a gear hash covers.
LEAST, NORMAL, MOST = 16, 32, 128
#: Zero bits that a boundary needs before and after the normal size.
STRICT_BITS, LOOSE_BITS = 5, 3
_GEAR = np.random.default_rng(11).integers(0, 2**16, 256, dtype=np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the gear hash of the LEAST bytes up to it: each moves up by one bit for every byte that follows."""
    total, span = _GEAR[data], 1
    while span < LEAST:
        total[span:] += total[:-span] << np.uint16(span)
        span *= 2
    return total


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every chunk, in order. All texts of the batch go on by one chunk at a time."""
    top = gear_hashes(data)
    strict = np.flatnonzero(top >> np.uint16(16 - STRICT_BITS) == 0) + 1
    loose = np.flatnonzero(top >> np.uint16(16 - LOOSE_BITS) == 0) + 1
    far = len(data) + MOST + 1
    strict, loose = np.append(strict, far), np.append(loose, far)
    at, stop = offsets[:-1], offsets[1:]
    starts, ends = [], []
    while True:
        going = at < stop
        at, stop = at[going], stop[going]
        if not len(at):
            break
        early = strict[np.searchsorted(strict, at + LEAST)]
        late = loose[np.searchsorted(loose, at + NORMAL)]
        end = np.minimum(np.where(early < at + NORMAL, early, np.minimum(late, at + MOST)), stop)
        starts.append(at)
        ends.append(end)
        at = end
    starts, ends = (np.sort(np.concatenate([np.zeros(0, np.int64), *x])) for x in (starts, ends))
    return starts, ends


def fingerprints(column: pa.Array) -> list[np.ndarray]:
    """For each text the sorted set of its chunks: 56 bits of the digest, then the length in 8 bits."""
    data, offsets = flat(column)
    starts, ends = chunk_ends(data, offsets)
    held = memoryview(np.ascontiguousarray(data))
    digests = np.array([xxh3_64_intdigest(held[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64)
    chunks = digests & ~np.uint64(255) | (ends - starts).astype(np.uint64)
    cuts = np.searchsorted(starts, offsets[1:-1]) if len(offsets) > 1 else []
    return [np.unique(x) for x in np.split(chunks, cuts)]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The length of the chunks that both have, as a share of the shorter set. Two empty sets are alike."""
    size = [int((x & np.uint64(255)).sum()) for x in (a, b)]
    if not min(size):
        return float(max(size) == 0)
    return int((np.intersect1d(a, b, assume_unique=True) & np.uint64(255)).sum()) / min(size)


def compare_texts(texts: DataFrame, column: str, others: list[str]) -> DataFrame:
    """Fingerprint a text column and others beside it, and tell how alike each is to the first.

    The text columns are replaced by ``fingerprint``, ``<other>_fingerprint`` and
    ``near_<other>`` (0 to 1). A fingerprint is written as 16 hexadecimal digits
    for each chunk; equal texts have equal ones. Nulls count as empty texts, whose
    fingerprint is empty and which are like each other and nothing else.
    """
    kept = [f for f in texts.schema if f.name not in {column, *others}]
    made = [T.StructField(n, T.StringType()) for n in ("fingerprint", *(f"{o}_fingerprint" for o in others))]
    made += [T.StructField(f"near_{o}", T.DoubleType()) for o in others]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            sets = [fingerprints(batch[c]) for c in (column, *others)]
            written = [pa.array([x.astype(">u8").tobytes().hex() for x in found]) for found in sets]
            near = [pa.array([containment(a, b) for a, b in zip(sets[0], found, strict=True)]) for found in sets[1:]]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *written, *near], names=[f.name for f in (*kept, *made)])

    return texts.mapInArrow(compare, T.StructType([*kept, *made]))
