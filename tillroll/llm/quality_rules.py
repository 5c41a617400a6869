"""Quality rules for documents: plain counts with fixed limits, then a trained verdict.

Texts that are too short or repeat themselves fail at once. For the others a
logistic regression over hashed word and character n-grams, trained on labelled
documents and calibrated, gives the chance that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import logistic
from tillroll.llm.samples import labelled_sample
from tillroll.llm.text import BLANK, SpanHashes, mixed, owners, rows_of_text, spans, sums

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_QUALITY = 0.5
#: Labelled documents to learn from, at most.
TRAINING_ROWS = 4000
#: Buckets for word n-grams, and as many for character n-grams.
BUCKETS = 2048

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, quality double, kept boolean"
)


class Texts:
    """The words, counts and n-grams of a batch of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.size = data, offsets, len(offsets) - 1
        self.inside = ~BLANK[data]
        self.hashes = SpanHashes(data)
        starts, ends = spans(self.inside, offsets)
        self.doc = owners(starts, offsets)
        self.words = self.hashes.of(starts, ends)

    def per_doc(self, docs: np.ndarray) -> np.ndarray:
        return np.bincount(docs, minlength=self.size)

    def duplicate_lines(self) -> np.ndarray:
        """Lines that have a word and equal an earlier line of the text."""
        starts, ends = spans(self.data != 10, self.offsets)
        words = np.concatenate(([0], np.cumsum(self.inside)))
        filled = words[ends] > words[starts]
        starts, ends = starts[filled], ends[filled]
        doc = owners(starts, self.offsets)
        _, first = np.unique(mixed(self.hashes.of(starts, ends) + doc.astype(np.uint64)), return_index=True)
        return self.per_doc(doc) - self.per_doc(doc[first])

    def repeated_words(self) -> np.ndarray:
        """Words in windows of three that the text has twice or more."""
        if len(self.words) < 3:
            return np.zeros(self.size, np.int64)
        a, b, c = self.words[:-2], self.words[1:-1], self.words[2:]
        own = np.flatnonzero(self.doc[2:] == self.doc[:-2])
        window = mixed(mixed(mixed(a + self.doc[:-2].astype(np.uint64)) + b) + c)[own]
        order = np.argsort(window)
        same = window[order][1:] == window[order][:-1]
        again = own[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
        covered = np.zeros(len(self.words), bool)
        for k in range(3):
            covered[again + k] = True
        return self.per_doc(self.doc[covered])

    def word_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and bucket of each word and each pair of words; all pairs of one word twice share a bucket."""
        a, b = self.words[:-1], self.words[1:]
        pairs = np.where(a == b, np.uint64(1), mixed(mixed(a) + b))
        own = self.doc[:-1] == self.doc[1:]
        grams = np.concatenate((self.words, pairs[own])) % np.uint64(BUCKETS)
        return np.concatenate((self.doc, self.doc[:-1][own])), grams.astype(np.int64)

    def char_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and bucket of each three bytes in a row."""
        if len(self.data) < 3:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        wide = self.data.astype(np.uint32)
        grams = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(21)
        doc = np.repeat(np.arange(self.size), np.diff(self.offsets))
        own = doc[2:] == doc[:-2]
        return doc[:-2][own], grams[own].astype(np.int64)

    def features(self) -> np.ndarray:
        """A row for each text: the share of each bucket among its word n-grams, then among its character n-grams."""
        parts = []
        for doc, gram in (self.word_grams(), self.char_grams()):
            counts = np.bincount(doc * BUCKETS + gram, minlength=self.size * BUCKETS).reshape(self.size, BUCKETS)
            parts.append(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        return np.concatenate(parts, axis=1).astype(np.float32)


@dataclass
class QualityModel:
    """Weights for the shares that ``Texts.features`` gives, and the calibrated bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        total = np.full(texts.size, self.bias)
        for (doc, gram), weights in zip((texts.word_grams(), texts.char_grams()), np.split(self.weights, 2), strict=True):
            found = np.bincount(doc, weights[gram], minlength=texts.size)
            total += found / np.maximum(texts.per_doc(doc), 1)
        return logistic.sigmoid(total)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents; every fifth of them serves to calibrate."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            found = [row.tobytes() for row in Texts(data, offsets).features()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.binary())], names=["label", "features"])

    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(features, "label int, features binary").toArrow()
    order = np.argsort([crc32(f.as_buffer()) for f in sample["features"]]).astype(int)  # the same whatever the partitions
    y, held = sample["label"].to_numpy()[order], np.arange(len(order)) % 5 == 0
    seen, kept_back = (np.zeros((len(rows), 2 * BUCKETS), np.float32) for rows in (order[~held], order[held]))
    for x, picked in ((seen, order[~held]), (kept_back, order[held])):
        for row, number in enumerate(picked):
            x[row] = np.frombuffer(sample["features"][int(number)].as_buffer(), np.float32)
    del sample  # as large as both arrays together
    weights, bias = logistic.fit(seen, y[~held])
    slope, shift = logistic.calibrate(kept_back @ weights + bias, y[held])
    return QualityModel(weights * slope, bias * slope + shift)


def judge(data: np.ndarray, offsets: np.ndarray, model: QualityModel) -> list[np.ndarray]:
    """The columns of RESULT after ``doc_id`` for a batch of texts."""
    texts = Texts(data, offsets)
    n_words, repeated, quality = texts.per_doc(texts.doc), texts.repeated_words(), model.score(texts)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return [
        n_words,
        sums(texts.inside & (data & 0xC0 != 0x80), offsets),
        sums(_SYMBOLS[data], offsets),
        texts.duplicate_lines(),
        repeated,
        failed,
        quality,
        ~failed & (quality >= MIN_QUALITY),
    ]


def apply_rules(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The counts and the verdict for each document, as RESULT says.

    ``kept`` is false if the text has fewer than MIN_WORDS words, if over
    MAX_REPEATED_PERCENT of its words stand in repeated windows of three, or if
    its chance of being good is under MIN_QUALITY. A null text has no words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, judge(data, offsets, model))], names=names)

    names = [part.split()[0] for part in RESULT.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, RESULT)


def keep_passing(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows whose text passes all rules, as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            yield batch.filter(pa.array(judge(data, offsets, model)[-1]))

    return docs.mapInArrow(keep, docs.schema)
