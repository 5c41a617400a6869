"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad. What speaks for either are traits of the
line and of its two neighbours, and the state of the line before. The chance of
each line being good, from the forward-backward pass, is weighted by the line's
length and averaged over the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.logistic import Adam, calibrate, sigmoid
from tillroll.llm.samples import labelled_sample
from tillroll.llm.text import BLANK, SpanHashes, mixed, owners, rows_of_text, spans

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 4000
#: A document counts as good from this score on.
MIN_SCORE = 0.3
STEPS, RATE, PENALTY = 150, 0.05, 1e-3

_CLASSES = np.zeros((5, 256), np.int64)
for _row, _chars in enumerate((range(65, 91), range(97, 123), range(48, 58), b"#*$%&|<>{}[]=~^_\\", b"!?.,;:")):
    _CLASSES[_row, list(_chars)] = 1
_STEPS_OF_SHARE = (0.02, 0.1, 0.3, 0.6)
RESULT = "doc_id long, score double"


def line_traits(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traits, length in bytes and text of every line that is not empty.

    Shares of capitals, digits, symbols and marks among the signs, of words
    that equal the one before or any earlier one of the line, and whether the
    line came before in the text; each share also as steps, so that its effect
    need not be a straight line.
    """
    starts, ends = spans(data != 10, offsets)
    doc, lengths = owners(starts, offsets), ends - starts
    size = np.maximum(lengths, 1)
    counts = []
    for row in _CLASSES:
        total = np.concatenate(([0], np.cumsum(row[data])))
        counts.append(total[ends] - total[starts])
    upper, lower, digits, symbols, marks = counts
    hashes = SpanHashes(data)
    word_starts, word_ends = spans(~BLANK[data] & (data != 10), offsets)
    words = hashes.of(word_starts, word_ends)
    line = owners(word_starts, starts) if len(starts) else word_starts
    n_words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    same = np.flatnonzero((words[1:] == words[:-1]) & (line[1:] == line[:-1]))
    _, first = np.unique(mixed(words + line.astype(np.uint64)), return_index=True)
    distinct = np.bincount(line[first], minlength=len(starts))
    _, first = np.unique(mixed(hashes.of(starts, ends) + doc.astype(np.uint64)), return_index=True)
    again = np.ones(len(starts))
    again[first] = 0
    shares = [
        upper / np.maximum(upper + lower, 1),
        digits / size,
        symbols / size,
        marks / size,
        np.bincount(line[same + 1], minlength=len(starts)) / n_words,
        1 - distinct / n_words,
        again,
    ]
    stepped = [(share > step).astype(np.float32) for share in shares[:-1] for step in _STEPS_OF_SHARE]
    traits = np.stack([*shares, *stepped, np.log1p(n_words) / 5, n_words < 4], axis=1).astype(np.float32)
    return traits, lengths, doc


def with_neighbours(traits: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The traits of each line, of the lines before and after it in the text (0 if there is none), and a 1."""
    before, after = np.zeros_like(traits), np.zeros_like(traits)
    own = (doc[1:] == doc[:-1])[:, None]
    before[1:] = traits[:-1] * own
    after[:-1] = traits[1:] * own
    return np.concatenate((traits, before, after, np.ones((len(traits), 1), np.float32)), axis=1)


class Chains:
    """Lines of many texts, arranged so that all texts go on by one line at a time."""

    def __init__(self, doc: np.ndarray):
        _, self.first, self.sizes = np.unique(doc, return_index=True, return_counts=True)
        order = np.argsort(-self.sizes, kind="stable")
        self.first, self.sizes = self.first[order], self.sizes[order]
        steps = np.arange(self.sizes[0] if len(order) else 0)
        self.active = np.searchsorted(-self.sizes, -steps, "left")  # texts with more lines than that

    def marginals(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance that each line is good, and the expected number of moves between states.

        ``scores`` are the log odds of a good line, ``moves[i, j]`` what speaks
        for going from state i to state j.
        """
        state = np.zeros((len(scores), 2))
        state[:, 1] = scores
        ahead, back, move = np.zeros_like(state), np.zeros_like(state), np.exp(moves - moves.max())
        seen = np.exp(state - state.max(axis=1, keepdims=True))
        for step, n in enumerate(self.active):
            at = self.first[:n] + step
            ahead[at] = seen[at] * (ahead[at - 1] @ move if step else 1)
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        back[self.first + self.sizes - 1] = 1
        expected = np.zeros((2, 2))
        for step in range(len(self.active) - 1, 0, -1):
            at = self.first[: self.active[step]] + step
            gone = seen[at] * back[at]
            pairs = ahead[at - 1][:, :, None] * move * gone[:, None, :]
            expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[at - 1] = gone @ move.T
            back[at - 1] /= back[at - 1].sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), expected


@dataclass
class LineModel:
    weights: np.ndarray
    moves: np.ndarray
    #: The score of a text without lines: the share of good ones among the labelled.
    empty: float
    #: What makes the log odds of the average those of the document being good.
    slope: float = 1.0
    shift: float = 0.0

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        traits, lengths, doc = line_traits(data, offsets)
        out = np.full(len(offsets) - 1, self.empty)
        if len(doc):
            found = self.average(traits, lengths, doc)
            out[np.unique(doc)] = sigmoid(self.slope * found + self.shift)
        return out

    def average(self, traits: np.ndarray, lengths: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """For each text that has lines, the log odds of the chance of a good line, weighted by length."""
        good, _ = Chains(doc).marginals(with_neighbours(traits, doc) @ self.weights, self.moves)
        total = np.bincount(doc, lengths)
        share = np.bincount(doc, good * lengths)[total > 0] / total[total > 0]
        return np.log((share + 1e-6) / (1 - share + 1e-6))


def fit(traits: np.ndarray, lengths: np.ndarray, doc: np.ndarray, good: np.ndarray, empty: float) -> LineModel:
    """Maximum likelihood of the given line labels. Every document counts the same, however long."""
    features = with_neighbours(traits, doc)
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    if len(doc) and len(np.unique(good)) == 2:
        chains, adam = Chains(doc), Adam([weights, moves], RATE)
        own = np.flatnonzero(doc[1:] == doc[:-1])
        seen = np.zeros((2, 2))
        np.add.at(seen, (good[own], good[own + 1]), 1)
        for _ in range(STEPS):
            chance, expected = chains.marginals(features @ weights, moves)
            adam.step([features.T @ (chance - good) / len(doc) + PENALTY * weights, (expected - seen) / len(doc) + PENALTY * moves])
        model = LineModel(weights, moves, empty)
        _, first = np.unique(doc, return_index=True)
        return LineModel(weights, moves, empty, *calibrate(model.average(traits, lengths, doc), good[first]))
    weights[-1] = np.log(empty / (1 - empty))
    return LineModel(weights, moves, empty)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> LineModel:
    """Learn from at most ``rows`` labelled documents; each of their lines takes the document's label.

    ``usable`` limits the labels that may be seen, as a condition on ``doc_id``.
    """

    def traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            found, lengths, doc = line_traits(data, offsets)
            cuts = np.searchsorted(doc, np.arange(1, batch.num_rows))
            parts = [part.tobytes() for part in np.split(np.column_stack((found, lengths)).astype(np.float32), cuts)]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(parts, pa.binary())], names=["label", "traits"])

    sample = labelled_sample(docs, labels, "quality", rows, usable).mapInArrow(traits, "label int, traits binary").toArrow()
    width = line_traits(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].shape[1] + 1
    lines = [np.frombuffer(t.as_buffer(), np.float32).reshape(-1, width) for t in sample["traits"]]
    label = sample["label"].to_numpy()
    doc = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    found = np.concatenate([np.zeros((0, width), np.float32), *lines])
    return fit(found[:, :-1], found[:, -1], doc, label[doc].astype(np.int64), float(label.sum() + 1) / (len(label) + 2))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each document, from its whole text only.

    A null or empty text, or one of line breaks alone, scores as the share of
    good documents among the labelled ones.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(data, offsets))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, RESULT)


def keep_good(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows whose text scores at least MIN_SCORE, as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            yield batch.filter(pa.array(model.score(data, offsets) >= MIN_SCORE))

    return docs.mapInArrow(keep, docs.schema)
