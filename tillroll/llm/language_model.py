"""Document scores from a masked language model that is trained on the corpus itself.

A small network sees the two words before and the two words after a position and
predicts the word that stands there. The sum of the log-probabilities that it
gives to each word of a document, every one predicted from both sides, is the
document's pseudo-log-likelihood.

The network knows more words the larger the corpus is. It predicts in two steps,
first a group of words and then the word in its group, so the time for a
position grows only with the square root of their number. All other words are
predicted by bucket: such a word's probability is that of its bucket times its
share of the bucket's words in the corpus.

Training goes over the whole corpus in rounds. In each, every task masks some
positions of each of its documents and improves its own copy of the network;
the copies are then averaged by the number of words that they have seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.logistic import Adam
from tillroll.llm.text import LOWER, SpanHashes, owners, rows_of_text, spans
from tillroll.sources.storage import stored

#: The network has about so many ids times the cube root of the corpus's words.
GROWTH = 16
#: One id in so many is a bucket for words without an id of their own.
BUCKET_EVERY = 4
#: Positions that are seen, from the one to predict.
WINDOW = (-2, -1, 1, 2)
HIDDEN = 32
#: Each masks its share of the positions, so that after the last one every word has been predicted once.
ROUNDS = 3
STEP_WORDS, RATE = 1024, 0.01
#: Positions that are scored at a time.
SCORED_WORDS = 16_384

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_EDGE = max(WINDOW)


def _groups(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that occurs, with the places where it does."""
    order = np.argsort(group, kind="stable")
    present, first = np.unique(group[order], return_index=True)
    yield from zip(present.tolist(), np.split(order, first[1:]), strict=True)


def _odds(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(scores, 80, out=scores), out=scores)  # the exponential of 80 still fits


def _misses(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Probabilities by the scores of each row, less 1 for the right one."""
    off = _odds(scores)
    off /= off.sum(axis=1, keepdims=True)
    off[np.arange(len(off)), right] -= 1
    return off


@dataclass
class WindowNetwork:
    """Rows for each id at each place of the window, added up into the hidden layer; then scores for groups and their members.

    There are as many groups as members in each. Id 0 is beyond the text's edge.
    """

    seen: np.ndarray
    hidden_bias: np.ndarray
    groups: np.ndarray
    groups_bias: np.ndarray
    members: np.ndarray
    members_bias: np.ndarray

    @classmethod
    def fresh(cls, side: int) -> WindowNetwork:
        random = np.random.default_rng(3)
        shapes = cls._shapes(side)
        return cls(*(random.normal(0, 0.1, s).astype(np.float32) if wide else np.zeros(s, np.float32) for s, wide in shapes))

    @staticmethod
    def _shapes(side: int) -> list[tuple[tuple[int, ...], bool]]:
        """Of each array, and whether it holds weights; the others are biases."""
        return [
            ((len(WINDOW) * side * side, HIDDEN), True),
            ((HIDDEN,), False),
            ((HIDDEN, side), True),
            ((side,), False),
            ((side, HIDDEN, side), True),
            ((side, side), False),
        ]

    @property
    def side(self) -> int:
        return len(self.groups_bias)

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def to_vector(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays()]).astype(np.float64)

    @classmethod
    def from_vector(cls, vector: np.ndarray, side: int) -> WindowNetwork:
        shapes = [s for s, _ in cls._shapes(side)]
        parts = np.split(vector.astype(np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
        return cls(*(p.reshape(s).copy() for p, s in zip(parts, shapes, strict=True)))

    def _rows(self, tokens: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """The rows of ``seen`` for each place of the window."""
        return [tokens[at + step].astype(np.int64) + k * self.side**2 for k, step in enumerate(WINDOW)]

    def log_probabilities(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """That of the id that stands at each position, given its neighbours."""
        found = np.zeros(len(at), np.float32)
        for k in range(0, len(at), SCORED_WORDS):
            part, own = at[k : k + SCORED_WORDS], found[k : k + SCORED_WORDS]
            hidden = np.tanh(sum(self.seen[r] for r in self._rows(tokens, part)) + self.hidden_bias)
            group, member = np.divmod(tokens[part].astype(np.int64), self.side)
            odds = _odds(hidden @ self.groups + self.groups_bias)
            own += np.log(odds[np.arange(len(part)), group] / odds.sum(axis=1) + 1e-30)
            for g, places in _groups(group):
                odds = _odds(hidden[places] @ self.members[g] + self.members_bias[g])
                own[places] += np.log(odds[np.arange(len(places)), member[places]] / odds.sum(axis=1) + 1e-30)
        return found

    def gradients(self, tokens: np.ndarray, at: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray | None]]:
        """Of the mean negative log-probability at some positions; and for which rows of each array, if not for all."""
        rows = self._rows(tokens, at)
        hidden = np.tanh(sum(self.seen[r] for r in rows) + self.hidden_bias)
        group, member = np.divmod(tokens[at].astype(np.int64), self.side)
        off = _misses(hidden @ self.groups + self.groups_bias, group) / np.float32(len(at))
        back = off @ self.groups.T
        present, members, members_bias = [], [], []
        for g, places in _groups(group):
            part = hidden[places]
            miss = _misses(part @ self.members[g] + self.members_bias[g], member[places]) / np.float32(len(at))
            back[places] += miss @ self.members[g].T
            present.append(g)
            members.append(part.T @ miss)
            members_bias.append(miss.sum(axis=0))
        back *= 1 - hidden * hidden
        every = np.concatenate(rows)
        order = np.argsort(every, kind="stable")
        used, first = np.unique(every[order], return_index=True)
        seen = np.add.reduceat(back[order % len(at)], first, axis=0)
        found = [seen, back.sum(axis=0), hidden.T @ off, off.sum(axis=0), np.array(members), np.array(members_bias)]
        return found, [used, None, None, None, np.array(present), np.array(present)]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word: letters and digits, A-Z lower-cased."""
    starts, ends = spans(_LETTERS[data], offsets)
    return owners(starts, offsets), SpanHashes(LOWER[data]).of(starts, ends)


@dataclass
class Vocabulary:
    #: Ids are numbered from 0 to ``side`` squared.
    side: int
    #: Hashes of the words that have an id of their own, sorted.
    frequent: np.ndarray

    @property
    def buckets(self) -> int:
        return self.side**2 // BUCKET_EVERY

    def ids(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id of each word, and whether it is that of a bucket."""
        ids, rare = self.side**2 - 1 - (words % np.uint64(self.buckets)).astype(np.int64), np.ones(len(words), bool)
        if len(self.frequent):
            place = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            rare = self.frequent[place] != words
            ids = np.where(rare, ids, 1 + place)
        return ids, rare


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, how often it stands in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in rows_of_text(batches):
            words, counts = np.unique(_words(data, offsets)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_words(counts: DataFrame) -> Vocabulary:
    """The most frequent words, more of them the larger the corpus is."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    side = max(4, math.ceil(math.sqrt(GROWTH * total ** (1 / 3))))
    own = side**2 - 1 - side**2 // BUCKET_EVERY
    top = counts.orderBy(F.desc("n"), "word").limit(own).select("word").toArrow()["word"].to_numpy()
    return Vocabulary(side, np.sort(top.astype(np.int64).view(np.uint64)))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` (32 bits for each word), ``rare`` (64-bit hashes of the words in buckets) and ``row``, a number for each document."""

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            doc, words = _words(data, offsets)
            ids, rare = vocabulary.ids(words)
            texts = np.arange(1, batch.num_rows)
            parts = np.split(ids.astype("<u4"), np.searchsorted(doc, texts)), np.split(words[rare], np.searchsorted(doc[rare], texts))
            columns = [pa.array([p.tobytes() for p in part], pa.binary()) for part in parts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "ids", "rare"])

    encoded = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(to_ids, "doc_id long, ids binary, rare binary")
    return encoded.withColumn("row", F.monotonically_increasing_id())


def rare_word_shares(encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row`` and ``log_shares``: for each document with words in buckets, the sum of the logarithms of their shares in these."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rare in zip(batch["row"].to_pylist(), batch["rare"].to_pylist(), strict=True):
                if rare:
                    found, times = np.unique(np.frombuffer(rare, np.int64), return_counts=True)
                    columns = [pa.array(np.full(len(found), row)), pa.array(found), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(columns, names=["row", "word", "times"])

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rare = vocabulary.ids(batch["word"].to_numpy().view(np.uint64))
            columns = [batch["word"], batch["n"], pa.array(ids)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "bucket"]).filter(pa.array(rare))

    rare = counts.mapInArrow(buckets, "word long, n long, bucket long")
    totals = rare.groupBy("bucket").agg(F.sum("n").alias("total"))
    shares = rare.join(F.broadcast(totals), "bucket").select("word", F.log(F.col("n") / F.col("total")).alias("log_share"))
    used = encoded.select("row", "rare").mapInArrow(words, "row long, word long, times long")
    return used.join(shares, "word").groupBy("row").agg(F.sum(F.col("times") * F.col("log_share")).alias("log_shares"))


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch with edges between the texts, and the positions of the ids."""
    edge = bytes(4 * _EDGE)
    tokens = np.frombuffer(edge + b"".join(t + edge for t in texts.to_pylist()), "<u4")
    return tokens, np.flatnonzero(tokens)


def train(encoded: DataFrame, side: int, rounds: int = ROUNDS) -> WindowNetwork:
    """A network trained on all documents; each word is predicted in one of the rounds."""
    network = WindowNetwork.fresh(side)
    for turn in range(rounds):
        vector = network.to_vector().astype(np.float32)

        def improve(batches: Iterator[pa.RecordBatch], vector: np.ndarray = vector, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, words = WindowNetwork.from_vector(vector, side), 0
            adam = Adam(own.arrays(), RATE / (1 + turn))
            for batch in batches:
                tokens, at = _joined(batch["ids"])
                masked = np.random.default_rng(turn).permutation(at[turn::rounds])
                for k in range(0, len(masked), STEP_WORDS):
                    adam.step(*own.gradients(tokens, masked[k : k + STEP_WORDS]))
                words += len(masked)
            if words:
                yield pa.RecordBatch.from_arrays([pa.array([(own.to_vector() * words).tobytes()]), pa.array([words])], names=["sums", "words"])

        copies = encoded.select("ids").mapInArrow(improve, "sums binary, words long").rdd.map(lambda r: np.append(np.frombuffer(r["sums"]), r["words"]))
        total = copies.treeAggregate(np.zeros(1), np.add, np.add)
        if not total[-1]:
            break
        network = WindowNetwork.from_vector(total[:-1] / total[-1], side)
    return network


def score_documents(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum over the words) and ``mean_log_likelihood`` for each document.

    A text without words, as an empty or null one, has the sum 0 and a null mean.
    """
    counts = stored(count_words(docs), "word-counts")
    vocabulary = choose_words(counts)
    encoded = stored(encode(docs, vocabulary), "word-ids")
    network = train(encoded, vocabulary.side, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, at = _joined(batch["ids"])
            sizes = np.array([len(t) // 4 for t in batch["ids"].to_pylist()], np.int64)
            total = np.concatenate(([0], np.cumsum(network.log_probabilities(tokens, at), dtype=np.float64)))
            ends = np.cumsum(sizes)
            columns = [batch["row"], batch["doc_id"], pa.array(sizes), pa.array(total[ends] - total[ends - sizes])]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_words", "by_id"])

    by_id = encoded.select("row", "doc_id", "ids").mapInArrow(score, "row long, doc_id long, n_words long, by_id double")
    both = by_id.join(rare_word_shares(encoded, counts, vocabulary), "row", "left")
    found = both.select("doc_id", "n_words", (F.col("by_id") + F.coalesce("log_shares", F.lit(0.0))).alias("log_likelihood"))
    return found.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
