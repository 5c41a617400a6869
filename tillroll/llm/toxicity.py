"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors. Every word that
an example has is a term. A term weighs the more the fewer documents have it,
and the more clearly it tells toxic examples from others.

An inverted index lists the examples of each term in blocks, with the largest
weight in each block. Terms that many examples have are kept as full rows and
count first. Their part of each cosine and the largest weights of the other terms
bound the cosines in a block, and blocks that cannot hold one of the nearest
examples are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.logistic import calibrate, sigmoid
from tillroll.llm.samples import labelled_sample
from tillroll.llm.text import LOWER, SpanHashes, owners, rows_of_text, spans
from tillroll.sources.storage import stored

#: Labelled examples that are kept in the index, at most.
EXAMPLES = 6000
NEIGHBOURS = 16
#: Examples in a block of the index.
BLOCK = 64
#: Blocks that are looked at first, those of the largest bounds.
FIRST_BLOCKS = 4
#: A term is kept as a full row if at least one example in so many has it.
COMMON_ONE_IN = 16
#: Texts that are compared with the full rows at a time.
AT_ONCE = 256
#: A document counts as toxic from this score on.
MIN_SCORE = 0.3

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word: a run of letters, with A-Z lower-cased."""
    starts, ends = spans(_LETTERS[data], offsets)
    return owners(starts, offsets), SpanHashes(LOWER[data]).of(starts, ends)


def known_terms(docs: np.ndarray, words: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place among ``terms`` (sorted) and count of each different term of each text."""
    places = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    right = terms[places] == words
    pairs, counts = np.unique(docs[right] * len(terms) + places[right], return_counts=True)
    return *np.divmod(pairs, len(terms)), counts


def unit_vectors(docs: np.ndarray, places: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The TF-IDF values of each text's terms, scaled so that its vector has length 1."""
    values = np.log1p(counts) * weights[places]
    return values / np.sqrt(np.bincount(docs, values * values))[docs] if len(docs) else values


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


@dataclass
class BlockMaxIndex:
    """Examples by term. ``rows`` holds the common terms, ``row_of`` tells a term's row (-1: none).

    The other terms have postings. A run holds those of one term in one block.
    Term ``t`` has the runs from ``runs[t]`` to ``runs[t + 1]``, and run ``r`` the postings
    from ``postings[r]`` to ``postings[r + 1]``.
    """

    size: int
    rows: np.ndarray
    row_of: np.ndarray
    runs: np.ndarray
    block: np.ndarray
    largest: np.ndarray
    postings: np.ndarray
    example: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, examples: np.ndarray, places: np.ndarray, values: np.ndarray, size: int, terms: int) -> BlockMaxIndex:
        common = np.bincount(places, minlength=terms) * COMMON_ONE_IN >= size
        row_of = np.where(common, np.cumsum(common) - 1, -1)
        rows, here = np.zeros((int(common.sum()), size), np.float32), common[places]
        rows[row_of[places[here]], examples[here]] = values[here]
        examples, places, values = examples[~here], places[~here], values[~here]
        order = np.lexsort((examples, places))
        examples, places, values = examples[order], places[order], values[order]
        block = examples // BLOCK
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        runs = np.searchsorted(places[first], np.arange(terms + 1))
        largest = np.maximum.reduceat(values, first) if len(first) else values
        return cls(size, rows, row_of, runs, block[first], largest, np.append(first, len(values)), examples, values)

    def nearest(self, docs: np.ndarray, places: np.ndarray, values: np.ndarray, leave_out: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each text (sorted) that has terms: the NEIGHBOURS examples of the largest cosine above 0, and their cosines.

        ``leave_out`` names an example for each text that does not count.
        """
        present, first = np.unique(docs, return_index=True)
        bounds = np.append(first, len(docs))
        for k in range(0, len(present), AT_ONCE):
            part = present[k : k + AT_ONCE]
            own = slice(bounds[k], bounds[k + len(part)])
            row = self.row_of[places[own]]
            common = row >= 0
            queries = np.zeros((len(part), len(self.rows)), np.float32)
            queries[np.searchsorted(part, docs[own][common]), row[common]] = values[own][common]
            for n, (doc, cosines) in enumerate(zip(part.tolist(), queries @ self.rows, strict=True), k):
                one = slice(bounds[n], bounds[n + 1])
                yield doc, *self._largest(cosines.astype(np.float64), places[one], values[one], -1 if leave_out is None else leave_out[doc])

    def _largest(self, cosines: np.ndarray, places: np.ndarray, values: np.ndarray, leave_out: int) -> tuple[np.ndarray, np.ndarray]:
        """Finish the cosines, of which the common terms' part is given, where they may be among the largest."""
        sizes = self.runs[places + 1] - self.runs[places]
        runs, values = _ranges(self.runs[places], sizes), np.repeat(values, sizes)
        block = self.block[runs]
        limits = np.maximum.reduceat(cosines, np.arange(0, self.size, BLOCK))
        limits += np.bincount(block, values * self.largest[runs], minlength=len(limits))

        def look(chosen: np.ndarray) -> float:
            """Finish the cosines of the chosen blocks; the least one that is among the largest so far."""
            inside = chosen[block]
            starts, ends = self.postings[runs[inside]], self.postings[runs[inside] + 1]
            at = _ranges(starts, ends - starts)
            cosines[:] += np.bincount(self.example[at], self.value[at] * np.repeat(values[inside], ends - starts), minlength=self.size)
            if leave_out >= 0:
                cosines[leave_out] = 0
            rank = max(self.size - NEIGHBOURS, 0)
            return np.partition(cosines, rank)[rank]

        first = np.zeros(len(limits), bool)
        first[np.argsort(-limits, kind="stable")[:FIRST_BLOCKS]] = True
        least = look(first)
        least = look(~first & (limits > least - 1e-6))
        near = np.flatnonzero((cosines >= least) & (cosines > 0))
        near = near[np.argsort(-cosines[near], kind="stable")][:NEIGHBOURS]
        return near, cosines[near]


@dataclass
class ToxicityModel:
    terms: np.ndarray
    weights: np.ndarray
    #: None if there are no examples with words.
    index: BlockMaxIndex | None
    #: Labels and documents of the examples.
    labels: np.ndarray
    names: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    #: The vote for a text that shares no word with an example.
    without: float = 0.0

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> tuple[float, list[int]]:
        """The share of toxic neighbours, the near ones counting more, as log odds; and the nearest toxic examples."""
        if not len(near):
            return self.without, []
        weight = 1 / (1.05 - np.minimum(cosines, 1))
        toxic = self.labels[near] == 1
        share = (weight[toxic].sum() + 0.05) / (weight.sum() + 0.1)
        return float(np.log(share / (1 - share))), self.names[near[toxic]][:3].tolist()

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        size = len(offsets) - 1
        votes, evidence = np.full(size, self.without), [[] for _ in range(size)]
        if self.index:
            docs, places, counts = known_terms(*text_words(data, offsets), self.terms)
            values = unit_vectors(docs, places, counts, self.weights)
            for doc, near, cosines in self.index.nearest(docs, places, values):
                votes[doc], evidence[doc] = self.vote(near, cosines)
        return sigmoid(self.slope * votes + self.shift), evidence


def _example_words(sample: DataFrame) -> pa.Table:
    """``doc_id``, ``label`` and ``words`` (the hashes of all words, repeats included) of each example, by id."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            docs, found = text_words(data, offsets)
            parts = [p.tobytes() for p in np.split(found, np.searchsorted(docs, np.arange(1, batch.num_rows)))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(parts, pa.binary())], names=["doc_id", "label", "words"])

    return sample.mapInArrow(words, "doc_id long, label int, words binary").toArrow().sort_by([("doc_id", "ascending"), ("words", "ascending")])


def _document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each term stands, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch, data, offsets in rows_of_text(batches):
            total[:-1] += np.bincount(known_terms(*text_words(data, offsets), terms)[1], minlength=len(terms))
            total[-1] += batch.num_rows
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(terms) + 1, np.int64)
    found[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return found[:-1], int(found[-1])


def _telling(places: np.ndarray, toxic: np.ndarray, share: float, terms: int) -> np.ndarray:
    """How far the toxic share of each term's examples is from that of all: the chi-square statistic."""
    n, found = np.bincount(places, minlength=terms), np.bincount(places, toxic, minlength=terms)
    return (found - n * share) ** 2 / (n * share * (1 - share))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = EXAMPLES) -> ToxicityModel:
    """Index at most ``rows`` labelled examples with all their words, weighed by their frequency in all documents.

    ``usable`` limits the labels that may be seen, as a condition on ``doc_id``.
    The scores are calibrated on the examples, each judged by the others.
    Without examples of both labels all texts score alike.
    """
    found = _example_words(stored(labelled_sample(docs, labels, "toxic", rows, usable), "labelled-examples"))
    toxic, names = found["label"].to_numpy() == 1, found["doc_id"].to_numpy()
    prior = (toxic.sum() + 1) / (len(toxic) + 2)
    words = [np.frombuffer(w.as_buffer(), np.uint64) for w in found["words"]]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    if not len(terms) or toxic.all() or not toxic.any():
        return ToxicityModel(terms, np.zeros(0), None, toxic, names, without=float(np.log(prior / (1 - prior))))
    frequencies, size = _document_frequencies(docs, terms)
    owner, places, counts = known_terms(np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words), terms)
    weights = (np.log((size + 1) / (frequencies + 1)) + 0.1) * (1 + 2 * _telling(places, toxic[owner], toxic.mean(), len(terms)))
    values = unit_vectors(owner, places, counts, weights)

    strongest = np.full(len(words), len(terms))  # examples with the same strongest term share blocks; those without words come last
    by_value = np.argsort(values, kind="stable")
    strongest[owner[by_value]] = places[by_value]
    order = np.argsort(strongest, kind="stable")
    place_of = np.argsort(order)
    empty = strongest == len(terms)
    without = (toxic[empty].sum() + prior) / (empty.sum() + 1)
    index = BlockMaxIndex.build(place_of[owner], places, values, int((~empty).sum()), len(terms))
    model = ToxicityModel(terms, weights, index, toxic[order], names[order], without=float(np.log(without / (1 - without))))
    votes = np.full(len(words), model.without)
    for k, near, cosines in index.nearest(owner, places, values, place_of):
        votes[k] = model.vote(near, cosines)[0]
    slope, shift = calibrate(votes, toxic.astype(np.int64))
    return replace(model, slope=slope, shift=shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``evidence`` for each document.

    ``evidence`` names up to three toxic examples among the nearest. A null or
    empty text, and one that shares no word with an example, scores as examples
    without words do.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in rows_of_text(batches):
            scores, evidence = model.score(data, offsets)
            columns = [batch["doc_id"], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double, evidence array<long>")
