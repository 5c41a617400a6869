"""Groups of words that are one word in several spellings.

Words are compared in sorted lists. Neighbours in such a list share their first
letters, and with them the first rows of the edit matrix against any other word,
so each row is worked out once for all words that begin alike. A range of words
whose shared beginning is already more than one edit away is left out unseen.

No list holds the whole vocabulary: one edit leaves two thirds of a word as they
are, and only words that share these are put into the same list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import LOWER, flat, small_batches, spans
from tillroll.sources.storage import stored

MIN_LETTERS = 6
MIN_COUNT = 5
#: So many times as frequent is the right spelling as a wrong one.
RATIO = 5

#: Bytes of text whose words are counted at a time.
COUNTED_BYTES = 8 << 20
_FAR = 2


def letters_in(data: np.ndarray) -> np.ndarray:
    """Marks the UTF-8 bytes of A-Z, a-z and the letters from U+00C0 to U+00FF (and the two signs among them)."""
    ascii_letter = (LOWER[data] >= 97) & (LOWER[data] <= 122)
    lead = data == 0xC3
    lead[1:] |= lead[:-1].copy()
    return ascii_letter | lead


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all runs of letters in all texts, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=COUNTED_BYTES):
            data, offsets = flat(batch["text"])
            inside = letters_in(data)
            starts, ends = spans(inside, offsets)
            places = np.concatenate(([0], np.cumsum(ends - starts)))
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(LOWER[data[inside]])])
            found = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.large_string()).cast(pa.string()), found.field("counts")], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _lists(words: DataFrame) -> DataFrame:
    """``key``, ``word`` and ``n`` for every list that a word belongs to.

    Of two words one edit apart let the shorter have ``size`` letters, cut into
    thirds. The edit touches one of them, and the other two are the same in both
    words, counted from the start before the edit and from the end after it. A
    word may be the shorter of two, or have one letter more than it. So the
    words of a list differ in a third of their letters at most, and no list
    grows with the number of texts beyond the words that these letters can make.
    """
    sized = words.withColumn("size", F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)))
    one, two = F.floor(F.col("size") / 3).cast("int"), F.floor(F.col("size") * 2 / 3).cast("int")
    first, last = (lambda k: F.left("word", k)), (lambda k: F.right("word", F.col("size") - k))
    shared = {"start": first(two), "end": last(one), "edges": F.concat(first(one), F.lit(" "), last(two))}
    keys = F.array(*[F.concat_ws(" ", F.lit(name), "size", text) for name, text in shared.items()])
    return sized.select(F.explode(keys).alias("key"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words one edit apart, in both directions, once each.

    ``words`` has distinct words and their counts ``n``.
    """

    def search(rows: pa.Table) -> pa.RecordBatch:
        keys = rows["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        several = np.bincount(keys)[keys] > 1
        rows, keys = rows.filter(pa.array(several)), keys[several]
        one, other = near_in_lists(keys, rows["word"].to_pylist()) if len(keys) else (np.zeros(0, int),) * 2
        found = rows["word"].take(one), rows["word"].take(other), rows["n"].take(other)
        return pa.RecordBatch.from_arrays([c.combine_chunks() for c in found], names=["word", "near", "near_n"])

    def search_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # ends with a list that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            last = pc.index(batch["key"], batch["key"][-1]).as_py()
            if last or held and held[-1]["key"][-1] != batch["key"][0]:
                yield search(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield search(pa.Table.from_batches(held))

    lists = _lists(words).repartition("key").sortWithinPartitions("key", "word")
    return lists.mapInArrow(search_lists, "word string, near string, near_n long").distinct()


def spelling_groups(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word with the form that it is a variant of, and the form at the root of its group.

    ``counts`` has distinct words and their counts ``n``. A word's ``form`` is
    the most frequent of its near words (on a tie the first in code-point
    order), if that is at least ``ratio`` times as frequent. ``root`` follows
    forms to the last one, and is the word itself if it has none. ``n_near``
    counts the near words, and ``form_n`` is how often the form occurs.
    """
    words = stored(counts, "words")
    near = F.struct("near", "near_n")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min_by(near, F.struct(-F.col("near_n"), "near")).alias("best"))
    has_form = F.col("best.near_n") >= ratio * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("best.near")).alias("form"),
            F.when(has_form, F.col("best.near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _follow(forms.dropna(subset=["form"]).select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(links: DataFrame) -> DataFrame:
    """Each ``word`` with the last ``root`` on its way. Each pass doubles the steps taken; as every
    step leads to a word several times as frequent, a few passes reach the end."""
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``spelling_groups`` of the words of all texts with enough letters and occurrences.

    Null and empty texts have no words, and repeated rows count each time; only
    the column ``text`` is read. Without such words there are no rows.
    """
    if min_letters < 3:
        raise ValueError("words need three letters at least to be cut into thirds")
    return spelling_groups(count_words(docs).filter((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)))


def near_in_lists(lists: np.ndarray, words: list[str]) -> np.ndarray:
    """Pairs of places whose words are one edit apart, each pair in both directions.

    ``words`` are sorted and distinct within each list; ``lists`` has the number
    of each word's list, and equal numbers lie together.

    All words look for their near words at once, one letter deeper with each
    pass. A search is at a range of words that share their first letters, and
    keeps three cells of the edit matrix's row for them: those where the
    searching word is one letter behind, level, and one letter ahead.
    """
    size = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    at = np.cumsum(size) - size
    shared = _shared_letters(lists, letters, at, size)
    begins = np.flatnonzero(shared < 0)
    seeker, low = np.arange(len(words)), np.repeat(begins, np.diff(np.append(begins, len(words))))
    row = np.tile(np.array([[_FAR], [0], [1]], np.int8), len(words))
    pairs, depth = [], 0
    while len(seeker):
        # a word that ends here is the first of its range
        ended = size[low] == depth
        behind = size[seeker] - depth
        cell = np.where(np.abs(behind) <= 1, row[np.clip(behind + 1, 0, 2), np.arange(len(seeker))], _FAR)
        hit = ended & (cell == 1)
        pairs.append(np.stack((seeker[hit], low[hit])))
        # each range splits by its next letter: a new one starts where no more letters than these are shared
        edges = np.flatnonzero(shared <= depth)
        starts = edges[size[edges] > depth]
        stops = np.append(np.flatnonzero(shared < depth), len(words))
        high = stops[np.searchsorted(stops, low, "right")]
        left, right = np.searchsorted(starts, low), np.searchsorted(starts, high)
        children = right - left
        kept = np.repeat(np.arange(len(seeker)), children)
        low = starts[np.arange(len(kept)) - np.repeat(np.cumsum(children) - children, children) + left[kept]]
        seeker, row = seeker[kept], row[:, kept]
        row = _next_row(row, letters, at[seeker], size[seeker], letters[at[low] + depth], depth)
        near = row.min(axis=0) <= 1
        seeker, low, row, depth = seeker[near], low[near], row[:, near], depth + 1
    return np.concatenate(pairs, axis=1)


def _shared_letters(lists: np.ndarray, letters: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many first letters each word shares with the one before it; -1 where a list begins."""
    shared = np.full(len(size), -1)
    alive = np.flatnonzero(lists[1:] == lists[:-1]) + 1
    shared[alive] = 0
    depth = 0
    while len(alive):
        alive = alive[(size[alive] > depth) & (size[alive - 1] > depth)]
        alive = alive[letters[at[alive] + depth] == letters[at[alive - 1] + depth]]
        depth += 1
        shared[alive] = depth
    return shared


def _next_row(row: np.ndarray, letters: np.ndarray, at: np.ndarray, size: np.ndarray, letter: np.ndarray, depth: int) -> np.ndarray:
    """The three cells after one more letter; values from _FAR on are all alike."""
    new = np.full_like(row, _FAR)
    for cell in range(3):
        column = depth + cell  # letters of the searching word that this cell has used
        inside = column <= size
        if column:
            same = inside & (letters[at + np.clip(column - 1, 0, size - 1)] == letter)
            new[cell] = row[cell] + ~same
        if cell < 2:
            new[cell] = np.minimum(new[cell], row[cell + 1] + 1)
        if cell:
            new[cell] = np.minimum(new[cell], new[cell - 1] + 1)
        new[cell][~inside] = _FAR
    return np.minimum(new, _FAR)
