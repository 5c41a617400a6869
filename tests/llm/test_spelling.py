"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tests.llm.odd_rows import odd_documents
from tillroll.llm import spelling


def one_edit(a: str, b: str) -> bool:
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1 :] == b[same + 1 :] or a[same:] == b[same + 1 :] or a[same + 1 :] == b[same:])


def test_sorted_lists_give_all_words_one_edit_apart():
    pick = random.Random(3)
    for _ in range(200):
        lists = [sorted({"".join(pick.choices("abé", k=pick.randint(1, 6))) for _ in range(pick.randint(1, 30))}) for _ in range(pick.randint(1, 4))]
        words, numbers = sum(lists, []), np.repeat(np.arange(len(lists)), [len(w) for w in lists])
        found = list(map(tuple, spelling.near_in_lists(numbers, words).T.tolist()))
        every = range(len(words))
        assert len(set(found)) == len(found)
        assert set(found) == {(i, j) for i in every for j in every if numbers[i] == numbers[j] and one_edit(words[i], words[j])}


def test_variants_match_comparing_all_pairs(spark):
    pick = random.Random(4)
    # made-up words, each with misspellings of misspellings that are ever rarer
    texts = []
    for _ in range(12):
        word, times = "".join(pick.choices("aeiloßrst", k=pick.randint(6, 11))), 400
        while times >= 3:
            texts += [word.upper() if k % 7 == 0 and "ß" not in word else word for k in range(times)]
            at, times = pick.randrange(len(word)), times // pick.randint(3, 6)
            word = word[:at] + pick.choice(["", "x", word[at] * 2]) + word[at + 1 :]
    docs = odd_documents(spark, [(k, " 1".join(texts[k::50])) for k in range(50)])
    n = Counter(w.lower() for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling.spelling_variants(docs).collect()
    assert Counter(map(tuple, found)) == Counter((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)
    assert any(form[w] and form[form[w]] for w in n)
    assert spelling.spelling_variants(docs.limit(0)).collect() == []


def test_ties_go_to_the_first_word(spark):
    counts = spark.createDataFrame([("abcdeb", 50), ("abcdea", 50), ("abcdec", 10), ("abcdecz", 11)], "word string, n long")
    found = {r["word"]: r for r in spelling.spelling_groups(counts).collect()}
    assert (found["abcdec"]["form"], found["abcdec"]["n_near"]) == ("abcdea", 3)
    assert found["abcdea"]["form"] is None and found["abcdecz"]["root"] == "abcdecz"
