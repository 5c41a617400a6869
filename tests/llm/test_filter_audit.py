"""The matrix against counting words, and the audit against applying the filters in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import junk, labelled, odd_documents, prose
from tillroll.llm import filter_audit, term_matrix
from tillroll.sources.storage import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 2**63


@pytest.mark.parametrize("bits", [term_matrix.CODE_BITS, 3])
def test_matrix_holds_the_words_of_every_text(spark, bits):
    docs = odd_documents(spark).select("doc_id", "text").repartition(3)
    shards = stored(term_matrix.count_terms(docs), "shards")
    assert (len(term_matrix.later_words(shards, bits)) > 0) == (bits == 3)
    matrix = term_matrix.number_columns(shards, bits)
    pairs = term_matrix.dictionary(shards, bits).collect()
    word, found = {r["term"]: r["word"] for r in pairs}, []
    assert len(pairs) == len(word)
    for shard in matrix.collect():
        for row, start, end in zip(shard["rows"], [0, *shard["row_ends"]], shard["row_ends"]):
            found.append((row["doc_id"], frozenset((word[c], n) for c, n in zip(shard["columns"][start:end], shard["counts"][start:end], strict=True))))
    words = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in docs.collect()]
    assert len(word) == len({w for _, found_words in words for w in found_words})
    assert Counter(found) == Counter((d, frozenset(Counter(w).items())) for d, w in words)
    assert Counter(map(tuple, term_matrix.row_totals(matrix).collect())) == Counter((d, len(w), len(set(w))) for d, w in words)


def plain_failures(docs: list) -> list[tuple[str, object, str]]:
    first, found = {}, []
    for r in docs:
        place = LAST if r["doc_id"] is None else r["doc_id"]
        first[r["text"] or ""] = min(place, first.get(r["text"] or "", LAST))
    for r in docs:
        text = r["text"] or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(set(text) & set("#$%&*|")),
            "E": first[text] < (LAST if r["doc_id"] is None else r["doc_id"]),
        }
        found.append((r["lang"] or "", r["doc_id"], "".join(f for f in "ABCDE" if fails[f])))
    return found


def test_audit_matches_applying_every_order(spark):
    known, labels = labelled(spark, {"good": (prose, 1, 0), "loud": (lambda k: prose(k, 120).upper(), 1, None), "junk": (junk, 0, 1), "copies": (lambda k: prose(k % 3, 150), 1, 1)})
    docs = odd_documents(spark, known)
    failed = plain_failures(docs.collect())
    quality = {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels.collect() if r["doc_id"] is not None}
    wanted, in_all = {}, Counter()
    for part in {p for p, *_ in failed}:
        for order in permutations("ABCDE"):
            left, gone = [f for f in failed if f[0] == part], []
            for step, f in enumerate(order, 1):
                removed, redundant = [x for x in left if f in x[2]], sum(f in x[2] for x in gone)
                left, gone = [x for x in left if f not in x[2]], gone + removed
                lost = [quality.get(x[1], (None, None)) for x in removed]
                alone = sum(x[0] == part and x[2] == f for x in failed)
                wanted[part, "".join(order), step] = (len(left), len(removed), redundant, alone, sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost))
                in_all[part, f] += len(removed)
    found = filter_audit.audit_filters(filter_audit.failed_filters(docs), labels)
    rows = {tuple(r[:3]): tuple(r[3:]) for r in found.collect()}
    assert rows == {(part, order, step): (*counts, in_all[part, order[step - 1]]) for (part, order, step), counts in wanted.items()}
    assert found.count() == len(rows)
    none = filter_audit.audit_filters(filter_audit.failed_filters(docs.limit(0)), labels)
    assert none.collect() == [] and none.columns == found.columns
    assert filter_audit.failed_filters(docs).filter(F.col("failed").isNull()).isEmpty()


def test_shards_are_held_one_at_a_time(spark, monkeypatch):
    held = {}

    def noted(df, name):
        held[name] = [spark.conf.get(setting, None) for setting in filter_audit.ONE_BY_ONE]
        return stored(df, name)

    monkeypatch.setattr(filter_audit, "stored", noted)
    docs = odd_documents(spark)
    assert filter_audit.failed_filters(docs).count() == docs.count()
    assert held["document-totals"] == ["1", "1"] != held["term-counts"]
