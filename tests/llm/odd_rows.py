"""Small invented tables with nulls, empty and long texts, repeated rows and columns named like the operators' own."""

from __future__ import annotations

import random

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge mesa north oasis plain ridge shoal tidal upland".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, length int, score string, slot int, fingerprint int, label int"


def prose(seed: int, words: int = 80) -> str:
    """Lines of random words; equal for equal seeds."""
    pick = random.Random(seed)
    return "\n".join(" ".join(pick.choices(WORDS, k=10)).capitalize() + "." for _ in range(words // 10))


def junk(seed: int) -> str:
    """Made-up bad text: symbols after each word."""
    return "### ".join(random.Random(seed).choices(WORDS, k=80)) + "$$$ &&& %%%"


def rude(seed: int) -> str:
    """Prose with made-up insults."""
    words = prose(seed).split(" ")
    for k in range(5, len(words), 9):
        words[k] = random.Random(seed + k).choice(["blorkface", "snurtling", "grumpwad"])
    return " ".join(words)


def odd_documents(spark, extra: list[tuple[int | None, str | None]] = ()):
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (None, prose(5)), (None, None), (7, prose(7, 9000)), (8, prose(8)), (8, prose(8)), (9, prose(8)), (10, "é Ü ß 中文   x"), *extra]
    rows = [(d, t, None if k % 3 else "en", None if k % 4 == 0 else f"s{k % 3}", None, k, "x", k, k, k) for k, (d, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def labelled(spark, make: dict[str, tuple]):
    """Documents 1000 on, 30 for each kind, with their labels: kind -> (text by seed, quality, toxic)."""
    docs, labels = [], []
    for text, quality, toxic in make.values():
        for _ in range(30):
            doc_id = 1000 + len(docs)
            docs.append((doc_id, text(doc_id)))
            labels.append((doc_id, quality, toxic))
    labels += [(1, None, None), (None, 1, 0), (5000, 1, 1)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
