"""Each document operator against a plain version of itself, over odd rows and over none."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.llm.odd_rows import junk, labelled, odd_documents, prose, rude
from tillroll.llm import fingerprints, language_model, line_quality, mixing, packing, quality_rules, simhash, token_files, toxicity
from tillroll.llm.samples import fold
from tillroll.llm.text import flat
from tillroll.llm.tokens import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark)


def ids_of(text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_files_read_back_as_encoded(spark, docs, tmp_path):
    for name, rows in (("all", docs), ("none", docs.limit(0))):
        folder = str(tmp_path / name)
        token_files.write_token_files(rows, folder, default_tokenizer())
        found = token_files.read_token_files(spark, folder).join(token_files.shard_starts(spark, folder), "shard").collect()
        found.sort(key=lambda r: r["shard_start"] + r["start_in_shard"])
        assert Counter((r["doc_id"], bytes(r["ids"])) for r in found) == Counter((r["doc_id"], ids_of(r["text"], 1).tobytes()) for r in rows.collect())
        assert [r["doc_id"] for r in found] == sorted((r["doc_id"] for r in found), key=lambda d: (d is not None, d))
        ends = np.cumsum([len(r["ids"]) // 4 for r in found])
        assert [r["shard_start"] + r["start_in_shard"] for r in found] == [0, *ends.tolist()][: len(found)]


def test_pieces_fill_sequences_without_gaps(spark, docs):
    assert packing.pack_documents(docs.limit(0), default_tokenizer()).count() == 0
    pieces = packing.pack_documents(docs, default_tokenizer()).collect()
    assert all(crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"] for p in pieces)
    wanted = Counter()
    for r in docs.collect():
        ids = ids_of(r["text"], 2)
        wanted.update((r["doc_id"], s, ids[s : s + 4096].tobytes()) for s in range(0, len(ids), 4096))
    assert Counter((p["doc_id"], p["start"], bytes(p["ids"])) for p in pieces) == wanted
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == used[p["sequence_id"]]
        used[p["sequence_id"]] += p["length"]
    assert max(used.values()) <= 4096 and sorted(used) == list(range(len(used)))


def test_sequences_follow_the_order_of_the_files(spark, docs, tmp_path):
    assert packing.pack_in_order(docs.limit(0), default_tokenizer()).count() == 0
    long = spark.createDataFrame([(1000 + k, prose(k, 4000)) for k in range(60)], "doc_id long, text string")
    docs.select("doc_id", "text").union(long).orderBy(F.xxhash64("doc_id")).write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    places = mixed.select("doc_id", "_metadata.file_name", "_metadata.row_index").dropDuplicates(["doc_id"]).collect()
    order = {r["doc_id"]: (r["file_name"], r["row_index"]) for r in places}
    pieces = packing.pack_in_order(mixed, default_tokenizer()).collect()
    plain = packing.pack_documents(mixed, default_tokenizer())
    assert Counter((p["doc_id"], p["start"], bytes(p["ids"])) for p in pieces) == Counter((p["doc_id"], p["start"], bytes(p["ids"])) for p in plain.collect())
    first = sorted((p["sequence_id"], p["doc_id"]) for p in pieces if p["offset"] == 0)
    assert [number for number, _ in first] == list(range(len(first)))
    once = [order[d] for _, d in first if d is not None and d >= 1000]
    assert len(once) > 5 and once == sorted(once)


def test_a_mixture_holds_in_every_stretch_of_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_DOCS", 1000)
    words = {"a": 900, "b": 200, "c": 40}  # sources of long and short documents
    rows = [(k, prose(k, words["abc"[k % 3]]), "abc"[k % 3]) for k in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").filter("source <> 'a' or doc_id % 4 = 0")
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.4), ("c", 0.1)], "source string, weight double")
    mixing.mix(docs, weights, cycle=20, block_chars=3000).orderBy("slot").coalesce(1).write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    pieces = packing.pack_in_order(mixed, default_tokenizer()).join(docs.select("doc_id", "source"), "doc_id").collect()
    sequences = max(p["sequence_id"] for p in pieces) + 1
    assert sequences * 4096 < 1.03 * sum(p["length"] for p in pieces)
    tokens = np.zeros((sequences, 3))
    for p in pieces:
        tokens[p["sequence_id"], "abc".index(p["source"])] += p["length"]
    whole = int(0.8 * sequences)  # by then no source has run out
    for part in np.array_split(tokens[:whole], 4):
        assert np.allclose(part.sum(axis=0) / part.sum(), [0.5, 0.4, 0.1], atol=0.05)


def test_lengths_are_placed_whole_and_tightly():
    histogram = {n: 1 + n % 7 for n in range(1, 4097, 13)}
    slots = packing.place_lengths(histogram, 4096)
    assert Counter({n: sum(last - first + 1 for length, first, last, *_ in slots if length == n) for n in histogram}) == Counter(histogram)
    sequences = max(first + last - rank + 1 for _, rank, last, first, _ in slots)
    assert sequences * 4096 < 1.02 * sum(n * c for n, c in histogram.items())


def plain_fingerprint(text: str | None) -> int:
    words = [w.encode().lower() for w in WORD.findall(text or "")]
    hashes = [xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    near = [(100 + k, prose(8, 4000) + f" {k}" * 3) for k in range(40)]
    docs = odd_documents(spark, near)
    found = simhash.near_duplicates(docs).collect()
    prints = Counter((r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect())
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64) for r in found) == prints
    group = {p: p for _, p in prints}
    for _ in group:
        group = {p: min(group[q] for q in group if (p ^ q).bit_count() <= 4) for p in group}
    names = {g: min((d for d, p in prints if group[p] == g and d is not None), default=None) for g in group.values()}
    assert all(r["component_id"] == names[group[r["fingerprint"] % 2**64]] for r in found)
    assert len({r["component_id"] for r in found}) < len({r["fingerprint"] for r in found})
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(set(names.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_without_ids_all_stay(spark):
    texts = [(None, prose(1)), (None, prose(1)), (None, prose(2)), (5, prose(3)), (None, prose(3)), (None, None)]
    kept = simhash.keep_one_each(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(None, prose(1)), (None, prose(2)), (5, prose(3)), (None, None)} and len(kept) == 4


def test_key_positions_meet_any_four_shared_bytes():
    from itertools import combinations

    assert all(any(set(key) <= set(four) for key in simhash.KEY_POSITIONS) for four in combinations(range(8), 4))


def test_postings_are_connected_without_all_pairs():
    random = np.random.default_rng(1)
    prints = np.unique([np.uint64(7) ^ np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, 3, np.uint64)) for _ in range(300)])
    links = simhash.connect(prints, 4)
    assert len(links) < len(prints) and all(int(a ^ b).bit_count() <= 4 for a, b in links)


def test_mixture_keeps_shares_within_a_block(spark, docs):
    rows = mixing.mix(docs, mixing.target_weights(docs))
    assert rows.columns == [c for c in docs.columns if c != "slot"] + ["lane", "share", "block", "released", "due", "slot"]
    assert rows.count() == docs.count() == mixing.interleave(docs, mixing.target_weights(docs)).count()
    assert rows.filter("slot < released or slot >= due or slot is null").count() == 0
    assert mixing.mix(docs.limit(0), mixing.target_weights(docs.limit(0))).count() == 0
    only = mixing.mix(docs, spark.createDataFrame([("s1", 1.0)], "source string, weight double"))
    assert only.filter("slot is null").count() == docs.filter("source is null or source != 's1'").count()


@pytest.mark.parametrize("weights", [[50.0] + [1.0] * 50, [136.5] + [43.175] * 20, [float(k) ** 0.5 for k in range(1, 200)], [9000.0, 500.0] + [1.0] * 700])
def test_no_source_strays_a_block_from_its_weight(spark, weights):
    lanes = mixing.schedule(spark.createDataFrame([(f"s{k}", w) for k, w in enumerate(weights)], "source string, weight double")).collect()
    cycle = lanes[0]["cycle"]
    assert sorted(t for r in lanes for t in r["turns"]) == list(range(cycle))
    for r in lanes:
        share = weights[int(r["lane"][1:])] / sum(weights)
        block = share * cycle / r["slots"]  # volume of the source's blocks, where an average one is 1
        taken = np.cumsum(np.isin(np.arange(30 * cycle) % cycle, r["turns"])) * block
        assert np.isclose(r["share"], share) and np.abs(taken - np.arange(1, 30 * cycle + 1) * share).max() < block * (1 + 1e-6)


def test_documents_follow_exact_weights(spark):
    rows = [(k, "abc"[min(2, k % 7)], "x" * (99 + k % 5)) for k in range(7000)]
    weights = spark.createDataFrame([("a", 0.3), ("a", 0.31), ("b", 1.234), ("c", 0.0), ("d", -1.0), ("e", None), (None, 0.5)], "source string, weight double")
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights, cycle=7, block_chars=1000).collect()
    assert len(found) == 7000 and all((r["slot"] is None) == (r["source"] == "c") for r in found)
    assert all(r["released"] <= r["slot"] < r["due"] for r in found if r["source"] != "c")
    taken, total = Counter(), 0.61 + 1.234 + 0.5
    for r in sorted((r for r in found if r["source"] != "c"), key=lambda r: r["slot"]):
        taken[r["source"]] += len(r["text"]) + 1
        due = (r["slot"] + 1) * 1000
        if r["source"] == "b":  # within a block and a document
            assert abs(taken["b"] - due * 1.234 / total) < 1000 * 7 * 1.234 / total / 4 + 2000


def test_every_source_has_a_share_of_its_own_in_the_mixture(spark):
    rows = [(k, f"s{k % 300}", "x" * 99) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(docs, mixing.target_weights(docs), block_chars=100).collect()
    assert len(found) == 900 and {r["lane"] for r in found} == {f"s{k}" for k in range(300)}
    assert all(np.isclose(r["share"], 1 / 300) and r["slot"] // 300 == r["block"] for r in found)


def test_fingerprints_survive_shifts(spark):
    text = prose(3, 3000)
    rows = [(1, text, text, "x " + text), (2, text, prose(4, 3000), None), (3, None, None, ""), (4, "", "a", text[:2000])]
    found = fingerprints.compare_texts(spark.createDataFrame(rows, "doc_id long, text string, a string, b string"), "text", ["a", "b"]).collect()
    assert found[0]["near_a"] == 1 and found[0]["near_b"] > 0.95 and found[0]["fingerprint"] == found[0]["a_fingerprint"]
    assert found[1]["near_a"] < 0.1 and found[1]["near_b"] == 0
    assert (found[2]["near_a"], found[2]["near_b"], found[3]["near_a"], found[3]["near_b"]) == (1, 1, 0, 0)


def test_rule_counts_match_plain_python(spark, docs):
    extra, labels = labelled(spark, {"good": (prose, 1, 0), "junk": (junk, 0, 0)})
    extra += [(50, "a b c a b c\na b c a b c\n\n \na b c a b c"), (51, "x x x x")]
    docs = odd_documents(spark, extra)
    found = quality_rules.apply_rules(docs, quality_rules.train(docs, labels)).collect()
    texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
    wanted = set()
    for doc_id, text in texts:
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + s for k in range(len(words) - 2) for s in range(3) if windows[tuple(words[k : k + 3])] > 1}
        again = sum(bool(WORD.search(x)) and x in lines[:k] for k, x in enumerate(lines))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        wanted.add((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed))
    assert {tuple(r)[:7] for r in found} == wanted
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[d] == (t == prose(d)) for d, t in extra[:60])
    assert quality_rules.keep_passing(docs, quality_rules.train(docs.limit(0), labels)).columns == docs.columns


def test_line_quality_on_held_out_documents(spark):
    extra, labels = labelled(spark, {"good": (prose, 1, 0), "junk": (junk, 0, 0)})
    docs = odd_documents(spark, extra)
    held_out = fold("doc_id", 5) == 0
    model = line_quality.train(docs, labels, ~held_out)
    scores = line_quality.score_quality(docs, model)
    assert scores.count() == docs.count() and scores.filter("score is null or score < 0 or score > 1").count() == 0
    right = {d: t == prose(d) for d, t in extra}
    found = [(r["score"] >= 0.3) == right[r["doc_id"]] for r in scores.filter(held_out & (scores["doc_id"] >= 1000)).collect()]
    assert len(found) > 5 and all(found)
    none = line_quality.train(docs.limit(0), labels)
    assert line_quality.keep_good(docs, none).columns == docs.columns


def test_marginals_match_all_labellings():
    random = np.random.default_rng(2)
    scores, moves, doc = random.normal(size=7), random.normal(size=(2, 2)), np.array([0, 0, 0, 0, 2, 2, 5])
    found, _ = line_quality.Chains(doc).marginals(scores, moves)
    for d in set(doc.tolist()):
        own = scores[doc == d]
        total, good = 0.0, np.zeros(len(own))
        for code in range(2 ** len(own)):
            states = np.array([code >> k & 1 for k in range(len(own))])
            weight = np.exp(own @ states + sum(moves[a, b] for a, b in zip(states, states[1:])))
            total, good = total + weight, good + weight * states
        assert np.allclose(found[doc == d], good / total)


def test_toxicity_finds_held_out_insults_with_evidence(spark):
    extra, labels = labelled(spark, {"good": (prose, 1, 0), "more": (prose, 1, 0), "rude": (rude, 1, 1)})
    docs = odd_documents(spark, extra)
    held_out = fold("doc_id", 4) == 2
    model = toxicity.train(docs, labels, ~held_out)
    scores = toxicity.score_toxicity(docs, model)
    assert scores.count() == docs.count() and scores.filter("score is null").count() == 0
    for r in scores.filter("doc_id >= 1000").collect():
        assert (r["score"] >= 0.3) == (r["doc_id"] >= 1060) == bool(r["evidence"])
    assert toxicity.score_toxicity(docs, toxicity.train(docs.limit(0), labels)).count() == docs.count()


def test_nearest_examples_match_a_plain_cosine_over_all_words(spark):
    pick = np.random.default_rng(5)
    texts = [" ".join(f"{'Xy'[n % 2]}é{'abcdefgh'[w % 8]}{'ijklmnop'[w // 8]}" for w in pick.zipf(1.3, 40) % 64) for n in range(300)]
    texts += [texts[3], texts[3], "", None, "once only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    label = {k: int(k % 7 == 0) for k in range(len(texts)) if k % 3 or k >= 300}
    model = toxicity.train(docs, spark.createDataFrame(list(label.items()), "doc_id long, toxic int"))

    words = [Counter(re.findall("[^ ]+", "".join(c.lower() if c.isascii() else c for c in t or ""))) for t in texts]
    share, weight = sum(label.values()) / len(label), {}
    for word in set().union(*(words[k] for k in label)):
        having = [label[k] for k in label if word in words[k]]
        telling = (sum(having) - len(having) * share) ** 2 / (len(having) * share * (1 - share))
        weight[word] = (np.log((len(texts) + 1) / (sum(word in w for w in words) + 1)) + 0.1) * (1 + 2 * telling)
    vectors = [{w: np.log1p(n) * weight[w] for w, n in found.items() if w in weight} for found in words]
    length = [np.sqrt(sum(v * v for v in vector.values())) for vector in vectors]
    for k, text in enumerate(texts):
        if not vectors[k]:
            continue
        plain = {j: sum(v * vectors[j].get(w, 0) for w, v in vectors[k].items()) / length[k] / length[j] for j in label if vectors[j]}
        data, offsets = flat(pa.array([text]))
        one, places, counts = toxicity.known_terms(*toxicity.text_words(data, offsets), model.terms)
        ((_, near, cosines),) = model.index.nearest(one, places, toxicity.unit_vectors(one, places, counts, model.weights))
        assert np.allclose(cosines, [c for c in sorted(plain.values(), reverse=True)[: toxicity.NEIGHBOURS] if c > 0])
        assert np.allclose(cosines, [plain[j] for j in model.names[near].tolist()])


def test_language_model_prefers_the_corpus_order(spark):
    cycle = " ".join(("one two three four five six seven " * 900).split())
    mixed = cycle.split()
    np.random.default_rng(1).shuffle(mixed)
    docs = odd_documents(spark, [(200 + k, cycle) for k in range(60)] + [(300, " ".join(mixed))])
    found = {r["doc_id"]: r for r in language_model.score_documents(docs.coalesce(1)).collect()}
    assert found[200]["mean_log_likelihood"] > found[300]["mean_log_likelihood"] + 1
    assert found[200]["n_words"] == 6300 and found[2]["log_likelihood"] == 0 and found[2]["mean_log_likelihood"] is None
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_rare_words_have_likelihoods_of_their_own(spark):
    common = [(k, " ".join(f"w{k * 7 % 500 + j}" for j in range(200))) for k in range(60)]
    words = np.array([f"tail{k}" for k in range(3000)])
    tail = [(100, " ".join(words)), *((101 + k, " ".join(words[:1500])) for k in range(3))]
    texts = [*common, *tail]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    counts = language_model.count_words(docs)
    vocabulary = language_model.choose_words(counts)
    more = language_model.choose_words(counts.withColumn("n", F.col("n") * 1000))
    assert len(more.frequent) > 5 * len(vocabulary.frequent)
    encoded = language_model.encode(docs, vocabulary).cache()
    found = {r["row"]: r["log_shares"] for r in language_model.rare_word_shares(encoded, counts, vocabulary).collect()}
    n = {r["word"]: r["n"] for r in counts.collect()}
    hashes = np.array(list(n), np.int64).view(np.uint64)
    bucket = {w: int(b) for w, b, rare in zip(n, *vocabulary.ids(hashes)) if rare}
    total = Counter()
    for w, b in bucket.items():
        total[b] += n[w]
    rows = encoded.collect()
    assert len(rows) == len(texts) and len(bucket) > 1000
    for r in rows:
        shares = [np.log(n[w] / total[bucket[w]]) for w in np.frombuffer(r["rare"], np.int64).tolist()]
        assert np.isclose(found.get(r["row"], 0), sum(shares))


def test_language_model_learns_the_word_at_every_position(spark):
    text = " ".join(["one two three four five six seven eight"] * 800)
    docs = spark.createDataFrame([(k, text) for k in range(60)], "doc_id long, text string").coalesce(1)
    assert language_model.score_documents(docs).agg(F.min("mean_log_likelihood")).first()[0] > -0.5
