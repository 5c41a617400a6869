"""Piece ids against the library's own, and the original bytes that each piece stands for."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.odd_rows import odd_documents
from tillroll.llm import normalise
from tillroll.llm.pieces import PieceEncoder, default_pieces, encode_documents

# Made-up texts of letters that the character maps change, join or drop.
LETTERS = "ab ﬁ①　 é́e한ｱﾞÅ\t\n​ß²½x㍿\x01﻿▁A"


def varint(number: int) -> bytes:
    return bytes([number & 127 | 128, number >> 7 & 127 | 128, number >> 14])


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("fewer_spaces", [0, 1])
def test_texts_are_normalised_as_the_library_does(rules, fewer_spaces):
    spec = SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
    spec += bytes([normalise.DUMMY_PREFIX << 3, 1, normalise.FEWER_SPACES << 3, fewer_spaces, normalise.ESCAPED_SPACES << 3, 1])
    model = bytes([normalise.RULES_FIELD << 3 | 2]) + varint(len(spec)) + spec
    own, library, pick = normalise.Normaliser(model), SentencePieceNormalizer(model_proto=model), random.Random(1)
    for _ in range(1000):
        text = "".join(pick.choices(LETTERS, k=pick.randint(0, 12)))
        normal, source = own(text)
        assert normal == library.normalize(text)
        assert len(source) == len(normal.encode()) + 1 and (np.diff(source) >= 0).all() and source[-1] == len(text.encode())


def test_replaced_letters_keep_their_place():
    spec = SentencePieceNormalizer(rule_name="nfkc").serialized_normalizer_spec()
    normal, source = normalise.Normaliser(bytes([normalise.RULES_FIELD << 3 | 2]) + varint(len(spec)) + spec)("a ﬁ ½")
    assert (normal, source.tolist()) == ("▁a▁fi▁1⁄2", [0, 0, 0, 0, 1, 1, 1, 2, 2, 5, 5, 5, 6, 6, 6, 6, 6, 8])


def test_pieces_cover_each_text_and_match_the_library(spark):
    docs = odd_documents(spark, [(20, "  two  spaces "), (21, "▁ \x00 <s></s>"), (22, "x" * 5000), (23, "\U0001f600 ①")])
    library = SentencePieceProcessor(model_file=default_pieces())
    found = encode_documents(docs, default_pieces()).collect()
    wanted = Counter((r["doc_id"], tuple(library.encode(r["text"] or "", add_bos=True, add_eos=True))) for r in docs.collect())
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == wanted
    assert all(r["decoded"] == library.decode(np.frombuffer(r["ids"], "<u4").tolist()) for r in found)
    for text, (ids, starts, ends) in zip(texts := ["", " a", "Héllo wörld ①"], PieceEncoder(default_pieces()).encode(texts), strict=True):
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)) == data and len(ids) == len(starts)
        for i, a, b in zip(ids.tolist(), starts, ends, strict=True):
            if not library.is_control(i) and not library.is_byte(i):
                assert library.id_to_piece(i).replace("▁", " ").strip() == data[a:b].decode().strip()
    assert encode_documents(docs.limit(0), default_pieces()).collect() == []
