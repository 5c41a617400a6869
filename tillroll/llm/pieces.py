"""Encoding of whole texts into pieces, each with the bytes of the original text that it stands for."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillroll.llm.normalise import CHARACTER_MAP, DUMMY_PREFIX, ESCAPED_SPACES, FEWER_SPACES, RULES_FIELD, Normaliser
from tillroll.llm.text import small_batches

MADE = "ids binary, starts binary, ends binary, decoded string"


def _without_rules(model: bytes) -> bytes:
    """The same model for texts that are normalised already: later fields of a message override earlier ones."""
    off = bytes([CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, FEWER_SPACES << 3, 0, ESCAPED_SPACES << 3, 0])
    return model + bytes([RULES_FIELD << 3 | 2, len(off)]) + off


class PieceEncoder:
    """Ids and source spans of texts by a piece model with byte fallback, and texts from ids."""

    def __init__(self, model_file: str):
        with open(model_file, "rb") as file:
            model = file.read()
        self._normalise = Normaliser(model)
        self._pieces = SentencePieceProcessor(model_proto=_without_rules(model))
        self._whole = SentencePieceProcessor(model_proto=model)
        ids = range(self._pieces.get_piece_size())
        self._bytes = np.array([1 if self._pieces.is_byte(i) else len(self._pieces.id_to_piece(i).encode()) for i in ids])
        if not any(map(self._pieces.is_byte, ids)):
            raise ValueError(f"{model_file} has no pieces for single bytes, so unknown letters would lose their place")

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids, begin and end marks included, and where the source of each starts and ends.

        Offsets count UTF-8 bytes. The marks stand for nothing at either end.
        """
        normal = [self._normalise(text) for text in texts]
        begin, end = [self._pieces.bos_id()], [self._pieces.eos_id()]
        for ids, (_, source) in zip(self._pieces.encode_as_numpy([text for text, _ in normal], num_threads=1), normal, strict=True):
            edges = source[np.concatenate(([0], np.cumsum(self._bytes[ids])))]
            size = source[-1:]
            yield np.concatenate((begin, ids, end)), np.concatenate(([0], edges[:-1], size)), np.concatenate(([0], edges[1:], size))

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self._whole.decode([row.tolist() for row in ids]) if ids else []


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` of each document with its ``ids``, their source spans, and the text ``decoded`` from the ids.

    ``ids``, ``starts`` and ``ends`` are little-endian unsigned numbers, of 32
    bits for ids and 64 for offsets into the text's UTF-8 bytes. A null text
    counts as empty and has only the begin and end marks. Every row stays,
    repeated ids and nulls included; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        for batch in small_batches(batches):
            found = list(encoder.encode([text or "" for text in batch["text"].to_pylist()]))
            ids, starts, ends = zip(*found, strict=True)
            columns = [pa.array([row.astype(kind).tobytes() for row in rows], pa.binary()) for rows, kind in ((ids, "<u4"), (starts, "<u8"), (ends, "<u8"))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, pa.array(encoder.decode(ids), pa.string())], names=["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {MADE}")


def default_pieces() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
