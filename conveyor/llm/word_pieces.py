"""Sentencepiece encoding by a table of distinct marked words, and decoding."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.llm.common import batch_slices
from conveyor.llm.tokens import PieceCache, distinct_pieces, gather

MARK = "▁"
# This byte occurs in no UTF-8 text.
CUT = b"\xff"
WIDTH = np.dtype("<u4")


class WordPieces:
    """Ids of whole texts exactly as the sentencepiece library gives them, with begin and end ids.

    The library writes each space as a marker. If no piece of the model has a marker after another character,
    no piece reaches over the start of a run of markers. Texts are then cut there into marked words, each
    distinct word is segmented once, and its ids are joined back by position. With other models, or those that
    change the text first, texts are encoded whole.
    """

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.model.serialized_model_proto())
        rule = spec.normalizer_spec
        self.cuts = (rule.name == "identity" and not rule.remove_extra_whitespaces and rule.add_dummy_prefix
                     and rule.escape_whitespaces and not any(
                         MARK in p.piece.lstrip(MARK) or p.type == p.USER_DEFINED for p in spec.pieces))
        self.words = PieceCache(self._segment)
        # The library adds a marker to every text that isn't empty, so a lone marker is taken from after a letter.
        self.lone = self._bytes(self.model.encode("a ")[len(self.model.encode("a")):])
        self.ends = [[i] if i >= 0 else [] for i in (self.model.bos_id(), self.model.eos_id())]

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return np.array(ids, dtype=WIDTH).tobytes()

    def _segment(self, words: list[bytes]) -> list[bytes]:
        made = self.model.encode([w[1:].decode() for w in words], num_threads=1) if words else []
        return [self.lone if w == b" " else self._bytes(ids) for w, ids in zip(words, made)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text is encoded as an empty one."""
        texts = pc.fill_null(texts, "")
        if self.cuts:
            spaced = pc.replace_substring(texts, MARK, " ")
            marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", spaced, " ")).cast(pa.binary())
            split = pc.split_pattern(pc.replace_substring_regex(marked, b"( +)", CUT + b"\\1"), CUT)
            offsets, which, words = distinct_pieces(split)
            ids, ends = gather(self.words.look_up(words), which, WIDTH)
            bounds = ends[offsets]
            found = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        else:
            found = self.model.encode(texts.to_pylist(), num_threads=1)
        first, last = (np.array(x, dtype=WIDTH) for x in self.ends)
        return [np.concatenate([first, np.asarray(ids, dtype=WIDTH), last]) for ids in found]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.model.decode([x.tolist() for x in ids], num_threads=1) if ids else []


@lru_cache(maxsize=2)
def word_pieces(path: str) -> WordPieces:
    """One encoder per model file and Python worker, so words stay known from task to task."""
    return WordPieces(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and ids of every row, with begin and end ids.

    `model` is the path of a sentencepiece model, the same on every machine. A null or empty text has the begin
    and end ids alone, a very long one is encoded whole, repeated rows are encoded alike, and an empty table
    gives no rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches, "text"):
            ids = word_pieces(model).encode(rows.column("text"))
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
            flat = pa.array(np.concatenate(ids).view(np.int32))
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)})

    return _slim(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of every row of `encoded` (doc_id, ids); null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = word_pieces(model).decode([np.array(x or [], dtype=WIDTH) for x in rows.column("ids").to_pylist()])
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256: checksums of each text's ids and of what they decode to.

    The first covers the ids as little-endian unsigned 32-bit integers. Odd rows are treated as by
    `encode_documents`.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, digest = word_pieces(model), lambda data: hashlib.sha256(data).hexdigest()
        for rows in _slices(batches, "text"):
            ids = pieces.encode(rows.column("text"))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_sha256": pa.array([digest(x.tobytes()) for x in ids], pa.string()),
                "decoded_sha256": pa.array([digest(t.encode()) for t in pieces.decode(ids)], pa.string())})

    return _slim(docs).mapInArrow(check, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _slim(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from batch_slices(batch, column)
