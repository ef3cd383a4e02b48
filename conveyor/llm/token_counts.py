"""Token counts: count pieces once per distinct pre-token, join to per-document frequencies and sum."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.llm.common import batch_slices
from conveyor.llm.tokens import PieceCache, distinct_pieces

SCHEMA = "doc_id long, n_bytes long, n_tokens long"


class PieceCounter:
    """Number of sentencepiece tokens of whole texts.

    A model whose normaliser changes nothing, and none of whose pieces has a space after another character,
    never merges across the start of a run of spaces. Such texts are cut into
    pre-tokens there; the model counts each distinct pre-token once. Other models count whole texts.
    """

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(self.model.serialized_model_proto())
        rule = spec.normalizer_spec
        pieces = [p.piece for p in spec.pieces]
        self.cuts = (rule.name == "identity" and not rule.remove_extra_whitespaces and rule.add_dummy_prefix
                     and rule.escape_whitespaces and not any("▁" in p.lstrip("▁") for p in pieces)
                     and not any(p.type == p.USER_DEFINED for p in spec.pieces))
        self.cache = PieceCache(self._count)

    def _count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)] if texts else []

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        whole = pa.array(np.ones(len(texts), dtype=bool))
        if self.cuts:
            whole = pc.match_substring_regex(texts, "^ |  | $|^$|\u2581")
        offsets, which, pre_tokens = distinct_pieces(pc.split_pattern(pc.if_else(whole, "", texts), " "))
        tokens = np.array(self.cache.look_up(pre_tokens), dtype=np.int64)[which]
        totals = np.diff(np.concatenate([[0], np.cumsum(tokens)])[offsets])
        totals[np.asarray(whole)] = self._count(texts.filter(whole).to_pylist())
        return totals


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) of every row.

    `model` is the path of a sentencepiece model, the same on every machine. Null and empty texts have no
    tokens, repeated rows are counted alike, and an empty table gives no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for batch in batches:
            for part in batch_slices(batch, "text", 8 << 20):
                sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                tokens = pa.array(counter.count(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, tokens], ["doc_id", "n_bytes", "n_tokens"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(count, SCHEMA).withColumn("over_limit", F.col("n_tokens") > limit)


def default_model(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
