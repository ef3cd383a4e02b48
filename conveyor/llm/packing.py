"""Vector best-fit packing of token sequences: tokens, documents and attention cost bound every sequence."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.llm.common import batch_slices, written
from conveyor.llm.tokens import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 20_000
END_ID = 0


@dataclass(frozen=True)
class Capacity:
    """What a sequence may hold. The attention cost of a sequence is the sum of its pieces' squared lengths."""

    tokens: int = 2048
    documents: int = 1024
    attention: int = 2048 * 2048


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length.

    Pieces are placed from the longest to the shortest. Of the sequences that have room for a piece in every
    capacity, it joins the one whose free room after it, as a vector of shares, has the smallest norm.
    Sequences without room for the shortest piece are set aside.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free, names, used, shortest = np.empty((3, 1024)), np.empty(1024, dtype=np.int64), 0, lengths.min(initial=1)
    weight, made = 1 / full, 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], dtype=np.float64)
        room = free[:, :used] - need[:, None]
        fits = np.flatnonzero((room >= 0).all(axis=0))
        if len(fits):
            k = fits[np.argmin(((room[:, fits] * weight[:, None]) ** 2).sum(axis=0))]
        else:
            if used == free.shape[1]:
                free, names = np.concatenate([free, np.empty_like(free)], axis=1), np.concatenate([names, names])
            k, used = used, used + 1
            free[:, k], names[k], made = full, made, made + 1
        sequence[i], offset[i] = names[k], capacity.tokens - free[0, k]
        free[:, k] -= need
        if free[0, k] < shortest or free[1, k] < 1 or free[2, k] < shortest ** 2:
            used -= 1
            free[:, k], names[k] = free[:, used], names[used]
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer: str, most: int) -> DataFrame:
    """The pieces of every document: its ids and the end id, cut only where they exceed `most` tokens."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for rows in batch_slices(batch, "text", 8 << 20):
                ids, bounds = encoder.encode(rows.column("text"))
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                counts = -(-sizes // most)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * most
                length = np.minimum(sizes[row] - start, most)
                begin = bounds[row] + start
                crc = [zlib.crc32(ids[a: a + n].tobytes()) for a, n in zip(begin, length)]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": start, "length": length, "ids_crc32": pa.array(crc, pa.int64())})
        pa.default_memory_pool().release_unused()  # the worker waits beside the next stage

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Pack all documents: doc_id, piece, start, length, ids_crc32, sequence_id and offset of every piece.

    A piece of full length is a sequence of its own. The others are dealt at random into groups of about
    GROUP_PIECES, and each group is packed by itself: groups stay small whatever the table's size, and cost
    at most one partly filled sequence each. A null or empty text is one piece that holds the end id;
    repeated rows are packed each; an empty table gives no rows.
    """
    pieces = written(cut_documents(docs, tokenizer, capacity.tokens), "pieces")
    groups = pieces.filter(F.col("length") < capacity.tokens).count() // GROUP_PIECES + 1
    deal = F.pmod(F.xxhash64("doc_id", "piece", "length", "ids_crc32"), F.lit(groups))
    schema = f"{PIECES}, sequence_id long, offset long"

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        group = int(rows.pop("group").iloc[0])
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(sequence * groups + group) * 2 + 1, offset=offset)

    short = pieces.filter(F.col("length") < capacity.tokens).withColumn("group", deal)
    whole = pieces.filter(F.col("length") == capacity.tokens).select(
        "*", (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.groupBy("group").applyInPandas(place, schema).unionByName(whole)
