"""Exact duplicates by content-defined chunk recipes: documents are equal if their ordered chunk lists are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyor.llm.common import SPACE_CHARACTERS, batch_slices, mix64, written
from conveyor.operators.lookup import left_join_skew_safe

CHUNK_BITS = 11
WINDOW = 16
NAME_BITS = 64
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def normalised(text: str | None) -> bytes:
    """The UTF-8 bytes of a text with every run of white space as one space."""
    text = text or ""
    joined = b" ".join(text.encode().split())
    if not joined:
        return b" " if text else b""
    head, tail = text[0] in SPACE_CHARACTERS, text[-1] in SPACE_CHARACTERS
    return b" " * head + joined + b" " * tail


def chunk_ends(data: np.ndarray, bits: int = CHUNK_BITS, window: int = WINDOW) -> np.ndarray:
    """Places after which to cut, where a hash of the last `window` bytes ends in `bits` zeros.

    A cut depends on the bytes around it alone, so equal passages give equal chunks in any document.
    """
    codes = _GEAR[data]
    rolled, span = codes, 1
    while span < window:
        shifted = np.zeros_like(rolled)
        shifted[span:] = rolled[:-span] if span < len(rolled) else 0
        rolled, span = rolled + (shifted << np.uint64(span)), span * 2
    return np.flatnonzero(rolled >> np.uint64(64 - bits) == 0) + 1


def cut_documents(docs: DataFrame, name_bits: int = NAME_BITS) -> DataFrame:
    """doc_id, text_sha256, recipe and chunks (name, content) of every row.

    A chunk's name is the start of its SHA-256, and a recipe the names of a text's chunks in order.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch, "text"):
                texts = [normalised(t) for t in rows.column("text").to_pylist()]
                cuts, at = chunk_ends(np.frombuffer(b"".join(texts), dtype=np.uint8)), 0
                parts, bounds = [], [0]
                for text in texts:
                    inner = cuts[np.searchsorted(cuts, at + WINDOW): np.searchsorted(cuts, at + len(text))]
                    edges = [0, *(inner - at).tolist(), len(text)]
                    parts.extend([text[a:b] for a, b in zip(edges, edges[1:])])
                    bounds.append(len(parts))
                    at += len(text)
                digests = b"".join([hashlib.sha256(part).digest()[:8] for part in parts])
                names = np.frombuffer(digests, dtype=">u8").astype(np.uint64) >> np.uint64(64 - name_bits)
                listed, names = names.tobytes(), names.view(np.int64)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                    "recipe": pa.array([listed[8 * a: 8 * b] for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    "chunks": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(names), pa.array(parts, pa.binary())], ["name", "content"]))})

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(cut, "doc_id long, text_sha256 string, recipe binary, chunks array<struct<name: long, content: binary>>")


def told_apart(listed: DataFrame) -> DataFrame:
    """`listed` with the column `variants`, so that texts are equal exactly if recipe and variants are.

    Every distinct chunk is moved once and compared with the others of its name. Chunks that share a name though
    they differ are numbered, and `variants` lists the places and numbers of such chunks in a text; nearly always
    there are none.
    """
    distinct = listed.select(F.inline("chunks")).distinct()
    shared = written(distinct.groupBy("name").count().filter("count > 1"), "shared-names")
    if shared.isEmpty():
        return listed.withColumn("variants", F.lit(""))
    numbered = distinct.join(shared, "name").withColumn(
        "number", F.row_number().over(Window.partitionBy("name").orderBy("content")))
    text = ["doc_id", "text_sha256"]
    places = (listed.dropDuplicates(text).select(*text, F.posexplode("chunks")).select(*text, "pos", "col.*")
              .join(numbered, ["name", "content"]).groupBy(*text)
              .agg(F.to_json(F.sort_array(F.collect_list(F.struct("pos", "number")))).alias("variants")))
    return listed.join(places, text, "left").fillna("", ["variants"])


def exact_duplicates(docs: DataFrame, name_bits: int = NAME_BITS) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row.

    Texts are equal when they are after replacing each run of white space by one space; null counts as empty.
    Of equal texts the row with the smallest doc_id stays. Documents are compared by their lists of chunk names,
    under one hundredth of a long text, after the distinct chunks behind the names were compared once. Rows that
    repeat a doc_id and its text all count as kept; an empty table gives no rows.
    """
    listed = told_apart(written(cut_documents(docs, name_bits), "recipes")).drop("chunks")
    key = ["recipe", "variants"]
    groups = listed.groupBy(*key).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return left_join_skew_safe(listed, groups, key).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
