"""Fill-in-the-middle: cut documents at line ends found through a learned rank index, and reorder the parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyor.llm.common import batch_slices, text_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOST_ERROR = 127


@dataclass
class RankIndex:
    """Where the boundary of each rank lies: straight segments that miss by MOST_ERROR at most, and their misses.

    `first` holds the rank at which each segment starts, `base` and `slope` its line, and `misses` one byte for
    each boundary.
    """

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    misses: np.ndarray

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the given ranks: predicted from the segment, corrected by the stored miss."""
        k = np.searchsorted(self.first, ranks, side="right") - 1
        return line(self.base[k], self.slope[k], ranks - self.first[k]) + self.misses[ranks]


def line(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return base + np.rint(slope * steps).astype(np.int64)


def fit(offsets: np.ndarray) -> RankIndex:
    """Fit the index to ascending offsets: a segment runs from end to end and is halved while it misses by too much."""
    first, last = np.array([0]), np.array([len(offsets) - 1])
    while True:
        base = offsets[first]
        slope = (offsets[last] - base) / np.maximum(last - first, 1)
        sizes = last - first + 1
        steps = np.arange(len(offsets)) - np.repeat(first, sizes)
        misses = offsets - line(np.repeat(base, sizes), np.repeat(slope, sizes), steps)
        wide = np.maximum.reduceat(np.abs(misses), first) > MOST_ERROR
        if not wide.any():
            return RankIndex(first, base, slope, misses.astype(np.int8))
        halves = (first[wide] + last[wide] + 1) // 2
        first = np.sort(np.concatenate([first, halves]))
        last = np.append(first[1:], len(offsets)) - 1


def draws(doc_ids: list[int], seed: int) -> np.ndarray:
    """Four numbers below 2**32 for each document, the same in every run with this seed."""
    sums = b"".join(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(sums, dtype=">u4").reshape(-1, 4).astype(np.int64)


def reordered(rows: pa.RecordBatch, seed: int, percent: int, spm_percent: int) -> pa.RecordBatch:
    """One batch of documents, cut and reordered."""
    data, bounds = text_buffer(rows.column("text"))
    edges = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
    index, zero = fit(edges), np.searchsorted(edges, bounds)
    lines = np.diff(zero)
    h = draws(rows.column("doc_id").to_pylist(), seed)
    cuts = np.sort(h[:, :2] % (lines[:, None] + 1), axis=1)
    cuts = index.at(zero[:-1, None] + cuts)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    whole = data.tobytes()
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    forms, texts = [], []
    for i, (start, a, b, end) in enumerate(np.column_stack([bounds[:-1], cuts, bounds[1:]]).tolist()):
        text = whole[start:end]
        if not text or h[i, 2] % 100 >= percent or p in text or s in text or m in text:
            forms.append("plain")
            texts.append(text)
            continue
        before, between, after = whole[start:a], whole[a:b], whole[b:end]
        spm = h[i, 3] % 100 < spm_percent
        forms.append("spm" if spm else "psm")
        texts.append(b"".join([s, after, p, before, m, between] if spm else [p, before, s, after, m, between]))
    plain = np.array([form == "plain" for form in forms], dtype=bool)
    return pa.record_batch({
        "doc_id": rows.column("doc_id"), "n": pa.array(lines, pa.int64()), "form": pa.array(forms, pa.string()),
        "prefix_chars": pa.array(points[cuts[:, 0]] - points[bounds[:-1]], pa.int64(), mask=plain),
        "middle_chars": pa.array(points[cuts[:, 1]] - points[cuts[:, 0]], pa.int64(), mask=plain),
        "output": pa.array(texts, pa.binary()).cast(pa.string())})


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """doc_id, n (lines), form, prefix_chars, middle_chars and output of every row.

    A text is cut at two of its line ends into prefix, middle and suffix. Form `psm` puts the suffix before the
    middle, `spm` the suffix first; each part follows its marker. `percent` of the documents are reordered, and
    `spm_percent` of these as `spm`, by a hash of `seed` and doc_id. Null and empty texts, and texts that hold a
    marker, stay `plain`. Very long texts are treated whole; repeated rows give equal rows, an empty table none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch, "text"):
                yield reordered(rows, seed, percent, spm_percent)

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which `output` was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return F.when(form == "plain", output).when(form == "psm", order(1, 3, 2)).otherwise(order(2, 3, 1))
