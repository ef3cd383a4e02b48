"""Helpers shared by the corpus operators: stage tables, words and vectorised hashing of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conveyor.streaming.runner import work_folder

# Words are maximal runs of characters other than space and the control characters 0x09 to 0x0D.
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage at a table that every executor can reach, so a lost executor repeats no earlier stage.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; a null text or one without words gives an empty array."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARACTERS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once per row, however often the body and its lambdas use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def batch_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose `column` holds about `limit` bytes, so temporaries stay small."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
    block = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# The lowest n bytes of eight.
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
LONG_RANGE = 256


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges of a buffer; equal byte strings have equal hashes wherever they lie.

    All ranges are mixed eight bytes at a time, and the few very long ones by a digest each.
    """
    sizes = ends - starts
    codes = mix64(sizes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = np.flatnonzero((sizes > 0) & (sizes <= LONG_RANGE))
    at, size = starts[left], sizes[left]
    while len(left):
        codes[left] = mix64(codes[left] ^ (eight[at] & _LOW_BYTES[np.minimum(size, 8)]))
        more = size > 8
        left, at, size = left[more], at[more] + 8, size[more] - 8
    for i in np.flatnonzero(sizes > LONG_RANGE):
        codes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return codes


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8)[bounds[0]: bounds[-1]] if data else np.zeros(0, dtype=np.uint8)
    return flat, bounds - bounds[0]


def word_ranges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a buffer of texts; no word reaches over the end of its text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    inner = bounds[1:-1]
    joined = inner[inside[inner] & inside[inner + 1]]
    starts[joined] = True
    ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)
