"""Token files: Arrow streams of equal-length token sequences and masks, read by memory mapping.

A file holds record batches of two columns, `ids` (fixed-size list of 16- or 32-bit ids) and `mask`
(fixed-size list of booleans). Documents follow each other in ascending doc_id order without gaps; only the
last sequence of a file is padded, where the mask is false. As all lists have one length, sequence i lies at a
fixed place in the file and is read without parsing or copying.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyor.llm.common import batch_slices, written
from conveyor.llm.tokens import text_encoder
from conveyor.streaming.runner import work_folder

ROWS_PER_BATCH = 1024
END_ID = 0


class TokenFileWriter:
    """Collects ids and writes them as full sequences; `close` pads the last one."""

    def __init__(self, path: str, length: int, width: np.dtype):
        self.length, self.width = length, width
        item = pa.from_numpy_dtype(width)
        self.schema = pa.schema([("ids", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        filesystem, place = fs.FileSystem.from_uri(path)
        filesystem.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self.out = filesystem.open_output_stream(place)
        self.stream = pa.ipc.new_stream(self.out, self.schema)
        self.waiting, self.held = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        block = ROWS_PER_BATCH * self.length
        if self.held >= block:
            ids = np.concatenate(self.waiting)
            full = len(ids) // block * block
            for start in range(0, full, block):
                self._write(ids[start: start + block], block)
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        self.stream.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate([*self.waiting, np.zeros(-self.held % self.length, dtype=self.width)])
            self._write(ids, self.held)
        self.stream.close()
        self.out.close()


def open_ids(path: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each record batch of a token file starts, and its ids; local files are mapped, not read."""
    filesystem, place = fs.FileSystem.from_uri(path)
    source = pa.memory_map(place) if isinstance(filesystem, fs.LocalFileSystem) else filesystem.open_input_file(place)
    parts = [batch.column("ids").flatten().to_numpy(zero_copy_only=True) for batch in pa.ipc.open_stream(source)]
    return np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64), parts


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, length: int = 2048) -> DataFrame:
    """Encode whole texts, write the token files and return their index: doc_id, file, at, n_tokens, start.

    Each text's ids are followed by the end id. `at` is a document's first place in its file and `start` the
    number of ids of all documents before it. A null or empty text gives the end id alone; repeated rows are
    written each; an empty table gives an empty index. A file is named anew for each attempt of a task and the
    index names the ones that succeeded, so a lost executor or a task run twice leaves no half-written data in
    use. `folder` must be shared by all executors.
    """
    folder = folder or work_folder(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([END_ID], dtype=encoder.width)
        part, out, at = TaskContext.get().partitionId(), None, 0
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
        for batch in batches:
            for rows in batch_slices(batch, "text", 8 << 20):
                out = out or TokenFileWriter(path, length, encoder.width)
                ids, bounds = encoder.encode(rows.column("text"))
                out.add(np.insert(ids, bounds[1:], end))
                sizes = np.diff(bounds) + 1
                begins = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "part": pa.array([part] * len(sizes), pa.int32()),
                                       "file": pa.array([path] * len(sizes)), "at": begins, "n_tokens": sizes})
        if out:
            out.close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    index = written(ordered.mapInArrow(write, "doc_id long, part int, file string, at long, n_tokens long"), "token-index")
    # One row per file: the running total passes through a single task, whatever the number of documents.
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "part").select(
        "doc_id", "file", "at", "n_tokens", (F.col("before") + F.col("at")).alias("start"))


def read_checksums(index: DataFrame) -> DataFrame:
    """Read each document's ids back from the token files: doc_id, start, n_tokens, ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, starts, parts = None, None, None
        for batch in batches:
            sums = np.zeros(batch.num_rows, dtype=np.int64)
            names, at, size = (batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))
            for i, name in enumerate(names):
                if name != opened:
                    opened, (starts, parts) = name, open_ids(name)
                k, place, left, crc = int(np.searchsorted(starts, at[i], side="right")) - 1, at[i], size[i], 0
                while left:
                    ids = parts[k][place - starts[k]: place - starts[k] + left]
                    crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    k, place, left = k + 1, place + len(ids), left - len(ids)
                sums[i] = crc
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                                   "n_tokens": batch.column("n_tokens"), "ids_crc32": sums})

    by_file = index.repartition("file").sortWithinPartitions("file", "at")
    return by_file.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
