"""Near duplicates by fast similarity sketching, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.llm.common import batch_slices, lower_ascii, mix64, range_hashes, text_buffer, word_ranges, written
from conveyor.llm.components import connected_components
from conveyor.operators.lookup import left_join_skew_safe

BINS = 252
BANDS = 36
BLOCK = 4096
_ODD = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Likeness:
    """Documents are linked if 100 * intersection >= percent * union of their sets of `words`-word shingles."""

    words: int = 5
    percent: int = 80


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle codes of each text, sorted, end to end, and where each text's codes start.

    Letters A-Z are read as a-z. A text with fewer than `size` words has one shingle, without words none.
    """
    data, bounds = text_buffer(texts)
    starts, ends = word_ranges(data, bounds)
    codes = range_hashes(lower_ascii(data), starts, ends)
    firsts = np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    at, last = np.arange(len(codes)), firsts[text + 1]
    total = np.minimum(last - at, size).astype(np.uint64)
    for j in range(size):
        total[: len(codes) - j] += np.where(at[: len(codes) - j] + j < last[: len(codes) - j], codes[j:], 0) * _ODD[j]
    total = mix64(total)
    whole = (at + size <= last) | (at == firsts[text])
    sets = [np.unique(total[a:b][whole[a:b]]) for a, b in zip(firsts, firsts[1:])]
    return (np.concatenate(sets) if sets else total), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def similarity_sketches(codes: np.ndarray, bounds: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of `bins` values per set; two sets agree in a value about as often as their Jaccard similarity.

    In each round every code is thrown into one bin with a fresh hash, and a bin keeps the smallest value of
    the first round that reached it. Large sets fill all bins in a few rounds. After `bins` rounds, each
    further round throws all codes into one given bin, so that every bin of a set that isn't empty is filled.
    """
    sets = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sketch = np.full((len(bounds) - 1) * bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    for turn in range(2 * bins):
        thrown = mix64(codes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = (thrown >> np.uint64(40)) % np.uint64(bins) if turn < bins else np.full(len(codes), turn - bins, np.uint64)
        value = (thrown & np.uint64((1 << 40) - 1)) | (np.uint64(turn) << np.uint64(40))
        np.minimum.at(sketch, sets * bins + place.astype(np.int64), value)
        open_sets = (sketch.reshape(-1, bins) == np.iinfo(np.uint64).max).any(axis=1)
        still = open_sets[sets]
        if not still.any():
            break
        if not still.all():
            codes, sets = codes[still], sets[still]
    return sketch.reshape(-1, bins)


def sketch_table(docs: DataFrame, like: Likeness) -> DataFrame:
    """doc_id, n_shingles, a 128-bit code of the set, and one code per band of the sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch, "text"):
                codes, bounds = shingle_sets(rows.column("text"), like.words)
                sizes = np.diff(bounds)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(codes ^ _ODD[k]))]) for k in (8, 9)]
                bands = similarity_sketches(codes, bounds).reshape(len(sizes), BANDS, -1)
                bands = mix64((bands * _ODD[: bands.shape[2]]).sum(axis=2, dtype=np.uint64) + _ODD[:BANDS])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]), pa.int32()),
                    pa.array(bands[sizes > 0].ravel().view(np.int64)))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "n_shingles": sizes, "bands": lists,
                    **{name: (s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for name, s in zip(("set_a", "set_b"), sums)}})

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(sketch, "doc_id long, n_shingles long, bands array<long>, set_a long, set_b long")


class Postings:
    """Which of a list of sets hold a code; tells the sets that are alike to a given one."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = np.array([len(s) for s in sets], dtype=np.int64), percent
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.codes = flat[order]

    def alike(self, query: np.ndarray) -> np.ndarray:
        left, right = np.searchsorted(self.codes, query), np.searchsorted(self.codes, query, side="right")
        n = right - left
        hits = self.owner[np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum())]
        shared = np.bincount(hits, minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= self.percent * (self.sizes + len(query) - shared))


def local_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of a set in its component, where links are verified on the full sets.

    A search from set to set looks only among the sets not reached yet, so a large group of like sets is
    joined in about one pass over it.
    """
    root, left = np.full(len(sets), -1), np.arange(len(sets))
    index = Postings(sets, percent)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        while queue:
            found = left[index.alike(sets[queue.pop()])]
            found = found[root[found] < 0]
            root[found] = first
            queue.extend(found.tolist())
            waiting = left[root[left] < 0]
            if not len(waiting):
                return root
            if len(waiting) <= len(left) // 2:
                left = waiting
                index = Postings([sets[i] for i in left], percent)
    return root


def _sets(table: pa.Table) -> list[np.ndarray]:
    column = table.column("codes").combine_chunks()
    flat, bounds = column.flatten().to_numpy(), np.cumsum([0, *pc.list_value_length(column).to_pylist()])
    return [flat[a:b] for a, b in zip(bounds, bounds[1:])]


def verified_links(sets: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join the same documents as all verified links within each cluster of `sets`.

    `sets` has cluster, node and codes. A cluster is cut into blocks of about `block` nodes and each block is
    searched by itself. Between the blocks of a large cluster, two sets of nodes are compared with all of its
    nodes, in chunks: first one node of each component found so far, then every node outside the largest
    component that this leaves. After that no link between two components can be missing.
    """
    sizes = sets.groupBy("cluster").agg((F.count(F.lit(1)) / block).cast("long").alias("more"))
    dealt = written(sets.join(sizes, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("more") + 1)), "clusters")

    def inside(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        root = local_components(_sets(table), percent)
        return pa.table({"cluster": table.column("cluster"), "a": nodes, "b": nodes[root]})

    local = written(dealt.groupBy("cluster", "block").applyInArrow(inside, "cluster long, a long, b long"), "block-links")
    links = local.select("a", "b")
    large = dealt.filter("more > 0")
    if large.isEmpty():
        return links

    def across(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names, found = [], []
        if queries.num_rows and rows.num_rows:
            index, nodes, roots = Postings(_sets(rows), percent), queries.column("node").to_pylist(), rows.column("b").to_numpy()
            for node, codes in zip(nodes, _sets(queries)):
                met = np.unique(roots[index.alike(codes)])
                names.append(np.full(len(met), node))
                found.append(met)
        flat = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
        return pa.table({"a": flat(names), "b": flat(found)})

    rooted = large.join(local.select(F.col("a").alias("node"), "b"), "node")

    def compared(queries: DataFrame) -> DataFrame:
        chunks = queries.groupBy("cluster").agg((F.count(F.lit(1)) / block).cast("long").alias("chunks"))
        every = lambda top: F.explode(F.sequence(F.lit(0).cast("long"), F.col(top)))
        rows = rooted.join(chunks, "cluster").withColumn("chunk", every("chunks"))
        asked = (queries.join(chunks, "cluster").withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks") + 1))
                 .withColumn("block", every("more")))
        keys = ["cluster", "block", "chunk"]
        return written(asked.select(*keys, "node", "codes").groupBy(*keys).cogroup(
            rows.select(*keys, "b", "codes").toDF(*keys, "b", "codes").groupBy(*keys)).applyInArrow(across, "a long, b long"), "cross-links")

    links = links.unionByName(compared(rooted.filter("node = b")))
    parts = connected_components(links)
    placed = rooted.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("cluster", "component").count()
    main = counts.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = placed.join(main, "cluster").filter("component <> main and node <> b").select(*rooted.columns)
    return links.unionByName(compared(outside))


def near_duplicates(docs: DataFrame, like: Likeness = Likeness(), block: int = BLOCK) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept of every row.

    Documents with equal sets are represented by one of them. Representatives that agree in a band of their
    sketches are candidates; with 36 bands of 7 values, a pair of similarity 0.8 is missed once in 5,000
    cases and a likelier pair less often. Candidates are joined into clusters without listing pairs, and each
    cluster's links are verified on full shingle sets. A null text, or one without words, has no shingles and
    is linked with nothing; repeated rows are linked; an empty table gives no rows.
    """
    found = written(sketch_table(docs, like), "sketches")
    key = ["set_a", "set_b", "n_shingles"]
    firsts = found.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"))
    owned = written(left_join_skew_safe(found.drop("bands"), firsts, key).select(
        "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "representatives")
    buckets = (left_join_skew_safe(found, firsts, key).filter("doc_id = node")
               .select("node", F.explode("bands").alias("bucket")))
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    loose = buckets.join(hubs, "bucket").filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    clusters = connected_components(loose)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch, "text"):
                flat, bounds = shingle_sets(rows.column("text"), like.words)
                yield pa.record_batch({"cluster": rows.column("cluster"), "node": rows.column("node"),
                                       "codes": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.view(np.int64)))})

    # The clusters grow with the corpus: they are merged with the texts at every size, never broadcast.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(clusters.hint("merge"), "node")
    sets = texts.select(F.col("component").alias("cluster"), "node", "text").mapInArrow(
        codes, "cluster long, node long, codes array<long>")
    parts = connected_components(verified_links(sets, like.percent, block))
    return owned.join(parts, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("component", "node") == F.col("doc_id")).alias("kept"))
