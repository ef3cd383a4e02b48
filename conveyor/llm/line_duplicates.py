"""Line duplicates by pairwise alignment: delete from a document what it shares, in order, with an earlier one."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyor.llm.common import batch_slices, range_hashes, text_buffer, word_ranges, written
from conveyor.operators.lookup import left_join_skew_safe

# Sentences at the edges of a shared passage often differ, so a passage of 50 words may share few whole ones.
LEAST_WORDS = 15
_ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def lines_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines of all texts: where each starts and ends in the buffer, its words, its hash, and each text's first line.

    A line ends at a line feed or after a word that closes a sentence, so a passage is found in the middle of
    a paragraph too. White space alone is no line.
    """
    data, bounds = text_buffer(texts)
    starts, ends = word_ranges(data, bounds)
    feeds = np.concatenate([[0], np.cumsum(data == 10)])
    last = np.ones(len(starts), dtype=bool)
    if len(starts):
        last[:-1] = _ENDS_SENTENCE[data[ends[:-1] - 1]] | (feeds[starts[1:]] > feeds[ends[:-1]])
        firsts = np.searchsorted(starts, bounds[1:-1])
        last[firsts[firsts > 0] - 1] = True
    closing = np.flatnonzero(last)
    opening = np.concatenate([[0], closing[:-1] + 1])[: len(closing)]
    begin, end = starts[opening], ends[closing]
    return begin, end, closing - opening + 1, range_hashes(data, begin, end), np.searchsorted(begin, bounds)


def aligned_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Runs (start, end) of `later` that patience diff aligns with equal runs of `earlier`.

    Equal lines at both ends of a stretch are matched; lines that occur once on each side then split the
    stretch, along their longest chain in common order, and each part is treated alike.
    """
    match: dict[int, int] = {}
    stretches = [(0, len(earlier), 0, len(later))]
    while stretches:
        a, a_end, b, b_end = stretches.pop()
        while a < a_end and b < b_end and earlier[a] == later[b]:
            match[b] = a
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            match[b_end] = a_end
        if a == a_end or b == b_end:
            continue
        once = {x for x, n in Counter(earlier[a:a_end]).items() if n == 1}
        once &= {x for x, n in Counter(later[b:b_end]).items() if n == 1}
        places = {x: i for i, x in enumerate(earlier[a:a_end], a) if x in once}
        tails, chain = [], []
        for j in range(b, b_end):
            if later[j] in once:
                i = places[later[j]]
                k = bisect_left(tails, i)
                tails[k:k + 1] = [i]
                chain.append((k, i, j))
        want, anchors = len(tails) - 1, []
        for k, i, j in reversed(chain):
            if k == want and (not anchors or i < anchors[-1][0]):
                anchors.append((i, j))
                want -= 1
        for i, j in reversed(anchors):
            match[j] = i
            stretches.append((a, i, b, j))
            a, b = i + 1, j + 1
        if anchors:
            stretches.append((a, a_end, b, b_end))
    blocks: list[tuple[int, int]] = []
    for j in sorted(match):
        if blocks and blocks[-1][1] == j and match[j] == match[j - 1] + 1:
            blocks[-1] = (blocks[-1][0], j + 1)
        else:
            blocks.append((j, j + 1))
    return blocks


def short_runs(lines: np.ndarray, sizes: np.ndarray, firsts: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the shortest runs of `least_words` words or more from each line on and up to each line.

    `firsts` is each text's first line (one more entry for the end); no run reaches over the end of its text.
    Every block of so many words is made up of such runs, so texts that share a block share its runs.
    """
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = np.arange(len(sizes))
    onward = np.searchsorted(total, total[:-1] + least_words)
    back = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    new = onward[back] != at + 1
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    text, start, end = np.concatenate([text, text[new]]), np.concatenate([at, back[new]]), np.concatenate([onward, at[new] + 1])
    inside = (start >= firsts[text]) & (end <= firsts[text + 1])
    start, end = start[inside], end[inside]
    return start, end, range_hashes(np.ascontiguousarray(lines).view(np.uint8), start * 8, end * 8)


def repeated_in(earlier: list[int], earlier_sizes: list[int], later: list[int], sizes: list[int], least_words: int) -> list[int]:
    """The lines of `later` to delete, so that no block of `least_words` words that `earlier` has is left.

    Alignment gives each line of `earlier` one partner at most and keeps to one order. Further copies and moved
    passages are then looked up in what is left, until it has none.
    """
    cut = np.zeros(len(later), dtype=bool)
    for start, end in aligned_blocks(earlier, later):
        if sum(sizes[start:end]) >= least_words:
            cut[start:end] = True
    runs = lambda x, n: short_runs(x, n, np.array([0, len(x)]), least_words)
    lines, words = np.array(later, dtype=np.int64), np.array(sizes, dtype=np.int64)
    held = runs(np.array(earlier, dtype=np.int64), np.array(earlier_sizes, dtype=np.int64))[2]
    while True:
        left = np.flatnonzero(~cut)
        starts, ends, codes = runs(lines[left], words[left])
        found = np.isin(codes, held)
        if not found.any():
            return np.flatnonzero(cut).tolist()
        for start, end in zip(starts[found], ends[found]):
            cut[left[start:end]] = True


def line_table(docs: DataFrame, least_words: int) -> DataFrame:
    """doc_id, the hashes of a text's lines in order, their numbers of words, and the hashes of its short runs."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch, "text"):
                _, _, n, codes, firsts = lines_of(rows.column("text"))
                starts, _, runs = short_runs(codes, n, firsts, least_words)
                order = np.argsort(starts, kind="stable")
                lists = lambda x, at: pa.ListArray.from_arrays(pa.array(at, pa.int32()), x)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "lines": lists(pa.array(codes.view(np.int64)), firsts),
                                       "sizes": lists(pa.array(n, pa.int32()), firsts),
                                       "runs": lists(pa.array(runs[order].view(np.int64)), np.searchsorted(starts[order], firsts))})

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.mapInArrow(hashed, "doc_id long, lines array<long>, sizes array<int>, runs array<long>")


def overlapping_pairs(lines: DataFrame) -> DataFrame:
    """Pairs (earlier, later) of documents that have a short run of lines in common.

    A run ties each later document to the first one that has it. However many documents share a run, it gives
    one pair for each of them, and every block that an earlier document has is found by its runs.
    """
    each = lines.select("doc_id", F.explode("runs").alias("run"))
    firsts = each.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).filter("earlier < last")
    return (left_join_skew_safe(each, firsts.drop("last"), ["run"]).filter("earlier < doc_id")
            .select("earlier", F.col("doc_id").alias("later")).distinct())


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id and the numbers of the lines to delete, for every document that has any."""
    table = written(line_table(docs, least_words), "lines")
    lines = table.drop("runs")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, cut = batch.slice(at, 256), []
                for pair in zip(*(rows.column(c).to_pylist() for c in ("before", "before_sizes", "lines", "sizes"))):
                    cut.append(repeated_in(*pair, least_words))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "cut": pa.array(cut, pa.list_(pa.int32()))})

    pairs = written(overlapping_pairs(table), "pairs")
    before = lines.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("before"), F.col("sizes").alias("before_sizes"))
    both = pairs.join(before, "earlier").join(lines.withColumnRenamed("doc_id", "later"), "later")
    found = both.select(F.col("later").alias("doc_id"), "before", "before_sizes", "lines", "sizes").mapInArrow(
        align, "doc_id long, cut array<int>")
    return (found.filter(F.size("cut") > 0).groupBy("doc_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut")))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, text without the repeated blocks, and removed_words, for every row.

    A block of lines of at least `least_words` words that a document has in common with an earlier one (a
    smaller doc_id), in the same order, is deleted from the later one. Every deleted line stays in the first
    document that has it. The rest of a text keeps its bytes. Null texts stay null; rows that repeat a doc_id
    are one document and don't change each other; an empty table gives no rows.
    """
    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch, "text"):
                texts, cuts = rows.column("text").to_pylist(), rows.column("cut").to_pylist()
                removed = np.zeros(len(texts), dtype=np.int64)
                some = [i for i, cut in enumerate(cuts) if cut and texts[i]]
                begin, _, sizes, _, firsts = lines_of(pa.array([texts[i] for i in some], pa.string()))
                at = 0
                for k, i in enumerate(some):
                    text = texts[i].encode()
                    own = slice(firsts[k], firsts[k + 1])
                    edges = [*(begin[own] - at).tolist(), len(text)]
                    drop = {c for c in cuts[i] if c < len(edges) - 1}
                    kept = [text[:edges[0]], *(text[a:b] for j, (a, b) in enumerate(zip(edges, edges[1:])) if j not in drop)]
                    removed[i], at = sizes[own][sorted(drop)].sum(), at + len(text)
                    texts[i] = b"".join(kept).decode()
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "text": pa.array(texts, pa.string()), "removed_words": removed})

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return slim.join(repeated_lines(slim, least_words), "doc_id", "left").select("doc_id", "text", "cut").mapInArrow(
        delete, "doc_id long, text string, removed_words long")
