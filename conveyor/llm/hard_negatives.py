"""Hard negatives by segment summary filtering: bounds from segment means and deviations, then exact scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conveyor.llm.common import written

BLOCK_ROWS = 65_536
ANCHORS_AT_ONCE = 16_384
TILE_CELLS = 1 << 21
SEGMENTS = (8, 32)
NONE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Band:
    """A row is a hard negative of a positive if its score is `least` to `most` percent of the positive's."""

    least: int = 50
    most: int = 95


@dataclass
class Vectors:
    """Vectors of whole numbers with the summaries of their segments, ordered by id.

    For each number of segments, `means` holds the segments' means times the root of their length, and
    `deviations` the lengths of what the means leave. The inner product of two vectors then lies within the
    product of their deviations around the product of their means.
    """

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    means: list[np.ndarray] = field(default_factory=list)
    deviations: list[np.ndarray] = field(default_factory=list)

    def summarised(self) -> Vectors:
        for count in SEGMENTS:
            length = max(1, -(-self.rows.shape[1] // count))
            padded = np.pad(self.rows, ((0, 0), (0, -self.rows.shape[1] % length))).astype(np.float64)
            parts = padded.reshape(len(self.ids), -1, length)
            mean = parts.mean(axis=2)
            self.means.append(mean * np.sqrt(length))
            self.deviations.append(np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2)))
        return self

    def part(self, which) -> Vectors:
        return Vectors(self.ids[which], self.labels[which], self.rows[which],
                       [m[which] for m in self.means], [d[which] for d in self.deviations])


def vectors_of(table: pa.Table, width: int) -> Vectors:
    """The vectors of a table, ordered by id; shorter ones are filled up with zeros, a repeated id counts once."""
    ids = table.column("vec_id").to_numpy()
    column = table.column("vector").combine_chunks()
    sizes = np.asarray(pc.list_value_length(column), dtype=np.int64)
    rows = np.zeros((len(ids), width), dtype=np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    labels = table.column("label").to_numpy()
    order = np.lexsort((*rows.T[::-1], labels, ids))
    first = order[np.concatenate([[True], np.diff(ids[order]) != 0])] if len(ids) else order
    return Vectors(ids[first], labels[first], rows[first]).summarised()


def scores(anchors: Vectors, others: Vectors, wanted: np.ndarray) -> np.ndarray:
    """Exact scores of the wanted pairs, NONE elsewhere; where many pairs are wanted, one matrix product gives all."""
    found = np.full(wanted.shape, NONE, dtype=np.int64)
    largest = [float(np.abs(v.rows).max(initial=0)) for v in (anchors, others)]
    exact = largest[0] * largest[1] * anchors.rows.shape[1] < 2 ** 53
    if exact and np.count_nonzero(wanted) > 0.02 * wanted.size:
        every = anchors.rows.astype(np.float64) @ others.rows.astype(np.float64).T
        np.copyto(found, every.astype(np.int64), where=wanted)
        return found
    a, b = np.nonzero(wanted)
    for at in range(0, len(a), 1 << 16):
        part = slice(at, at + (1 << 16))
        found[a[part], b[part]] = (anchors.rows[a[part]] * others.rows[b[part]]).sum(axis=1)
    return found


def within(anchors: Vectors, others: Vectors, wanted: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The wanted pairs whose score may lie in [least, most] of their anchor, by ever shorter segments."""
    for level in range(len(SEGMENTS)):
        middle = anchors.means[level] @ others.means[level].T
        reach = anchors.deviations[level] @ others.deviations[level].T
        reach += 1 + 1e-9 * (np.abs(middle) + reach)  # rounding
        wanted = wanted & (middle + reach >= least[:, None]) & (middle - reach <= most[:, None])
    return wanted


def best(found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's `count` largest entries; of equal ones the first columns, NONE never."""
    if found.shape[1] > count:
        bar = np.partition(found, -count, axis=1)[:, -count]
        a, b = np.nonzero((found >= bar[:, None]) & (found != NONE))
    else:
        a, b = np.nonzero(found != NONE)
    order = np.lexsort((b, -found[a, b], a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    return a[rank < count], b[rank < count]


def nth_best(found: np.ndarray, count: int) -> np.ndarray:
    """Each row's entry number `count` by size, NONE if it has fewer."""
    if found.shape[1] < count:
        return np.full(len(found), NONE)
    return np.partition(found, -count, axis=1)[:, -count]


def tiles(anchors: Vectors, others: Vectors) -> Iterator[np.ndarray]:
    step = max(1, TILE_CELLS // max(1, len(others.ids)))
    for at in range(0, len(anchors.ids), step):
        yield np.arange(at, min(at + step, len(anchors.ids)))


def nearest_alike(anchors: Vectors, others: Vectors, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """anchor_id, vec_id and score of each anchor's `count` best rows of its label in a block."""
    for label in np.unique(anchors.labels):
        same = others.part(others.labels == label)
        ours = anchors.part(anchors.labels == label)
        for tile in tiles(ours, same):
            asked = ours.part(tile)
            wanted = asked.ids[:, None] != same.ids
            # The first rows, scored in full, give a bar that the bounds of all others are held against.
            bar = nth_best(scores(asked, same.part(slice(0, 512)), wanted[:, :512]), count)
            found = scores(asked, same, within(asked, same, wanted, bar, np.full(len(tile), np.inf)))
            a, b = best(found, count)
            yield asked.ids[a], same.ids[b], found[a, b]


def percent(score: np.ndarray, share: int, up: bool) -> np.ndarray:
    """score * share / 100, rounded up or down to a whole number."""
    return -(-score * share // 100) if up else score * share // 100


def below_positives(anchors: Vectors, others: Vectors, positives: np.ndarray, count: int,
                    band: Band) -> Iterator[tuple[np.ndarray, ...]]:
    """anchor_id, number of the positive, vec_id and score of the `count` best rows in each positive's band.

    `positives` has a row of scores per anchor, largest first, filled up with NONE.
    """
    real = positives != NONE
    least = np.where(real, percent(np.where(real, positives, 0), band.least, True), 1)
    most = np.where(real, percent(np.where(real, positives, 0), band.most, False), 0)
    for tile in tiles(anchors, others):
        asked, low, high = anchors.part(tile), least[tile], most[tile]
        wanted = asked.labels[:, None] != others.labels
        in_band = lambda found, k: np.where((found >= low[:, k, None]) & (found <= high[:, k, None]), found, NONE)
        first = scores(asked, others.part(slice(0, 512)), wanted[:, :512])
        bars = [np.maximum(nth_best(in_band(first, k), count), low[:, k]) for k in range(positives.shape[1])]
        lowest = np.min(np.where(real[tile], np.stack(bars, axis=1), np.iinfo(np.int64).max), axis=1)
        found = scores(asked, others, within(asked, others, wanted, lowest, high.max(axis=1)))
        for k in range(positives.shape[1]):
            eligible = in_band(found, k)
            a, b = best(eligible, count)
            yield asked.ids[a], np.full(len(a), k), others.ids[b], eligible[a, b]


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """vec_id, label and the vector's components times `scale`, rounded down; rows with a gap take no part."""
    usable = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return vectors.filter(F.col("label").isNotNull() & F.forall(column, usable)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, column: str = "embedding", scale: int = 256,
                   positives: int = 5, negatives: int = 3, band: Band = Band(), block: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and positive, the best rows of other labels whose score lies in the band under the positive's.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. `vectors` has vec_id,
    label and the vector in `column`; `is_anchor` is a condition on vec_id and picks the anchors. A score is the
    inner product of the vectors' whole components; equal scores are ordered by vec_id. An anchor's positives are
    its best `positives` other rows of its label.

    All anchors meet all rows, in blocks: no task holds more than `block` rows and ANCHORS_AT_ONCE anchors. Rows
    with a null label or vector, or a component that is null or not finite, take no part. Shorter vectors count
    as filled up with zeros, and a repeated vec_id as one row. An empty table gives no rows.
    """
    rows = written(whole_vectors(vectors, column, scale), "vectors")
    size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.count_if(is_anchor)).first()
    width = size[1] or 0
    blocks = max(-(-size[0] // block), rows.sparkSession.sparkContext.defaultParallelism)
    parts = max(1, -(-size[2] // ANCHORS_AT_ONCE))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["block", "part"]
    others = rows.withColumn("block", place(blocks)).withColumn("part", every(parts)).groupBy(*keys)
    anchors = rows.filter(is_anchor)

    def dealt(asked: DataFrame):
        # New names for the columns, as both sides of the cogroup come from one table.
        asked = asked.toDF(*asked.columns)
        return asked.withColumn("part", place(parts)).withColumn("block", every(blocks)).groupBy(*keys)

    def joined(found: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
        columns = list(zip(*found)) or [[]] * len(names)
        return pa.table({n: pa.array(np.concatenate(c) if c else [], pa.int64()) for n, c in zip(names, columns)})

    def alike(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = nearest_alike(vectors_of(asked, width), vectors_of(held, width), positives) if asked.num_rows and held.num_rows else []
        return joined(found, ["anchor_id", "positive_id", "positive_score"])

    def ranked(found: DataFrame, by: list[str], score: str, name: str, most: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), name)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    near = dealt(anchors).cogroup(others).applyInArrow(alike, "anchor_id long, positive_id long, positive_score long")
    chosen = written(ranked(near, ["anchor_id"], "positive_score", "positive_id", positives), "positives")

    def below(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            ours = vectors_of(asked, width)
            ids, at = asked.column("vec_id").to_numpy(), asked.column("scores").to_pylist()
            known = dict(zip(ids.tolist(), at))
            limits = np.full((len(ours.ids), positives), NONE)
            for i, vec_id in enumerate(ours.ids.tolist()):
                limits[i, : len(known[vec_id])] = known[vec_id]
            found = below_positives(ours, vectors_of(held, width), limits, negatives, band)
        return joined(found, ["anchor_id", "place", "negative_id", "negative_score"])

    listed = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.reverse(F.array_sort(F.collect_list("positive_score"))).alias("scores"))
    under = dealt(anchors.join(listed, "vec_id")).cogroup(others).applyInArrow(
        below, "anchor_id long, place long, negative_id long, negative_score long")
    taken = ranked(under, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    named = chosen.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), "positive_id", "positive_score")
    return taken.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
