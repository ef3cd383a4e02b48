"""Mix sources to target weights: min-cost flow from membership patterns to source quotas, then seeded documents."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyor.llm.common import words, written

BUCKETS = 4096


def source_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = (1, 2, 3),
                   most_repeats: int = 3) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, a null source last, get the `weights` in turn and share the total size by
    weight. A source stops at `most_repeats` times its size; what it can't take is shared by the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    open_sources = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = float(sum(sizes.values())), {}
    while open_sources:
        share = left / sum(open_sources.values())
        over = [s for s, w in open_sources.items() if share * w > most_repeats * sizes[s]]
        if not over:
            return targets | {s: share * w for s, w in open_sources.items()}
        for s in over:
            targets[s] = float(most_repeats * sizes[s])
            left -= targets[s]
            del open_sources[s]
    return targets


def route(patterns: Mapping[tuple, int], quotas: Mapping[str | None, int], most_repeats: int = 3) -> dict[tuple, int]:
    """Words to take from each membership pattern so that the quotas are met at the least cost of repetition.

    A pattern's words may count for any source it belongs to. The n-th reading of a pattern costs more than
    any earlier one. Flow is first made as large as one reading allows and then extended reading by reading;
    with such growing costs that gives a cheapest flow. There is one pattern per combination of sources.
    """
    flow: dict = defaultdict(lambda: defaultdict(int))
    members = defaultdict(list)
    for pattern in patterns:
        for source in set(pattern):
            members[source].append(pattern)
    taken, due = dict.fromkeys(patterns, 0), dict(quotas)
    for reading in range(1, most_repeats + 1):
        while True:
            # Breadth-first from sources with an open quota to a pattern with room, over reroutable flow.
            came = {("source", s): None for s in due if due[s] > 0}
            queue, end = deque(came), None
            while queue and end is None:
                kind, node = here = queue.popleft()
                if kind == "pattern" and taken[node] < reading * patterns[node]:
                    end = here
                elif kind == "pattern":
                    near = [("source", s) for s in set(node) if flow[s][node] > 0]
                else:
                    near = [("pattern", p) for p in members[node]]
                for x in near if end is None else ():
                    if x not in came:
                        came[x] = here
                        queue.append(x)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            amount = min([due[path[-1][1]], reading * patterns[end[1]] - taken[end[1]],
                          *(flow[b[1]][a[1]] for a, b in steps if a[0] == "pattern")])
            for a, b in steps:
                if a[0] == "source":
                    flow[a[1]][b[1]] += amount
                else:
                    flow[b[1]][a[1]] -= amount
            due[path[-1][1]] -= amount
            taken[end[1]] += amount
    return taken


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, seed: int = 23,
        sources: str = "source") -> DataFrame:
    """How often each document is read in the mix: doc_id, source, size, source_size, target and taken.

    `sources` names a column with a document's source, or with an array of them. `size` is the number of
    words, `taken` the words that the mix reads, repeats counted: whole readings of every document of a
    pattern, and one more of documents in a seeded order until the pattern's share is full, where the last
    one is read in part. A null source is a source of its own; null and empty texts have size 0 and are never
    taken; repeated rows count each; an empty table gives no rows. The same rows and seed give the same mix.
    For overlapping sources, `source` is the array, and source_size and target are its first source's.
    """
    column = F.col(sources)
    if not docs.schema[sources].dataType.typeName() == "array":
        column = F.array(column)
    slim = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.array_sort(column).alias("pattern"),
                               F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    rank = F.xxhash64("doc_id", F.lit(seed))
    slim = slim.withColumn("rank", rank).withColumn("bucket", F.pmod(rank, F.lit(BUCKETS)))

    # One row per membership pattern reaches the driver.
    patterns = {tuple(r["pattern"] or [None]): r["n"] for r in slim.groupBy("pattern").agg(F.sum("size").alias("n")).collect()}
    sizes: dict = defaultdict(int)
    for pattern, n in patterns.items():
        for source in set(pattern):
            sizes[source] += n
    targets = source_targets(sizes, weights, most_repeats)
    taken = route(patterns, {s: round(t) for s, t in targets.items()}, most_repeats)
    rows = [(list(p), sizes[p[0]], targets[p[0]], taken[p] // n if n else 0, taken[p] % n if n else 0)
            for p, n in patterns.items()]
    kind = slim.schema["pattern"].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(
        rows, f"pattern {kind}, source_size long, target double, readings long, rest long")

    # The words before a document in seeded order: those of earlier buckets, then those earlier in its bucket.
    # Buckets split a hot pattern over many tasks.
    earlier = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("pattern", "bucket").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (slim.groupBy("pattern", "bucket").agg(F.sum("size").alias("n"))
               .select("pattern", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    placed = (slim.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(buckets, ["pattern", "bucket"]).join(plan, "pattern"))
    more = F.least(F.col("size"), F.greatest(F.lit(0), F.col("rest") - F.col("before") - F.col("inside")))
    source = F.col("pattern") if docs.schema[sources].dataType.typeName() == "array" else F.get("pattern", F.lit(0))
    return placed.select("doc_id", source.alias("source"), "size", "source_size", "target",
                         (F.col("readings") * F.col("size") + more).alias("taken"))
