"""What happened to each barcode: its states, its usual paths, its carriers and its last known values.

All of it comes from the messages that name a barcode, without repeated payloads, in the order of their times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conveyor.functions.clean import in_range_or_default
from conveyor.functions.time import micros_to_ntz, parse_iso_micros
from conveyor.operators.decode import decode_messages
from conveyor.plans import full_job
from conveyor.reports import PLACE, SECOND, repeated_payloads
from conveyor.schemas import MESSAGE_FIELDS
from conveyor.sources.tables import read_table, spread
from conveyor.streaming.runner import stored, work_folder

DAY = 86_400 * SECOND
CARRIERS = ("box", "pallet", "container")
FOREVER = 2**63 - 1


def barcode_messages(topic: DataFrame, names: Sequence[str]) -> DataFrame:
    """shk_id, the fields `names`, and `at` (time first), by which a barcode's messages are in order.

    A message's time is its event time in microseconds, or the broker's if that can't be read.
    """
    fields = list(dict.fromkeys(["shk_id", "dt", *names]))
    decoded = decode_messages(spread(topic), MESSAGE_FIELDS, fields, [*PLACE, "timestamp"])
    time = F.coalesce(parse_iso_micros("dt"), F.unix_micros("timestamp")).alias("time")
    return decoded.join(repeated_payloads(topic), list(PLACE), "left_anti").select(
        in_range_or_default("shk_id", 0, None, 0).cast("bigint").alias("shk_id"), *(n for n in names if n != "shk_id"),
        F.struct(time, "timestamp", *PLACE).alias("at")).where("shk_id <> 0")


def periods(rows: DataFrame, key: str, value: str) -> DataFrame:
    """key, period, value, at and messages: the runs of equal `value` of each key in the order of `at`.

    Rows are put in order within a day first, and the runs of the days are then joined. So a key with very many
    rows is spread over its days.
    """
    def runs(part: DataFrame, within: list[str]) -> DataFrame:
        ordered = Window.partitionBy(*within).orderBy("at")
        opens = F.when(F.lag(value).over(ordered).eqNullSafe(F.col(value)) & (F.row_number().over(ordered) > 1), 0).otherwise(1)
        return part.withColumn("opens", opens).withColumn("period", F.sum("opens").over(ordered).cast("int")).groupBy(
            *within, "period").agg(F.min(value).alias(value), F.min("at").alias("at"), F.sum("messages").alias("messages"))

    days = rows.withColumns({"day": F.floor(F.col("at.time") / DAY), "messages": F.lit(1).cast("bigint")})
    return runs(runs(days, [key, "day"]).drop("day", "period"), [key])


def state_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods of each barcode: its state, from when until when, and how many messages reported it."""
    messages = barcode_messages(read_table(spark, folder, "shk_create_raw"), ["state_id"])
    found = periods(messages.withColumn("state_id", F.coalesce("state_id", F.lit(""))), "shk_id", "state_id")
    shifted = F.col("at.time") + full_job.EVENT_TIME_SHIFT_HOURS * 3600 * SECOND
    shown = found.withColumn("valid_from", micros_to_ntz(shifted - F.pmod(shifted, F.lit(SECOND))))
    until = F.lead("valid_from").over(Window.partitionBy("shk_id").orderBy("period"))
    return shown.select("shk_id", "period", "state_id", "valid_from", until.alias("valid_to"), "messages")


def last_known_values(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of each barcode: every field's value in the last message that has one."""
    names = [name for name, _ in MESSAGE_FIELDS if name != "shk_id"]
    messages = barcode_messages(read_table(spark, folder, "shk_create_raw"), names)
    latest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("at"))).alias(name) for name in names]
    return messages.groupBy("shk_id").agg(*latest, F.max("at.time").alias("time")).select(
        "shk_id", *names, micros_to_ntz(F.col("time")).alias("updated_at"))


# --- usual paths --------------------------------------------------------------------------------------------

def frequent_paths(paths: DataFrame, least_share: float = 0.01, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Patterns (pattern, barcodes, share) that many of `paths` (shk_id, path) follow, and the paths that follow none.

    A path follows a pattern if it holds its states in this order, with others in between or not. Equal paths are
    counted together. Patterns grow state by state, each from where it first fits into the path, and only those
    that are frequent grow on, since no longer one can be more frequent.
    """
    kinds = stored(paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")), "paths")
    total = kinds.agg(F.sum("n")).first()[0] or 0
    grown = kinds.select("path", "n", F.array().cast("array<string>").alias("pattern"), F.col("path").alias("rest"))
    found, followed = [], None
    for length in range(1, longest + 1):
        longer = grown.withColumn("next", F.explode(F.array_distinct("rest"))).select(
            "path", "n", F.array_append("pattern", F.col("next")).alias("pattern"),
            F.expr("slice(rest, array_position(rest, next) + 1, size(rest))").alias("rest"))
        counts = longer.groupBy("pattern").agg(F.sum("n").alias("barcodes")).withColumn(
            "share", F.col("barcodes") / F.lit(total)).where(F.col("share") >= least_share)
        frequent = stored(counts, f"patterns-{length}")
        grown = longer.join(frequent, "pattern", "left_semi")
        if length > 1:
            found.append(frequent)
        if length == 2:
            followed = grown.select("path").distinct()
    patterns = found[0]
    for more in found[1:]:
        patterns = patterns.unionByName(more)
    return patterns, paths.join(followed, "path", "left_anti").select("shk_id", "path")


def state_paths(spark: SparkSession, folder: str, others_path: str | None = None) -> DataFrame:
    """The usual sequences of states. Barcodes that follow none are written to `others_path`, or to a work folder."""
    states = state_history(spark, folder).groupBy("shk_id").agg(
        F.array_sort(F.collect_list(F.struct("period", "state_id"))).alias("states")).where(F.size("states") > 1)
    paths = stored(states.select("shk_id", F.col("states.state_id").alias("path")), "barcode-paths")
    patterns, others = frequent_paths(paths)
    others.write.parquet(others_path or work_folder(spark, "unusual-paths"))
    return patterns


# --- carriers -----------------------------------------------------------------------------------------------

def _joined_stays(stays: DataFrame) -> DataFrame:
    """Stays (shk_id, carrier_id, since, until) with those joined that follow each other in one carrier without a gap."""
    ordered = Window.partitionBy("shk_id").orderBy("since")
    goes_on = (F.lag("carrier_id").over(ordered) == F.col("carrier_id")) & (F.lag("until").over(ordered) == F.col("since"))
    numbered = stays.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("number", F.sum("opens").over(ordered))
    return numbered.groupBy("shk_id", "carrier_id", "number").agg(
        F.min("since").alias("since"), F.max("until").alias("until")).drop("number")


def placements(messages: DataFrame, inner: str, outer: str) -> DataFrame:
    """inner, outer, since and until: what each inner carrier or item was in; until is `FOREVER` if it still is."""
    named = messages.where(F.col(inner).isNotNull() & F.col(outer).isNotNull()).select(inner, outer, "at")
    until = F.coalesce(F.lead("at.time").over(Window.partitionBy(inner).orderBy("period")), F.lit(FOREVER))
    return periods(named, inner, outer).select(inner, outer, F.col("at.time").alias("since"), until.alias("until")).where("since < until")

def carrier_stays(messages: DataFrame) -> DataFrame:
    """In which box, pallet and container each item was, from when until when.

    `messages` has shk_id, at, and box_id, pallet_id and container_id, null where not known. A message puts its
    item into its box, that box onto its pallet and that pallet into its container. An item is on a pallet while
    its box is: each of its stays in a box is joined with the box's stays on pallets that overlap it, and so on up.
    """
    held = _joined_stays(placements(messages, "shk_id", "box_id").withColumnRenamed("box_id", "carrier_id"))
    levels = [held.withColumn("carrier_type", F.lit(CARRIERS[0]))]
    for inner, outer in zip(CARRIERS, CARRIERS[1:]):
        moves = placements(messages, f"{inner}_id", f"{outer}_id").toDF("carrier_id", "next_id", "moved", "left")
        overlap = (F.col("moved") < F.col("until")) & (F.col("since") < F.col("left"))
        both = held.alias("held").join(moves.alias("moves"), (F.col("held.carrier_id") == F.col("moves.carrier_id")) & overlap)
        held = _joined_stays(both.select("shk_id", F.col("next_id").alias("carrier_id"), F.greatest("since", "moved").alias("since"),
                                         F.least("until", "left").alias("until")))
        levels.append(held.withColumn("carrier_type", F.lit(outer)))
    stays = levels[0].unionByName(levels[1]).unionByName(levels[2])
    shown: Column = F.when(F.col("until") < FOREVER, micros_to_ntz(F.col("until")))
    return stays.select("shk_id", "carrier_type", "carrier_id", micros_to_ntz(F.col("since")).alias("valid_from"), shown.alias("valid_to"))
