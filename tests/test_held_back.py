"""Streams that hold messages back, compared with one look at all messages in order."""

import datetime as dt

import pytest

import brute_force as bf
from conveyor.streaming import jobs

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_without_repeats(spark, data_dir, folder):
    raw = bf.load(data_dir / folder, "shk_create_raw")
    last, want = {}, []
    for m in sorted(raw, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        before = last.get((m["topic"], m["value"]))
        if not m["value"] or before is None or m["timestamp"] - before > HOUR:
            want.append((m["topic"], m["partition"], m["offset"], m["value"], m["key"], m["timestampType"]))
        last[m["topic"], m["value"]] = m["timestamp"]
    got = jobs.distinct_topic_stream(spark, str(data_dir / folder))
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    rows = [(r.topic, r.partition, r.offset, r.value, r.key, r.timestampType) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(want, key=str) and len(rows) < len(raw)


def test_messages_wait_for_their_volume(spark, data_dir):
    folder = data_dir / "sf0.01"
    raw, begin = bf.load(folder, "shk_create_raw"), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # Volumes made up for this test: they arrive in the two weeks of the topic, those of every fifth product never.
    volumes = [r | {"arrived": begin + r["nm_id"] % 336 * HOUR + r["version"] * 7 * HOUR}
               for r in bf.load(folder, "nm_volume_versions") if r["nm_id"] % 5]
    by_product = {}
    for r in volumes:
        by_product.setdefault(r["nm_id"], []).append(r)
    want = []
    for m in raw:
        row = bf.stage(bf.decode(m["value"]))
        known = by_product.get(row["nm_id"], [])
        first = min((r["arrived"] for r in known), default=m["timestamp"] + 99 * HOUR)
        written = max(m["timestamp"], min(first, m["timestamp"] + 24 * HOUR))
        there = [(r["version"], r["loaded_at"], -1 if r["vol"] is None else r["vol"], r["vol"]) for r in known if r["arrived"] <= written]
        want.append((m["partition"], m["offset"], written, row["shk_id"], max(there)[3] if there else 0))
    made = spark.createDataFrame([(r["nm_id"], r["vol"], r["version"], r["loaded_at"], r["arrived"]) for r in volumes],
                                 "nm_id long, vol long, version int, loaded_at timestamp, arrived_at timestamp")
    topic = spark.read.parquet(f"{folder}/shk_create_raw.parquet")
    got = jobs.awaited_volume_stream(topic, made)
    rows = [(r.partition, r.offset, r.written_at.astimezone(dt.timezone.utc), r.shk_id, r.volume_sm) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert len({r[2] - m["timestamp"] for r, m in zip(sorted(rows), sorted(raw, key=lambda m: (m["partition"], m["offset"])))}) > 100
