"""Stream runner, sinks and sources on small topics built here."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql.utils import StreamingQueryException

from conveyor.jobs import self_lookup_backfill
from conveyor.streaming.jobs import (await_end, current_volume_loader, message_counts_per_batch, self_lookup_stream_restart,
                                      topic_replay)
from conveyor.streaming.merge import current_table, start_volume_merge, volume_update_stream
from conveyor.schemas import SELF_LOOKUP_COLUMNS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _envelopes(spark, payloads, topic="t"):
    rows = [(None, None if p is None else bytearray(p), topic, i % 3, i, T0 + dt.timedelta(seconds=i), 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")


def _messages(n):
    # made-up barcode messages; every seventh payload is cut off
    out = []
    for i in range(n):
        p = json.dumps({"shk_id": 1000 + i, "nm_id": i % 4, "dt": "2026-03-02T10:00:00Z"}).encode()
        out.append(p[: len(p) // 2] if i % 7 == 0 else p)
    return out


def _dim(spark):
    rows = [(0, 10, 1, T0), (1, 11, 1, T0), (1, 12, 2, T0), (2, None, 1, T0)]
    return spark.createDataFrame(rows, "nm_id long, vol long, version int, loaded_at timestamp")


def _merge(spark, root, name, rows, table, **options):
    _dim(spark).limit(0).union(spark.createDataFrame(rows, _dim(spark).schema)).coalesce(1).write.parquet(f"{root}/{name}")
    await_end(start_volume_merge(volume_update_stream(spark, f"{root}/{name}"), table, f"{root}/checkpoint-{name}", **options))


@pytest.mark.parametrize("compact_after", [1, 100])
def test_volume_merge_keeps_newer_rows_under_a_new_checkpoint(spark, tmp_path, compact_after):
    table = f"{tmp_path}/table"
    assert current_table(spark, table).count() == 0
    _merge(spark, tmp_path, "first", [(1, 10, 1, T0), (2, 20, 5, T0)], table, compact_after=compact_after)
    _merge(spark, tmp_path, "second", [(1, 11, 2, T0), (2, 19, 4, T0), (3, None, 1, T0)], table, compact_after=compact_after)
    assert sorted((r.nm_id, r.vol) for r in current_table(spark, table).collect()) == [(1, 11), (2, 20), (3, None)]


def test_readers_start_from_the_last_compaction(spark, tmp_path):
    table = f"{tmp_path}/table"
    for i in range(3):
        _merge(spark, tmp_path, f"rows{i}", [(i, i, 1, T0)], table, compact_after=1)
    for old in (tmp_path / "table" / "parts").glob("generation=[012]/*.parquet"):
        old.with_name(f".{old.name}.crc").unlink()
        old.write_bytes(b"made up for the test, not a Parquet file")
    assert sorted(r.vol for r in current_table(spark, table).collect()) == [0, 1, 2]


def test_a_read_error_fails_the_compaction_and_keeps_the_table(spark, tmp_path):
    table = f"{tmp_path}/table"
    _merge(spark, tmp_path, "first", [(1, 10, 1, T0)], table)
    part = next((tmp_path / "table" / "parts").glob("generation=0/*.parquet"))
    good = part.read_bytes()
    part.with_name(f".{part.name}.crc").unlink()
    part.write_bytes(b"made up for the test, not a Parquet file")
    with pytest.raises(StreamingQueryException):
        _merge(spark, tmp_path, "second", [(2, 11, 2, T0)], table, compact_after=1)
    part.write_bytes(good)
    assert sorted(r.vol for r in current_table(spark, table).collect()) == [10, 11]


def test_stream_jobs_of_an_empty_topic_return_no_rows(spark, tmp_path, data_dir):
    from conveyor.streaming import jobs

    source = data_dir / "sf0.001"
    for name in ("shk_create_raw", "shk_test_raw"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{source}/nm_volume_versions.parquet").write.parquet(f"{tmp_path}/nm_volume_versions.parquet")
    for job in (jobs.enrich_stream, jobs.enrich_stream_restart, jobs.self_lookup_stream_restart):
        assert job(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_replay_delivers_every_envelope_unchanged(spark, data_dir, folder):
    columns = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    source = spark.read.parquet(str(data_dir / folder / "shk_create_raw.parquet")).select(*columns)
    got = topic_replay(spark, str(data_dir / folder), cap=200).select(*columns)
    assert got.count() == source.count()
    assert got.exceptAll(source).isEmpty()


def test_restarted_self_lookup_holds_each_message_once(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    whole = sorted(map(tuple, self_lookup_backfill(spark, folder).collect()))
    assert sorted(map(tuple, self_lookup_stream_restart(spark, folder).select(*SELF_LOOKUP_COLUMNS[:2]).collect())) == [
        row[:2] for row in whole]
    # In small batches a message finds one of its own batch: any that shares its barcode id.
    sizes = {}
    for shk_id, chrt_id, *_ in whole:
        sizes.setdefault(shk_id, set()).add(chrt_id)
    small = list(map(tuple, self_lookup_stream_restart(spark, folder, cap=100, stop_after=1).collect()))
    assert sorted(row[:2] for row in small) == [row[:2] for row in whole]
    assert all(row[2] == row[0] and row[3] in sizes[row[0]] for row in small)


def test_an_unchanged_dimension_is_collapsed_once(spark, tmp_path):
    path = f"{tmp_path}/volumes"
    _dim(spark).coalesce(1).write.parquet(path)
    load = current_volume_loader(spark, path)
    first = load()
    assert sorted((r.nm_id, r.vol) for r in first.collect()) == [(0, 10), (1, 12), (2, None)]
    assert load().inputFiles() == first.inputFiles()
    _dim(spark).where("nm_id = 2").selectExpr("nm_id", "7L AS vol", "2 AS version", "loaded_at").write.mode("append").parquet(path)
    assert sorted((r.nm_id, r.vol) for r in load().collect()) == [(0, 10), (1, 12), (2, 7)]
