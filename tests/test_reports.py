"""Topic reports and histories compared with a row-by-row statement of what they count."""

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest

import brute_force as bf
from conveyor import jobs, reports
from conveyor.schemas import MESSAGE_FIELDS

HOUR = dt.timedelta(hours=1)


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def _rows(df):
    return sorted((tuple(_utc(x) if isinstance(x, dt.datetime) else x for x in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    folder = str(data_dir / request.param)
    raw = bf.load(folder, "shk_create_raw")
    for m in raw:
        m["timestamp"], m["json"] = _utc(m["timestamp"]), bf.decode(m["value"])
        m["hour"] = m["timestamp"].replace(minute=0, second=0, microsecond=0)
    return folder, raw


def _clean(m, name):
    return max(bf.field(m["json"], name) or 0, 0)


def _repeats(raw):
    first, found = {}, {}
    for m in sorted(raw, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        if m["value"]:
            place = (m["topic"], m["partition"], m["offset"])
            known = first.setdefault((m["topic"], m["value"]), place)
            if known != place:
                found[place] = known[1:]
    return found


def test_event_delays(spark, feed):
    folder, raw = feed
    want = defaultdict(lambda: [0, 0, 0, 0, None, None])
    for m in raw:
        row, time = want[m["hour"]], bf.parse_time(bf.field(m["json"], "dt"))
        row[0] += 1
        if time is None:
            row[3] += 1
            continue
        for k, lag in ((1, m["timestamp"] - time), (2, time - m["timestamp"])):
            if lag > dt.timedelta(minutes=10):
                row[k] += 1
                row[k + 3] = max(row[k + 3] or 0, lag // dt.timedelta(seconds=1))
    assert _rows(reports.event_delays(spark, folder)) == sorted(((h, *r) for h, r in want.items()), key=str)


def test_volume_coverage(spark, feed):
    folder, raw = feed
    loads = {}
    for r in bf.load(folder, "nm_volume_versions"):
        loads[r["nm_id"]] = min(loads.get(r["nm_id"], dt.datetime.max), _utc(r["loaded_at"]))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for m in raw:
        row, product = want[m["hour"]], _clean(m, "nm_id")
        row[0] += 1
        row[1] += product == 0
        row[2] += product != 0 and product not in loads
        row[3] += product != 0 and loads.get(product, dt.datetime.min) > m["timestamp"]
    expected = [(h, *r, r[2] / (r[0] - r[1]) if r[0] > r[1] else None) for h, r in want.items()]
    assert _rows(reports.volume_coverage(spark, folder)) == sorted(expected, key=str)


def test_payload_repeats(spark, feed):
    folder, raw = feed
    want = [(*place, *first) for place, first in _repeats(raw).items()]
    assert _rows(reports.payload_repeats(spark, folder)) == sorted(want, key=str)


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_offset_gaps(spark, feed, block):
    folder, raw = feed
    want, last = [], {}
    for m in sorted(raw, key=lambda m: (m["topic"], m["partition"], m["offset"])):
        key = (m["topic"], m["partition"])
        if key in last and m["offset"] - last[key][0] > 1:
            offset, time = last[key]
            want.append((*key, offset + 1, m["offset"] - 1, m["offset"] - offset - 1, time, m["timestamp"]))
        last[key] = (m["offset"], m["timestamp"])
    assert _rows(reports.offset_gaps(spark, folder, block)) == sorted(want, key=str)


def test_office_hours(spark, feed):
    folder, raw = feed
    counts = Counter((_clean(m, "office_id"), m["hour"]) for m in raw)
    first, last = min(m["hour"] for m in raw), max(m["hour"] for m in raw)
    hours = [first + i * HOUR for i in range((last - first) // HOUR + 1)]
    expected = []
    for office in {office for office, _ in counts}:
        for time in range(24):
            same = {h: counts[office, h] for h in hours if h.hour == time}
            usual = float(median(same.values())) if same else 0
            spread = float(median(abs(n - usual) for n in same.values())) if same else 0
            expected += [(office, h, n, usual, spread, abs(n - usual) > 5 * max(spread, 1)) for h, n in same.items()]
    assert _rows(reports.office_hours(spark, folder)) == sorted(expected, key=str)


def test_repair_lists_lost_and_doubled_rows(spark, feed, tmp_path):
    folder, raw = feed
    right = jobs.enrich_backfill(spark, folder)
    copies = Counter(map(tuple, right.collect()))
    lost, doubled = sorted(copies, key=str)[:2]
    found = right.where(f"shk_id <> {lost[0]}").unionByName(right.where(f"shk_id = {doubled[0]}"))
    have = Counter(map(tuple, found.collect()))
    topic, volumes = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("shk_create_raw", "nm_volume_versions"))
    faults = reports.repair_destination(found, topic, volumes, f"{tmp_path}/right").collect()
    assert {tuple(r)[:20]: (r.expected, r.found) for r in faults} == {
        row: (copies[row], have[row]) for row in copies | have if copies[row] != have[row]}
    assert Counter(map(tuple, spark.read.parquet(f"{tmp_path}/right").collect())) == copies


def test_quarantine_splits_the_topic(spark, feed, tmp_path):
    folder, raw = feed
    kept = jobs.enrich_backfill_with_quarantine(spark, folder, f"{tmp_path}/rejected")
    rejected = {(r.partition, r.offset): (r.reason, r.value) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert rejected == {(m["partition"], m["offset"]): (bf.reason(m["value"]), m["value"]) for m in raw if bf.reason(m["value"])}
    assert kept.count() + len(rejected) == len(raw)
    assert sorted(r.shk_id for r in kept.collect()) == sorted(_clean(m, "shk_id") for m in raw if not bf.reason(m["value"]))


def _json_type(value):
    kinds = {type(None): "null", bool: "boolean", str: "string", list: "array", dict: "object"}
    return kinds.get(type(value), "number")


def test_field_types(spark, feed):
    folder, raw = feed
    seen = defaultdict(list)
    for m in raw:
        for name, value in (m["json"] or {}).items():
            seen[name, _json_type(value)].append(m["timestamp"])
    declared = {name for name, _ in MESSAGE_FIELDS}
    expected = [(name, kind, name in declared, len(times), min(times)) for (name, kind), times in seen.items()]
    expected += [(name, "absent", True, 0, None) for name in declared - {name for name, _ in seen}]
    assert _rows(reports.schema_drift(spark, folder)) == sorted(expected, key=str)


def test_field_types_of_odd_payloads(spark):
    # Payloads made up for this test: a repeated name, text after the object, a cut-off object, a nested value.
    payloads = [b'{"a":1,"a":"x"}', b'{"a":null} tail', b'{"a":1,"b":', b'{"b":{"c":[1]}}', b"[1]", b"", None]
    rows = [(HOUR * i + dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    topic = spark.createDataFrame(rows, "timestamp timestamp, value binary")
    found = {tuple(r)[:4] for r in reports.field_types(topic, ["a", "z"]).collect()}
    assert found == {("a", "string", True, 1), ("a", "null", True, 1), ("b", "object", False, 1), ("z", "absent", True, 0)}
