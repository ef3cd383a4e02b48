"""Barcode histories compared with a row-by-row statement of what they hold."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

import brute_force as bf
from conveyor import barcodes
from conveyor.schemas import MESSAGE_FIELDS

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    """The folder, and each barcode's messages in order: time, order and payload, repeats left out."""
    folder = str(data_dir / request.param)
    known, messages = set(), defaultdict(list)
    utc = lambda t: t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    for m in sorted(bf.load(folder, "shk_create_raw"), key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        place = (m["topic"], m["partition"], m["offset"])
        if m["value"] and (m["topic"], m["value"]) in known - {place}:
            continue
        known.add((m["topic"], m["value"]))
        payload = bf.decode(m["value"])
        if (bf.field(payload, "shk_id") or 0) > 0:
            time = bf.parse_time(bf.field(payload, "dt")) or utc(m["timestamp"])
            messages[payload["shk_id"]].append(((time, m["timestamp"], *place), payload))
    return folder, {barcode: sorted(rows, key=lambda r: r[0]) for barcode, rows in messages.items()}


def states(rows):
    return [(state, list(run)) for state, run in groupby(rows, key=lambda r: bf.field(r[1], "state_id") or "")]


def test_state_history(spark, feed):
    folder, messages = feed
    want = []
    for barcode, rows in messages.items():
        runs = states(rows)
        starts = [(run[0][0][0] + 3 * HOUR).replace(microsecond=0) for _, run in runs] + [None]
        want += [(barcode, i + 1, state, starts[i], starts[i + 1], len(run)) for i, (state, run) in enumerate(runs)]
    assert sorted(map(tuple, barcodes.state_history(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_last_known_values(spark, feed):
    folder, messages = feed
    want = []
    for barcode, rows in messages.items():
        record = {"shk_id": barcode}
        for _, payload in rows:
            record |= {n: v for n, _ in MESSAGE_FIELDS if (v := bf.field(payload, n)) is not None}
        want.append((*(record.get(n) for n, _ in MESSAGE_FIELDS), rows[-1][0][0]))
    assert sorted(map(tuple, barcodes.last_known_values(spark, folder).collect()), key=str) == sorted(want, key=str)


def patterns_of(path):
    return {c for n in (2, 3, 4) for c in combinations(path, n)}


def test_state_paths(spark, feed, tmp_path):
    folder, messages = feed
    paths = {b: tuple(s for s, _ in states(rows)) for b, rows in messages.items()}
    paths = {b: p for b, p in paths.items() if len(p) > 1}
    counts = Counter(c for p in paths.values() for c in patterns_of(p))
    want = {c: (n, n / len(paths)) for c, n in counts.items() if n / len(paths) >= 0.01}
    got = barcodes.state_paths(spark, folder, f"{tmp_path}/others").collect()
    assert {tuple(r.pattern): (r.barcodes, r.share) for r in got} == want and len(got) == len(want)
    others = {r.shk_id: tuple(r.path) for r in spark.read.parquet(f"{tmp_path}/others").collect()}
    assert others == {b: p for b, p in paths.items() if not patterns_of(p) & want.keys()}


def test_frequent_paths_with_gaps_and_repeats(spark):
    # Paths made up for this test: a state that returns, one that only fits once, and a rare one.
    made = ["ABAB", "AXB", "ABC", "BA", "ZY"]
    paths = spark.createDataFrame([(i, list(p)) for i, p in enumerate(made)], "shk_id long, path array<string>")
    patterns, others = barcodes.frequent_paths(paths, least_share=0.4)
    assert {"".join(r.pattern): r.barcodes for r in patterns.collect()} == {"AB": 3, "BA": 2}
    assert [r.shk_id for r in others.collect()] == [4]
    patterns, others = barcodes.frequent_paths(paths.limit(0))
    assert patterns.count() == others.count() == 0


# --- carriers ---------------------------------------------------------------------------------------------

def stays(messages):
    """Each item's carriers after every time at which a message came."""
    inside = [{}, {}, {}]
    rows, open_stays = [], {}
    for time, group in groupby(messages, key=lambda m: m[0]):
        for _, item, *carriers in group:
            for level, (inner, outer) in enumerate(zip([item, *carriers], carriers)):
                if inner is not None and outer is not None:
                    inside[level][inner] = outer
        for item in inside[0]:
            carrier = item
            for level, kind in enumerate(barcodes.CARRIERS):
                carrier = inside[level].get(carrier)
                since = open_stays.get((item, kind))
                if since and since[0] != carrier:
                    rows.append((item, kind, *since, time))
                    since = None
                    del open_stays[item, kind]
                if carrier is not None and not since:
                    open_stays[item, kind] = (carrier, time)
    return sorted([*rows, *((*key, *since, None) for key, since in open_stays.items())], key=str)


@pytest.mark.parametrize("seed", range(3))
def test_carrier_stays(spark, seed):
    import random

    draw = random.Random(seed)
    some = lambda n: draw.choice([None, *range(n)])
    # Made-up messages over four days, many at the same time.
    rows = [(draw.randrange(60) * 5_760_000_000, i, draw.randrange(1, 9), some(5), some(4), some(3)) for i in range(400)]
    made = spark.createDataFrame(rows, "time long, n int, shk_id long, box_id long, pallet_id long, container_id long")
    found = barcodes.carrier_stays(made.selectExpr("*", "struct(time, n) AS at")).collect()
    shown = lambda t: None if t is None else bf.EPOCH + dt.timedelta(microseconds=t)
    want = [(item, kind, carrier, shown(a), shown(b)) for item, kind, carrier, a, b in stays([(r[0], *r[2:]) for r in sorted(rows)])]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
