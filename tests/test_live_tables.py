"""Tables kept current by a stream, compared with one look at all messages."""

import datetime as dt
from collections import defaultdict

import pytest

import brute_force as bf
from conveyor.streaming import jobs

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    folder = str(data_dir / request.param)
    raw = bf.load(folder, "shk_create_raw")
    return folder, [(bf.decode(m["value"]), m) for m in raw]


def clean(payload, name):
    return max(bf.field(payload, name) or 0, 0)


def items_of(messages):
    """The distinct items of each warehouse and hour."""
    found = defaultdict(set)
    for payload, _ in messages:
        time = bf.shift(bf.field(payload, "dt")) or bf.EPOCH
        if clean(payload, "shk_id"):
            found[clean(payload, "wh_id"), time.replace(minute=0, second=0)].add((clean(payload, "shk_id"), clean(payload, "nm_id")))
    return found


def hourly(messages, volumes):
    rows = []
    for key, items in items_of(messages).items():
        found = [volumes.get(product) for _, product in items]
        rows.append((*key, len(items), found.count(None), sum(v for v in found if v is not None)))
    return sorted(rows)


def sessions(messages):
    work = defaultdict(list)
    for payload, _ in messages:
        if clean(payload, "employee_id") and (time := bf.shift(bf.field(payload, "dt"))):
            work[clean(payload, "employee_id")].append((time, clean(payload, "shk_id"), clean(payload, "place_id")))
    rows = []
    for employee, found in work.items():
        runs = []
        for message in sorted(found):
            if not runs or message[0] - runs[-1][-1][0] > HOUR:
                runs.append([])
            runs[-1].append(message)
        rows += [(employee, r[0][0], r[-1][0], len(r), len({m[1] for m in r} - {0}), len({m[2] for m in r} - {0})) for r in runs]
    return sorted(rows)


def test_hourly_volumes(spark, feed):
    folder, messages = feed
    volumes = bf.current_volumes(bf.load(folder, "nm_volume_versions"))
    assert sorted(map(tuple, jobs.hourly_volume_stream(spark, folder).collect())) == hourly(messages, volumes)


def test_work_sessions(spark, feed):
    folder, messages = feed
    assert sorted(map(tuple, jobs.work_session_stream(spark, folder).collect())) == sessions(messages)
