"""The Spark jobs over the real feed tables, compared with the row-by-row statement of the rules."""

import datetime as dt

import pytest

import brute_force as bf
from conveyor import jobs
from conveyor.operators.conform import StagingRangeError
from conveyor.schemas import ENTRY_TAG, KEPT_FIELDS, STAGING_NAMES

FOLDERS = ["sf0.01", "odd"]


def _msets(rows):
    return sorted(tuple(r) for r in rows)


def _utc_naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=FOLDERS)
def feed(request, data_dir):
    folder = str(data_dir / request.param)
    return folder, bf.load(folder, "shk_create_raw"), bf.load(folder, "nm_volume_versions")


def test_enrich_backfill_matches(spark, feed):
    folder, raw, dim = feed
    vols = bf.current_volumes(dim)
    expected = []
    for m in raw:
        row = bf.stage(bf.decode(m["value"]))
        vol = vols[row["nm_id"]] if row["nm_id"] in vols else 0
        expected.append(tuple(row[c] for c in STAGING_NAMES) + (vol, ENTRY_TAG))
    got = jobs.enrich_backfill(spark, folder).collect()
    assert len(got) == len(raw)
    assert _msets(got) == sorted(expected)


def test_point_in_time_matches(spark, feed):
    folder, raw, dim = feed
    expected = []
    for m in raw:
        row = bf.stage(bf.decode(m["value"]))
        ts = m["timestamp"]
        cands = [r for r in dim if r["nm_id"] == row["nm_id"]]
        vols = bf.current_volumes(cands, as_of=ts)
        expected.append((row["shk_id"], row["nm_id"], vols.get(row["nm_id"], 0)))
    got = jobs.enrich_backfill_point_in_time(spark, folder).select("shk_id", "nm_id", "volume_sm").collect()
    assert _msets(got) == sorted(expected)


def test_bad_message_report_matches(spark, feed):
    folder, raw, _ = feed
    expected = sorted((m["partition"], m["offset"], bf.reason(m["value"])) for m in raw if bf.reason(m["value"]))
    got = _msets(jobs.rejected_messages(spark, folder).collect())
    assert got == expected


def test_event_time_matches(spark, feed):
    folder, raw, _ = feed
    expected = sorted((m["partition"], m["offset"], bf.parse_time(bf.field(bf.decode(m["value"]), "dt"))
                       ) for m in raw)
    got = _msets(jobs.event_time_utc(spark, folder).select("partition", "offset", "dt_utc").collect())
    assert got == expected


def test_range_violations_match(spark, feed):
    folder, raw, _ = feed
    expected = []
    for m in raw:
        obj = bf.decode(m["value"])
        for c in ("shk_id", "chrt_id", "nm_id", "employee_id", "place_id", "tare", "gi_id", "supplier_id", "invdet_id"):
            v = bf.field(obj, c)
            if v is not None and (v < 0 or (c == "supplier_id" and v > 4294967295)):
                expected.append((m["partition"], m["offset"], c, v))
    assert _msets(jobs.unsigned_range_violations(spark, folder).collect()) == sorted(expected)


def test_self_lookup_backfill_matches(spark, data_dir):
    folder = str(data_dir / "odd")
    raw = bf.load(folder, "shk_test_raw")

    def clean(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and 0 <= v < 2**63 else 0

    msgs = []
    for m in raw:
        obj = bf.decode(m["value"]) or {}
        msgs.append((m["partition"], m["offset"], clean(obj.get("shk_id")), clean(obj.get("chrt_id"))))
    first = {}
    for p, o, s, c in sorted(msgs):
        first.setdefault(s, c)
    expected = sorted((s, c, s, first[s], ENTRY_TAG) for _, _, s, c in msgs)
    assert _msets(jobs.self_lookup_backfill(spark, folder).collect()) == expected


def test_latest_volume_idempotent_on_real_table(spark, data_dir):
    from conveyor.plans.full_job import current_volumes
    once = jobs.current_volume_per_product(spark, str(data_dir / "odd"))
    assert _msets(current_volumes(once).collect()) == _msets(once.collect())


def test_volumes_of_named_products_match(spark, feed):
    folder, raw, dim = feed
    named = {bf.stage(bf.decode(m["value"]))["nm_id"] for m in raw}
    expected = [(r["nm_id"], r["vol"], r["version"], _utc_naive(r["loaded_at"])) for r in dim if r["nm_id"] in named]
    got = [(r.nm_id, r.vol, r.version, _utc_naive(r.loaded_at)) for r in jobs.volumes_of_named_products(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_projected_fields_match(spark, feed):
    folder, raw, _ = feed
    expected = [(m["partition"], m["offset"], *(bf.field(bf.decode(m["value"]), c) for c in KEPT_FIELDS)) for m in raw]
    assert sorted(map(tuple, jobs.projected_fields(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_null_misses_match(spark, feed):
    folder, raw, dim = feed
    vols = bf.current_volumes(dim)
    expected = [(r["shk_id"], r["nm_id"], vols.get(r["nm_id"])) for r in (bf.stage(bf.decode(m["value"])) for m in raw)]
    got = jobs.enrich_backfill_null_misses(spark, folder).select("shk_id", "nm_id", "volume_sm").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_strict_backfill_names_a_column(spark, feed):
    with pytest.raises(StagingRangeError, match="column [a-z_]+ is outside"):
        jobs.enrich_backfill_strict(spark, feed[0])
