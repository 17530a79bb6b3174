"""Unique-visitor counting: the golden case, windows, lookups and sketches."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from probewise import schemas
from probewise.functions.timefmt import local_to_epoch_ms, window_start
from probewise.operators import changes, counting, dimension
from probewise.plans import changes as change_plans
from probewise.plans import uv
from probewise.sources import files
from tests.helpers import DETAIL_TOPIC, bag, change_log, record, sighting, write_tables

OWNER_ROWS = [(1, "p1", "A", None, None), (2, "p2", "X", None, None), (3, "p2", "A", None, None), (4, "p3", "B", None, None)]

# Made-up sightings covering window edges, repeats, unknown probes, case, NULL
# devices, an update, another table, and a late sentinel.
GOLDEN = [
    (1, DETAIL_TOPIC, record(sighting(1, "p1", "d1", 1000))),
    (2, DETAIL_TOPIC, record(sighting(2, "p1", "d1", 1200))),
    (3, DETAIL_TOPIC, record(sighting(3, "p2", "d1", 1300))),
    (4, DETAIL_TOPIC, record(sighting(4, "p2", "d2", 1400))),
    (5, DETAIL_TOPIC, record(sighting(5, "p3", "d1", 1500))),
    (6, DETAIL_TOPIC, record(sighting(6, "p9", "d3", 1600))),
    (7, DETAIL_TOPIC, record(sighting(7, "P1", "d4", 1650))),
    (8, DETAIL_TOPIC, record(sighting(8, "p1", None, 1700))),
    (9, DETAIL_TOPIC, record(sighting(4, "p2", "d5", 1800), op="u", before=sighting(4, "p2", "d2", 1400))),
    (10, "s.footfall.other", record(sighting(10, "p1", "d6", 1850))),
    (11, DETAIL_TOPIC, record(sighting(11, "p3", "d2", 1999))),
    (12, DETAIL_TOPIC, record(sighting(12, "p1", "d1", 2000))),
    (13, DETAIL_TOPIC, record(sighting(13, "p1", "d9", 9000))),
]
GOLDEN_RESULT = [
    ("A", 4, 1000, 2000),
    ("B", 2, 1000, 2000),
    ("000", 2, 1000, 2000),
    ("A", 1, 2000, 3000),
    ("A", 1, 9000, 10000),
]


def golden_tables(spark, folder):
    owner = spark.createDataFrame(OWNER_ROWS, schemas.PROBE_OWNER)
    log = change_log(spark, GOLDEN + [(12, DETAIL_TOPIC, GOLDEN[11][2])])  # one replayed record
    return write_tables(spark, folder, change_log=log, probe_owner=owner)


def test_golden_case(spark, scratch):
    folder = golden_tables(spark, f"{scratch}/tables")
    got = uv.uv_by_project_second(spark, folder).collect()
    assert bag(got) == bag(GOLDEN_RESULT)


def test_report_lines(spark, scratch):
    folder = golden_tables(spark, f"{scratch}/tables")
    lines = {r["line"] for r in uv.uv_report_lines(spark, folder).collect()}
    assert "UvCount{mmac='A', total=4, startTime=1000, endTime=2000}" in lines
    assert "UvCount{mmac='000', total=2, startTime=1000, endTime=2000}" in lines
    assert len(lines) == 5


def test_lookup_null_keys_and_null_projects(spark):
    owner = spark.createDataFrame(
        [(1, None, "N", None, None), (2, "p4", None, None, None), (3, "p5", "E", None, None), (4, "p5", None, None, None)],
        schemas.PROBE_OWNER,
    )
    snap = dimension.dim_snapshot(owner)
    rows = spark.createDataFrame(
        [(1, None), (2, "p4"), (3, "p5"), (4, "p6"), (5, "P4")], "seq long, mmac string"
    )
    got = {r["seq"]: (r["proid"], r["matched"]) for r in dimension.lookup_default(rows, snap, 3).collect()}
    assert got == {1: ("N", True), 2: (None, True), 3: (None, True), 4: ("000", False), 5: ("000", False)}
    # Duplicate owner rows never multiply sightings.
    assert dimension.lookup_default(rows, snap).count() == rows.count()




def test_window_start_examples(spark):
    df = spark.createDataFrame([(999,), (1000,), (2999,), (3000,), (-1,)], "t long")
    got = [r[0] for r in df.select(window_start(F.col("t"), 2000, 1000)).collect()]
    assert got == [-1000, 1000, 1000, 3000, -1000]
    got1 = [r[0] for r in df.select(window_start(F.col("t"), 1000)).collect()]
    assert got1 == [0, 1000, 2000, 3000, -1000]


def test_local_time_to_utc_ignores_session_zone(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 8, 0, 0),), (None,)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(local_to_epoch_ms(F.col("t"))).collect()]
            assert got == [1704067200000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_distinct_counts_null_once_and_ignore_replays(spark):
    rows = spark.createDataFrame(
        [("A", "d1", 1000), ("A", "d1", 1500), ("A", None, 1600), ("A", None, 1700), ("A", "", 1800), ("A", "d1 ", 1900), (None, "x", 1000)],
        "proid string, mac string, dtime long",
    )
    got = bag(counting.distinct_per_window(rows, "proid").collect())
    assert got == bag([("A", 4, 1000, 2000), (None, 1, 1000, 2000)])


def test_approx_matches_groups_and_stays_close(spark):
    rnd = random.Random(7)
    data = []
    for w in range(40):
        n = rnd.choice([1, 3, 50, 400, 3000])
        for i in range(n):
            data.append(("P%d" % (w % 4), "dev-%d" % rnd.randrange(n * 2), w * 1000 + rnd.randrange(1000)))
        data.append(("P%d" % (w % 4), None, w * 1000))
        data.append(("P%d" % (w % 4), "", w * 1000 + 1))  # an empty device id is a device
    rows = spark.createDataFrame(data, "proid string, mac string, dtime long")
    exact = {(r["proid"], r["start_time"]): r["total"] for r in counting.distinct_per_window(rows, "proid").collect()}
    approx = {(r["proid"], r["start_time"]): r["total_approx"] for r in counting.approx_distinct_per_window(rows, "proid").collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert all(approx[k] >= 1 for k in approx)
    assert max(errors) <= 0.30
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    small = [k for k in exact if exact[k] <= 100]
    assert small and all(approx[k] == exact[k] for k in small)


def test_sighting_counts_are_at_least_devices(spark, scratch):
    folder = golden_tables(spark, f"{scratch}/tables")
    rows = changes.sighting_rows(spark.read.schema(schemas.CHANGE_LOG).parquet(f"{folder}/change_log.parquet"))
    devices = {(r["mmac"], r["start_time"]): r["total"] for r in counting.distinct_per_window(rows, "mmac").collect()}
    sightings = {(r["mmac"], r["start_time"]): r["sightings"] for r in counting.distinct_rows_per_window(rows, "mmac").collect()}
    assert set(devices) == set(sightings)
    assert all(sightings[k] >= devices[k] for k in devices)
    assert sightings[("p1", 2000)] == 1  # the replayed record counts once


def test_hourly_rollup_of_second_sketches_is_close_to_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {(r["proid"], r["start_time"]): r["total_approx"] for r in uv.uv_by_project_hour_sketch(spark, folder).collect()}
    exact_df = uv.uv_by_project_second(spark, folder, window_ms=3_600_000)
    exact = {(r["proid"], r["start_time"]): r["total"] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert all(r["end_time"] - r["start_time"] == 3_600_000 for r in uv.uv_by_project_hour_sketch(spark, folder).collect())


def test_snapshot_is_frozen_for_the_run(spark, scratch):
    owner_path = f"{scratch}/owner"
    spark.createDataFrame([(1, "p1", "A", None, None)], schemas.PROBE_OWNER).write.parquet(owner_path)
    snap = uv.Snapshot(spark, spark.read.schema(schemas.PROBE_OWNER).parquet(owner_path), f"{scratch}/snap")
    # The owner table changes while the job runs.
    spark.createDataFrame([(2, "p1", "B", None, None)], schemas.PROBE_OWNER).write.mode("append").parquet(owner_path)
    assert [tuple(r) for r in snap.df.collect()] == [("p1", "A")]
    assert (snap.rows, snap.bytes) == (1, 3)


def test_replaying_the_whole_log_changes_no_count(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    log = spark.read.schema(schemas.CHANGE_LOG).parquet(f"{folder}/change_log.parquet")
    owner = spark.read.schema(schemas.PROBE_OWNER).parquet(f"{folder}/probe_owner.parquet")
    doubled = write_tables(spark, f"{scratch}/doubled", change_log=log.unionByName(log), probe_owner=owner)
    once = uv.uv_by_project_second(spark, folder).collect()
    twice = uv.uv_by_project_second(spark, doubled).collect()
    assert bag(once) == bag(twice)


def test_quarantine_agrees_with_the_reject_summary(spark, data_root, scratch, monkeypatch):
    """An owner without a project is made up for the busiest probe."""
    log = files.read_change_log(spark, f"{data_root}/sf0.001")
    busiest = changes.sighting_rows(log).groupBy("mmac").count().orderBy(F.desc("count")).first().mmac
    owner = spark.createDataFrame([(1, busiest, None, None, None)], schemas.PROBE_OWNER)
    tables = write_tables(spark, f"{scratch}/tables", change_log=log, probe_owner=owner)
    monkeypatch.setattr(uv, "run_folder", lambda spark, job: f"{scratch}/run")
    uv.uv_by_project_second(spark, tables)
    typed = spark.read.parquet(f"{scratch}/run/typed").filter("reject_reason IS NOT NULL").select("topic", "reject_reason")
    kept = typed.unionByName(spark.read.parquet(f"{scratch}/run/quarantine_project").select("topic", "reject_reason"))
    summary = {(r.topic, r.reject_reason): r.records for r in change_plans.reject_summary(spark, tables).collect()}
    assert "null_project" in {reason for _, reason in summary}
    assert {(r.topic, r.reject_reason): r["count"] for r in kept.groupBy("topic", "reject_reason").count().collect()} == summary


def test_times_at_the_ends_of_64_bits_are_counted(spark):
    """A window bound that no 64-bit number can hold is NULL."""
    most, least = 2**63 - 1, -(2**63)
    rows = spark.createDataFrame([("p", "a", most), ("p", "b", least), ("p", "c", -1)], "mmac string, mac string, dtime long")
    got = counting.distinct_per_window(rows, "mmac").collect()
    assert bag(got) == bag([("p", 1, most - most % 1000, None), ("p", 1, None, None), ("p", 1, -1000, 0)])
