"""Distributed operators checked against plain Python on small built inputs."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from probewise import schemas
from probewise.operators import audit, config, dimension, mirror
from tests.helpers import DETAIL_TOPIC, bag, change_log, record, sighting

UTC = dt.timezone.utc


def test_late_sightings_match_a_sequential_scan(spark):
    rnd = random.Random(3)
    rows, seen = [], []
    for seq in range(1, 400):
        dtime = 100_000 + seq * 37 + rnd.choice([0, 0, 0, -5000, -1200, 800])
        rows.append((seq, dtime))
        if rnd.random() < 0.05:
            rows.append((seq, dtime))  # a replayed copy
    df = spark.createDataFrame(rows, "seq long, dtime long")
    expected, top = [], None
    for seq, dtime in sorted(set(rows)):
        if top is not None and (dtime - dtime % 1000) + 1000 <= top:
            expected.append((seq, dtime, top))
        top = dtime if top is None else max(top, dtime)
    for block in (4, 64, 1 << 20):
        got = audit.late_sightings(df, block_positions=block).collect()
        assert bag(got) == bag(expected), block
    assert expected


def test_redelivered_and_arrival_lag(spark):
    log = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,)], "seq long")
    assert bag(audit.redelivered_records(log).collect()) == bag([(2, 2), (3, 3)])
    rows = spark.createDataFrame(
        [(1, "p", 1000, 1500), (1, "p", 1000, 1500), (2, "p", 1000, 3000), (3, "p", 5000, 4000), (4, "p", 1, None), (5, None, 0, 10)],
        "seq long, mmac string, dtime long, in_time long",
    )
    got = {r["mmac"]: tuple(r)[1:] for r in audit.arrival_lag_by_probe(rows).collect()}
    assert got == {"p": (3, 2000, (500 + 2000 - 1000) / 3, 1), None: (1, 10, 10.0, 0)}


def _config(spark, rows):
    return spark.createDataFrame(
        [(i, m, p, dt.datetime(2026, 3, 2, 1, 0, s, tzinfo=UTC)) for i, m, p, s in rows], schemas.PROBE_CONFIG
    )


def test_config_intervals_and_instant(spark):
    cfg = _config(spark, [(1, "p", "A", 0), (2, "p", "B", 10), (3, "p", "C", 10), (4, None, "N", 5), (5, "q", None, 20)])
    iv = {r["cfg_id"]: (r["valid_from"].second, r["valid_to"].second if r["valid_to"] else None) for r in config.config_intervals(cfg).collect()}
    assert iv == {1: (0, 10), 2: (10, 10), 3: (10, None), 4: (5, None), 5: (20, None)}
    at = dt.datetime(2026, 3, 2, 1, 0, 10, tzinfo=UTC)
    got = {r["mmac"]: r["proid"] for r in config.config_at_instant(cfg, at).collect()}
    assert got == {"p": "C", None: "N"}


def test_dimension_disagreement_null_semantics(spark):
    snap = spark.createDataFrame([("a", "1"), ("b", None), ("c", None), (None, "9"), ("e", "5")], "mac string, proid string")
    at = spark.createDataFrame([("a", "2"), ("b", None), ("c", "3"), (None, "9"), ("E", "6")], "mmac string, proid string")
    got = bag(config.dimension_disagreement(snap, at).collect())
    assert got == bag([("a", "1", "2"), ("c", None, "3")])


def test_as_of_lookup_matches_brute_force(spark):
    rnd = random.Random(11)
    base = int(dt.datetime(2026, 3, 2, 1, 0, tzinfo=UTC).timestamp() * 1000)
    probes = ["p1", "p2", None, "P1"]
    cfg_rows, cid = [], 0
    for p in probes[:3]:
        for _ in range(rnd.randint(1, 5)):
            cid += 1
            cfg_rows.append((cid, p, rnd.choice(["A", "B", None]), rnd.randrange(0, 60) * 500))
    cfg = spark.createDataFrame(
        [(i, m, pr, dt.datetime.fromtimestamp((base + off) / 1000, UTC)) for i, m, pr, off in cfg_rows], schemas.PROBE_CONFIG
    )
    sights = [(s, rnd.choice(probes), (base + rnd.randrange(-2000, 40000)) if rnd.random() > 0.05 else None) for s in range(300)]
    # Arrival times in the wrong unit, up to the largest number.
    sights += [(300 + i, "p1", t) for i, t in enumerate([base * 1000, 10**16, 2**63 - 1, -(2**63)])]
    df = spark.createDataFrame(sights, "seq long, mmac string, in_time long")
    expected = []
    for seq, m, t in sights:
        cands = [c for c in cfg_rows if c[1] == m and t is not None and base + c[3] <= t]
        if cands:
            best = max(cands, key=lambda c: (c[3], c[0]))
            expected.append((seq, m, t, best[2], True))
        else:
            expected.append((seq, m, t, "000", False))
    intervals = config.config_intervals(cfg)
    assert bag(config.lookup_as_of(df, intervals).collect()) == bag(expected)


def test_unmatched_probes_counts(spark):
    snap = spark.createDataFrame([("p1", "A"), ("p2", None)], "mac string, proid string")
    rows = spark.createDataFrame(
        [(1, "p1", "d"), (2, "p2", "d"), (3, "p3", "d"), (3, "p3", "d"), (4, "p3", None), (5, "p3", "e"), (6, None, None)],
        "seq long, mmac string, mac string",
    )
    assert bag(dimension.unmatched_probes(rows, snap, 2).collect()) == bag([("p3", 3, 3), (None, 1, 1)])


def _mirror_log(spark):
    def rec(dataid, mac, dtime=1000, **k):
        return sighting(dataid, "p", mac, dtime, **k)

    rows = [
        (1, DETAIL_TOPIC, record(rec(1, "a"))),
        (2, DETAIL_TOPIC, record(rec(2, "b"))),
        (3, DETAIL_TOPIC, record(rec(1, "a2"), op="u", before=rec(1, "a"))),
        (4, DETAIL_TOPIC, record(None, op="d", before=rec(2, "b"))),
        (5, DETAIL_TOPIC, record(None, op="d", before=rec(99, "z"))),
        (6, DETAIL_TOPIC, record(rec(3, "c", DTIME=None))),
        (7, DETAIL_TOPIC, record(rec(4, "d", DTIME="x"))),
        (8, DETAIL_TOPIC, None),
        (9, DETAIL_TOPIC, record(rec(2, "b2"), op="r")),
        (10, DETAIL_TOPIC, record(dict(rec(5, "e"), mac="dup"))),
        (11, "s.footfall.other", record(rec(6, "f"))),
        (12, DETAIL_TOPIC, record(rec(7, "g"))),
        (13, DETAIL_TOPIC, record(None, op="d", before=rec(7, "g"))),
        (3, DETAIL_TOPIC, record(rec(1, "a2"), op="u", before=rec(1, "a"))),
    ]
    return change_log(spark, rows)


def test_mirror_applies_changes_in_log_order(spark):
    log = _mirror_log(spark)
    got = {r["dataid"]: (r["mac"], r["dtime"], r["last_seq"]) for r in mirror.current_rows(mirror.apply_log(log)).collect()}
    assert got == {"1": ("a2", 1000, 3), "3": ("c", None, 6), "2": ("b2", 1000, 9)}


def test_mirror_resumes_from_a_stored_table(spark):
    log = _mirror_log(spark)
    whole = bag(mirror.current_rows(mirror.apply_log(log)).collect())
    stored = mirror.apply_log(log.filter(F.col("seq") <= 5))
    resumed = mirror.apply_log(log.filter(F.col("seq") > 5), stored)
    assert bag(mirror.current_rows(resumed).collect()) == whole
    # Everything is delivered again, the inserts of deleted rows included.
    for again in (log, log.filter(F.col("seq") == 12)):
        assert bag(mirror.current_rows(mirror.apply_log(again, resumed)).collect()) == whole


def test_changes_that_were_never_captured(spark):
    def row(dataid, mac):
        return sighting(dataid, "p", mac, 1000)

    records = [
        (1, record(row(1, "a"))), (2, record(row(1, "b"), "u", row(1, "a"))),  # fits
        (3, record(row(1, "d"), "u", row(1, "c"))),  # b became c unseen
        (4, record(None, "d", row(1, "d"))), (5, record(row(1, "e"), "u", row(1, "d"))),  # deleted, then there again
        (6, record(row(2, "a") | {"DTIME": None}, "r")), (7, record(row(2, "b"), "r")), (8, record(None, "d", row(2, "a"))),
        (9, record(row(3, "a"), "u", row(3, "x"))), (10, "{bad"), (11, record(row(3, "b"), "c")), (12, record(row(3, "c") | {"mac": "c"}, "c")),
    ]
    log = change_log(spark, [(seq, DETAIL_TOPIC, value) for seq, value in records])
    found = audit.lost_changes(log.unionByName(log)).collect()
    assert sorted(map(tuple, found)) == [(3, "1", 2), (5, "1", 4), (8, "2", 7), (11, "3", 9)]


def test_lag_percentiles(spark):
    """Exact for few sightings, near in rank for many; repeated, timeless and overflowing rows do not count."""
    rnd, day = random.Random(5), 86_400_000
    rows = [(i, "a" if i < 31 else "b", t, t + int(rnd.expovariate(0.001))) for i in range(30_000) for t in [rnd.randrange(3 * day)]]
    lags = {p: sorted(r[3] - r[2] for r in rows if r[1] == p) for p in "ab"}
    odd = [rows[0], rows[0], (-1, "a", 5, None), (-2, "a", -(2**63), 2**63 - 1), (-3, None, 1, 4)]
    frame = spark.createDataFrame(rows + odd, "seq long, mmac string, dtime long, in_time long")
    got = {r.mmac: r for r in audit.lag_percentiles(audit.lag_sketches(frame)).collect()}
    assert tuple(got[None])[1:] == (1, 3, 3)
    assert tuple(got["a"])[1:] == (31, lags["a"][15], lags["a"][30])
    assert got["b"].sightings == len(lags["b"])
    for share, lag in ((0.5, got["b"].median_lag_ms), (0.99, got["b"].p99_lag_ms)):
        assert abs(bisect.bisect(lags["b"], lag) / len(lags["b"]) - share) < 0.004
