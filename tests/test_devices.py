"""Visits, returning visitors, shared visitors and suggested owners on small rows."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, groupby

from probewise.operators import devices, probes
from tests.helpers import bag

SEEN = "proid string, mac string, dtime long"


def test_visits_match_a_sequential_scan(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("AB"), rnd.choice(["x", "X", "y "]), rnd.randrange(-3000, 9000)) for _ in range(400)]
    expected, gap = [], 40
    for key in {r[:2] for r in rows}:
        times = sorted(t for *k, t in rows if tuple(k) == key)
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > gap:
                expected.append((*key, times[start], times[i - 1], i - start))
                start = i
    odd = [("A", None, 5), ("A", "", 5), ("C", "z", 2**63 - 1), ("C", "z", -(2**63)), ("C", "z", -(2**63) + gap)]
    expected += [("C", "z", 2**63 - 1, 2**63 - 1, 1), ("C", "z", -(2**63), -(2**63) + gap, 2)]
    got = devices.visits(spark.createDataFrame(rows + odd, SEEN), gap).collect()
    assert bag(got) == bag(expected)


def test_devices_are_new_once_per_project(spark):
    day, midnight = devices.DAY_MS, 16 * 3_600_000  # UTC+8
    rows = [("A", "x", midnight), ("A", "x", midnight + 1), ("A", "x", midnight + day), ("A", "y", midnight + day), ("B", "x", midnight + day), ("B", None, 0), ("A", "z", midnight - 1)]
    got = devices.new_and_returning(spark.createDataFrame(rows, SEEN)).collect()
    assert bag(got) == bag([
        ("A", 1, 0, midnight - day, midnight), ("A", 1, 0, midnight, midnight + day),
        ("A", 1, 1, midnight + day, midnight + 2 * day), ("B", 1, 0, midnight + day, midnight + 2 * day),
    ])


def test_projects_share_devices(spark):
    rows = [("B", "x", 1), ("A", "x", 2), ("C", "x", 3), ("A", "y", 1), ("B", "y", 1), ("B", "y", 1), ("A", "", 1), ("C", "", 1), ("D", "w", 1)]
    got = devices.project_overlap(devices.project_sets(spark.createDataFrame(rows, SEEN))).collect()
    assert bag(got) == bag([("A", "B", 2, 2, 2), ("A", "C", 1, 2, 1), ("B", "C", 1, 2, 1)])


def test_owners_are_suggested_by_shared_seconds(spark):
    rows = [
        ("new", "d1", 1000, "000", False), ("new", "d1", 1900, "000", False), ("new", "d2", 2000, "000", False), ("new", None, 2000, "000", False),
        ("p1", "d1", 1500, "B", True), ("p2", "d1", 1500, "B", True), ("p3", "d2", 2999, "A", True), ("p3", None, 2000, "A", True),
        ("alone", "d3", 1000, "000", False), ("silent", "", 1000, "000", False), (None, "d1", 1000, "000", False), ("none", "d3", 1000, None, True),
    ]
    frame = spark.createDataFrame(rows, "mmac string, mac string, dtime long, proid string, matched boolean")
    got = devices.owner_suggestions(frame.unionByName(frame)).collect()
    assert bag(got) == bag([("new", "A", 1, 2), ("alone", None, 0, 1), ("silent", None, 0, 0)])


def test_peaks_carry_over_midnight_and_blocks(spark):
    rnd, day = random.Random(6), devices.DAY_MS
    midnight = 16 * 3_600_000  # UTC+8
    visits = []
    for i in range(200):
        start = midnight + rnd.randrange(-90_000, 90_000) + rnd.choice([0, day])
        visits.append((rnd.choice("AB"), f"d{i}", start, start + rnd.choice([0, 700, 60_000, 2 * day]), 1))
    expected = []
    for project in "AB":
        own = [v for v in visits if v[0] == project]
        for begin in range(midnight - day, midnight + 5 * day, day):
            here = [(max(a, begin), b) for _, _, a, b, _ in own if a < begin + day and b >= begin]
            if here:
                n, less = max((sum(a <= t <= b for a, b in here), -t) for t, _ in here)
                expected.append((project, n, -less, begin, begin + day))
    frame = spark.createDataFrame(visits, "proid string, mac string, start_time long, end_time long, sightings long")
    assert bag(devices.peak_occupancy(devices.presence_changes(frame)).collect()) == bag(expected)


def test_routes_match_all_subsequences(spark):
    rnd = random.Random(9)
    visits = [(rnd.choice("ABCD"), f"d{rnd.randrange(60)}", rnd.randrange(0, devices.DAY_MS), 0, 1) for _ in range(500)]
    frame = spark.createDataFrame(visits, "proid string, mac string, start_time long, end_time long, sightings long")
    stops = {}
    for project, mac, start, *_ in sorted(visits, key=lambda v: (v[2], v[0])):
        stops.setdefault((mac, (start - devices.DAY_OFFSET_MS) // devices.DAY_MS), []).append(project)
    sequences = [[p for p, _ in groupby(s)] for s in stops.values()]
    follows = Counter(r for s in sequences for r in {c for n in range(2, len(s) + 1) for c in combinations(s, n)})
    routes = devices.daily_routes(frame)
    assert routes.count() == len(sequences)
    got = {tuple(r.route): r.sequences for r in devices.frequent_routes(routes, Decimal("0.05")).collect()}
    assert got == {r: n for r, n in follows.items() if n >= 0.05 * len(sequences)}
    assert any(len(r) > 2 for r in got)


def test_handovers_match_a_sequential_scan(spark):
    rnd, limit = random.Random(3), 50
    rows = [(rnd.choice(["P", "p ", "q", "r", None, " "]), rnd.choice(["x", "y", "", None]), rnd.randrange(-5000, 5000)) for _ in range(900)]
    steps = Counter()
    for device in "xy":
        seen = {}
        for probe, mac, t in rows:
            if mac == device and probe and probe.strip():
                seen.setdefault(t, set()).add(probe.strip().lower())
        times = sorted(seen)
        for a, b in zip(times, times[1:], strict=False):
            if b - a <= limit:
                steps.update((x, y, device) for x in seen[a] for y in seen[b] if x != y)
    pairs = {key[:2] for key in steps}
    expected = [(*p, sum(steps[*p, d] for d in "xy"), sum((*p, d) in steps for d in "xy")) for p in pairs]
    frame = spark.createDataFrame(rows + [("p", "z", 2**63 - 1), ("q", "z", -(2**63))], "mmac string, mac string, dtime long")
    assert bag(probes.handovers(frame, limit).collect()) == bag(expected)


def test_a_lasting_change_of_volume_is_found(spark):
    hour = probes.HOUR_MS
    moved = [("Moved ", h * hour + i) for h in range(40) for i in range(30 if h < 25 else 3)]
    steady = [("steady", h * hour + i) for h in range(40) for i in range(5 + h % 2)]
    ended = [("ended", h * hour) for h in range(10) for _ in range(9)]
    counts = probes.hourly_counts(spark.createDataFrame(moved + steady + ended, "mmac string, dtime long"))
    assert bag(probes.volume_shifts(counts).collect()) == bag([("moved", 25 * hour, 30.0, 3.0), ("ended", 10 * hour, 9.0, 0.0)])


def test_shared_devices_from_daily_sketches(spark):
    """Three projects over three days: exact while sets are small, close to it when they are not."""
    rnd, day = random.Random(8), devices.DAY_MS
    seen = [(rnd.choice("AAB"), f"d{rnd.randrange(900)}", rnd.randrange(3 * day)) for _ in range(3000)] + [("C", None, 0), ("C", "", 0), ("C", "d1", 0)]
    daily = devices.daily_device_sets(spark.createDataFrame(seen, SEEN)).cache()
    first = devices.DAY_OFFSET_MS + day
    for bounds in ((None, None), (first, first + day)):
        sets = {p: {m for q, m, t in seen if q == p and m and (bounds[0] is None or bounds[0] <= t < bounds[1])} for p in "ABC"}
        merged = devices.merge_days(daily, *bounds)
        got = devices.shared_with(merged).collect()
        assert bag(got) == bag([(p, "A", len(sets[p] & sets["A"]), len(sets[p])) for p in "BC" if sets[p]])
    assert {(r.proid, r.with_proid) for r in devices.shared_with(devices.merge_days(daily), "C").collect()} == {("A", "C"), ("B", "C")}
    assert devices.shared_with(devices.merge_days(daily), "nowhere").count() == 0
    small = devices.merge_days(devices.daily_device_sets(spark.createDataFrame(seen, SEEN), 8), log_size=8)
    sets = {p: {m for q, m, _ in seen if q == p and m} for p in "AB"}
    (found,) = devices.shared_with(small).filter("proid = 'B'").collect()
    assert abs(found.shared_approx - len(sets["A"] & sets["B"])) < 0.3 * len(sets["A"] | sets["B"])
