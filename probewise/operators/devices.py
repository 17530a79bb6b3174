"""What devices do over time and across sites: visits, first-time and returning
visitors, projects that share visitors, and owners suggested by shared devices.

A NULL or empty ``mac`` names no device. Each operator first reduces the
sightings of a device, combined on the map side, to rows whose number depends
on time or on the number of projects, so a device or project that holds much
of the log is never gathered in one task.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from probewise.functions.timefmt import window_end, window_start

VISIT_GAP_MS = 300_000
DAY_MS = 86_400_000
# Days begin at midnight in the source's time zone, UTC+8.
DAY_OFFSET_MS = -28_800_000
# Sketches of device sets keep 2 to this power of hashes, so that smaller sets are
# exact and others are off by about 0.8%.
SET_SKETCH_LOG = 14


def named_devices(sightings: DataFrame) -> DataFrame:
    """Sightings whose ``mac`` names a device."""
    return sightings.filter(F.col("mac") != "")


def visits(sightings: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """``proid, mac, start_time, end_time, sightings``: one row per continuous stay.

    ``sightings`` has one row per sighting. A sighting more than ``gap_ms``
    after the one before starts a new visit. Sightings in one stretch of
    ``gap_ms + 1`` milliseconds always belong together, so each stretch is
    reduced to one row before the rows of a device are put in order.
    """
    stretches = (
        named_devices(sightings)
        .groupBy("proid", "mac", window_start(F.col("dtime"), gap_ms + 1).alias("stretch"))
        .agg(F.min("dtime").alias("first"), F.max("dtime").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("proid", "mac").orderBy("first")
    pause = F.try_subtract(F.col("first"), F.lag("last").over(in_order))
    # No row before, or a pause too long for a 64-bit number.
    begins = F.coalesce(pause > gap_ms, F.lit(True)).cast("long")
    numbered = stretches.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy("proid", "mac", "visit").agg(
        F.min("first").alias("start_time"), F.max("last").alias("end_time"), F.sum("n").alias("sightings")
    ).drop("visit")


def new_and_returning(sightings: DataFrame, day_ms: int = DAY_MS, offset_ms: int = DAY_OFFSET_MS) -> DataFrame:
    """``proid, new_devices, returning_devices, start_time, end_time``: devices per
    project and day, split by whether the project saw them on an earlier day."""
    day = window_start(F.col("dtime"), day_ms, offset_ms)
    seen = named_devices(sightings).groupBy("proid", "mac").agg(F.collect_set(day).alias("days"))
    each = seen.select("proid", F.array_min("days").alias("first_day"), F.explode("days").alias("start_time"))
    is_new = F.col("start_time") == F.col("first_day")
    return each.groupBy("proid", "start_time").agg(
        F.count_if(is_new).alias("new_devices"), F.count_if(~is_new).alias("returning_devices")
    ).select("proid", "new_devices", "returning_devices", "start_time", window_end(F.col("start_time"), day_ms).alias("end_time"))


def project_sets(sightings: DataFrame) -> DataFrame:
    """``projects, devices``: each set of projects that some device was seen at,
    in order, with the number of devices seen at exactly these."""
    seen = named_devices(sightings).groupBy("mac").agg(F.sort_array(F.collect_set("proid")).alias("projects"))
    return seen.groupBy("projects").agg(F.count(F.lit(1)).alias("devices"))


def project_overlap(sets: DataFrame) -> DataFrame:
    """``proid_a, proid_b, shared_devices, devices_a, devices_b`` for each pair of
    projects with a device in common, from :func:`project_sets`.

    Pairs are made once per set of projects, not once per device.
    """
    placed = sets.select("projects", "devices", F.posexplode("projects").alias("at", "proid"))
    totals = placed.groupBy("proid").agg(F.sum("devices").alias("n"))
    rest = F.slice("projects", F.col("at") + 2, F.size("projects"))
    pairs = placed.select(F.col("proid").alias("proid_a"), F.explode(rest).alias("proid_b"), "devices")
    shared = pairs.groupBy("proid_a", "proid_b").agg(F.sum("devices").alias("shared_devices"))
    of_a = totals.select(F.col("proid").alias("proid_a"), F.col("n").alias("devices_a"))
    of_b = totals.select(F.col("proid").alias("proid_b"), F.col("n").alias("devices_b"))
    return shared.join(of_a, "proid_a").join(of_b, "proid_b").select(
        "proid_a", "proid_b", "shared_devices", "devices_a", "devices_b"
    )


def daily_device_sets(sightings: DataFrame, log_size: int = SET_SKETCH_LOG) -> DataFrame:
    """``proid, start_time, sketch``: the devices of each project and day as a theta sketch, to be stored."""
    day = window_start(F.col("dtime"), DAY_MS, DAY_OFFSET_MS).alias("start_time")
    return named_devices(sightings).groupBy("proid", day).agg(F.theta_sketch_agg("mac", log_size).alias("sketch"))


def merge_days(daily: DataFrame, first_ms: int | None = None, until_ms: int | None = None, log_size: int = SET_SKETCH_LOG) -> DataFrame:
    """``proid, devices, sketch`` over the days that begin from ``first_ms`` on and before ``until_ms``."""
    if first_ms is not None:
        daily = daily.filter(F.col("start_time") >= first_ms)
    if until_ms is not None:
        daily = daily.filter(F.col("start_time") < until_ms)
    merged = daily.groupBy("proid").agg(F.theta_union_agg("sketch", log_size).alias("sketch"))
    return merged.select("proid", F.theta_sketch_estimate("sketch").alias("devices"), "sketch")


def shared_with(merged: DataFrame, project: str | None = None) -> DataFrame:
    """``proid, with_proid, shared_approx, devices_approx``: devices that each other project shares with one.

    ``merged`` comes from :func:`merge_days` and is read twice. Without a
    ``project`` it is the one with the most devices, of several the first by name.
    One sketch goes to all tasks; its size has a bound. An unknown project gives no rows.
    """
    chosen = merged if project is None else merged.filter(F.col("proid") == project)
    found = chosen.orderBy(F.desc("devices"), "proid").first()
    name, sketch = (found.proid, found.sketch) if found else (None, None)
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", F.lit(sketch).cast("binary")))
    with_proid = F.lit(name).cast("string")
    return merged.filter(F.col("proid") != with_proid).select(
        "proid", with_proid.alias("with_proid"), shared.alias("shared_approx"), F.col("devices").alias("devices_approx")
    )


def owner_suggestions(enriched: DataFrame) -> DataFrame:
    """``mmac, proid, shared, presences``: for each probe without an owner the
    project whose probes see most of its devices in the same second.

    ``enriched`` has every sighting with ``proid`` and ``matched``. A presence is
    a device in a second. Ties go to the smaller project; a probe that shares
    nothing has a NULL project. For each presence the probes without an owner meet
    the set of projects, and equal sets are counted before they are taken apart.
    """
    device = F.when(F.col("mac") != "", F.col("mac"))
    places = enriched.groupBy(device.alias("device"), window_start(F.col("dtime"), 1000).alias("second")).agg(
        F.collect_set(F.when(~F.col("matched"), F.col("mmac"))).alias("probes"),
        F.sort_array(F.collect_set(F.when(F.col("matched"), F.col("proid")))).alias("projects"),
    )
    per_set = places.select("device", "projects", F.explode("probes").alias("mmac")).groupBy("mmac", "projects").agg(
        F.count("device").alias("n")
    )
    # NULL stands for any project or none, so its sum is the number of presences.
    anywhere = F.array(F.lit(None).cast("string"))
    sums = per_set.select("mmac", "n", F.explode(F.concat(anywhere, "projects")).alias("proid")).groupBy("mmac", "proid").agg(
        F.sum("n").alias("n")
    )
    shares = F.col("proid").isNotNull() & (F.col("n") > 0)
    best = F.min(F.when(shares, F.struct((-F.col("n")).alias("less"), "proid")))
    return sums.groupBy("mmac").agg(best.alias("best"), F.max(F.when(F.col("proid").isNull(), F.col("n"))).alias("presences")).select(
        "mmac", "best.proid", F.coalesce(-F.col("best.less"), F.lit(0)).cast("long").alias("shared"), "presences"
    )


def presence_changes(visits: DataFrame, day_ms: int = DAY_MS, offset_ms: int = DAY_OFFSET_MS) -> DataFrame:
    """``proid, day, at, change``: by how much the number of devices at a project
    changes at an instant, each day beginning with those still there from before."""
    days = F.sequence(window_start(F.col("start_time"), day_ms, offset_ms), window_start(F.col("end_time"), day_ms, offset_ms), F.lit(day_ms))
    parts = visits.select("proid", "start_time", "end_time", F.explode(days).alias("day"))
    arrives = F.struct(F.greatest("start_time", "day").alias("at"), F.lit(1).alias("change"))
    # Present up to and including the last sighting.
    leaves = F.struct(F.try_add(F.col("end_time"), F.lit(1)).alias("at"), F.lit(-1).alias("change"))
    each = parts.select("proid", "day", F.inline(F.array(arrives, leaves))).filter(F.col("at") - F.col("day") < day_ms)
    return each.groupBy("proid", "day", "at").agg(F.sum("change").alias("change"))


def peak_occupancy(changes: DataFrame, day_ms: int = DAY_MS, block_ms: int = 60_000) -> DataFrame:
    """``proid, peak, peak_time, start_time, end_time``: the most devices at a project
    at one instant of each day and the first such instant, from :func:`presence_changes`.

    Changes are summed up per block of time first and put in order within blocks,
    so no task has to order a whole day of a busy project. ``changes`` is read
    twice and should be stored.
    """
    blocked = changes.withColumn("block", F.floor((F.col("at") - F.col("day")) / block_ms))
    before = Window.partitionBy("proid", "day").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy("proid", "day", "block").agg(F.sum("change").alias("total"))
    carried = totals.select("proid", "day", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("proid", "day", "block").orderBy("at")
    present = blocked.join(carried, ["proid", "day", "block"]).withColumn("present", F.col("carried") + F.sum("change").over(within))
    peak = F.max(F.struct("present", (-F.col("at")).alias("less"))).alias("peak")
    return present.groupBy("proid", "day").agg(peak).select(
        "proid", F.col("peak.present").alias("peak"), (-F.col("peak.less")).alias("peak_time"),
        F.col("day").alias("start_time"), window_end(F.col("day"), day_ms).alias("end_time"),
    )


def daily_routes(visits: DataFrame, day_ms: int = DAY_MS, offset_ms: int = DAY_OFFSET_MS) -> DataFrame:
    """``sequence``: for each device and day the projects it visited in order, neighbouring repeats merged."""
    day = window_start(F.col("start_time"), day_ms, offset_ms)
    stops = visits.groupBy("mac", day.alias("day")).agg(F.sort_array(F.collect_list(F.struct("start_time", "proid"))).proid.alias("stops"))
    moved = F.filter("stops", lambda stop, i: (i == 0) | (stop != F.get(F.col("stops"), i - 1)))
    return stops.select(F.transform(moved, lambda stop: F.array(stop)).alias("sequence"))


def frequent_routes(routes: DataFrame, share: Decimal) -> DataFrame:
    """``route, sequences``: orders of two or more projects that at least ``share`` of
    all ``routes`` follow, other projects in between allowed, found by PrefixSpan."""
    total = routes.count()
    if not total:
        return routes.sparkSession.createDataFrame([], "route array<string>, sequences bigint")
    # Half a sequence below the least whole number, so that rounding cannot shift it.
    support = (math.ceil(share * total) - 0.5) / total
    found = PrefixSpan(minSupport=max(support, 0.0), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(routes)
    return found.filter(F.size("sequence") > 1).select(F.flatten("sequence").alias("route"), F.col("freq").alias("sequences"))
