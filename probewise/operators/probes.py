"""What sightings tell about the probes themselves: which ones are neighbours, and
when one's volume changed for good.

Probes are told apart without regard to case and padding (``probe_name``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewise.functions.binding import probe_name
from probewise.functions.timefmt import window_start
from probewise.operators.devices import named_devices

HANDOVER_MS = 60_000
HOUR_MS = 3_600_000

# A Kolmogorov-Smirnov bound: running sums of steady counts pass it in one case of twenty.
SHIFT_BOUND = 1.36


def named_probes(sightings: DataFrame) -> DataFrame:
    """Sightings with a probe, under its normalised name."""
    return sightings.withColumn("mmac", probe_name(F.col("mmac"))).filter(F.col("mmac").isNotNull())


def handovers(sightings: DataFrame, limit_ms: int = HANDOVER_MS) -> DataFrame:
    """``from_mmac, to_mmac, handovers, devices``: how often a device seen by one probe was next seen by another.

    Two neighbouring moments of a device count if they are at most ``limit_ms``
    apart, once for each pair of different probes at the two. Moments are put in
    order within spans of time, which also get the moments just before them, so a
    device that is seen all the time is shared out over many tasks.
    """
    span_ms = 16 * limit_ms
    moments = named_probes(named_devices(sightings)).groupBy("mac", "dtime").agg(F.collect_set("mmac").alias("probes"))
    own, following = window_start(F.col("dtime"), span_ms), window_start(F.try_add(F.col("dtime"), F.lit(limit_ms)), span_ms)
    spread = moments.withColumn("own", own).withColumn("span", F.explode(F.array_distinct(F.array("own", F.coalesce(following, "own")))))
    before = Window.partitionBy("mac", "span").orderBy("dtime")
    pause = F.try_subtract(F.col("dtime"), F.lag("dtime").over(before))
    steps = spread.select("mac", "own", "span", "probes", pause.alias("pause"), F.lag("probes").over(before).alias("earlier"))
    # The first span of all may begin below the smallest number; both are null then.
    near = steps.filter(F.col("own").eqNullSafe(F.col("span")) & (F.col("pause") <= limit_ms))
    pairs = near.select("mac", F.explode("earlier").alias("from_mmac"), "probes").select("mac", "from_mmac", F.explode("probes").alias("to_mmac"))
    per_device = pairs.filter("from_mmac != to_mmac").groupBy("from_mmac", "to_mmac", "mac").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("from_mmac", "to_mmac").agg(F.sum("n").alias("handovers"), F.count(F.lit(1)).alias("devices"))


def hourly_counts(sightings: DataFrame) -> DataFrame:
    """``mmac, hour, n``: sightings of each probe in each hour (UTC) in which it has any; one row in per sighting."""
    hour = window_start(F.col("dtime"), HOUR_MS).alias("hour")
    return named_probes(sightings).groupBy("mmac", hour).agg(F.count(F.lit(1)).alias("n"))


def volume_shifts(counts: DataFrame, bound: float = SHIFT_BOUND) -> DataFrame:
    """``mmac, shift_time, mean_before, mean_after`` for probes whose hourly volume changed for good.

    Of the hours in which any probe saw something, the one after which a probe's
    running total is furthest from that of a steady probe is its shift, if it is too
    far to be chance. Between two hours with sightings that distance is greatest at
    either end, so hours without any need no rows. ``counts``, from
    :func:`hourly_counts`, are read twice and should be stored.
    """
    # As many rows as the history has hours.
    order = Window.orderBy("hour")
    hours = counts.select("hour").distinct().select("hour", F.row_number().over(order).cast("long").alias("k"), F.count("hour").over(Window.partitionBy()).alias("hours"))
    probe = Window.partitionBy("mmac")
    totals = counts.join(hours, "hour").select(
        "mmac", "k", "n", "hours", F.sum("n").over(probe.orderBy("k")).alias("c"), F.sum("n").over(probe).alias("s"),
        F.sum(F.col("n") * F.col("n")).over(probe).alias("squares"),
    )
    ends = F.array(F.struct((F.col("k") - 1).alias("k"), (F.col("c") - F.col("n")).alias("c")), F.struct("k", "c"))
    each = totals.select("mmac", "hours", "s", "squares", F.inline(ends))
    far = F.abs(F.col("hours") * F.col("c") - F.col("k") * F.col("s"))
    best = each.groupBy("mmac").agg(F.max(F.struct(far.alias("far"), (-F.col("k")).alias("less"), "hours", "c", "s", "squares")).alias("best"))
    shift = best.select("mmac", "best.*", (1 - F.col("best.less")).alias("k"))
    # The deviation of the hourly counts times the number of hours, from whole numbers.
    spread = F.sqrt((F.col("hours") * F.col("squares") - F.col("s") * F.col("s")).cast("double"))
    moved = shift.filter(F.col("far") > bound * spread * F.sqrt(F.col("hours").cast("double")))
    return moved.join(hours.select("k", F.col("hour").alias("shift_time")), "k").select(
        "mmac", "shift_time", (F.col("c") / (F.col("k") - 1)).alias("mean_before"),
        ((F.col("s") - F.col("c")) / (F.col("hours") - F.col("k") + 1)).alias("mean_after"),
    )
