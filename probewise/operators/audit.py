"""Capture-quality audits: redeliveries, rejects, arrival lag and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probewise.functions import binding
from probewise.functions.timefmt import window_end, window_start
from probewise.operators import changes
from probewise.operators.devices import DAY_MS, DAY_OFFSET_MS

# Columns in which a before-image must agree with the row as last seen.
_COMPARED = ("dtime", "in_time", "mmac", "rid", "mac")

# Log positions per block in the lateness audit. A block is the unit one task
# orders, so this bounds the rows any single task sorts.
DEFAULT_BLOCK_POSITIONS = 1 << 20

# Values that a lag sketch keeps at its top level. Up to this many lags are held
# exactly; beyond, a percentile's rank is off by about 0.2 points at most.
LAG_SKETCH_SIZE = 2000


def redelivered_records(log: DataFrame) -> DataFrame:
    """``seq, copies`` for log positions delivered two or more times.

    Counting is partial on the map side, so a position replayed many times
    never gathers its copies in one task.
    """
    return (
        log.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """``topic, reject_reason, records`` over rows tagged with a reason."""
    return rejects.groupBy("topic", "reject_reason").agg(F.count(F.lit(1)).alias("records"))


def arrival_lag_by_probe(sighting_rows: DataFrame) -> DataFrame:
    """``mmac, sightings, max_lag_ms, avg_lag_ms, over_1s`` over distinct log
    positions with an insert time; lag is ``in_time - dtime``. A lag beyond
    64 bits counts as a sighting only."""
    lagged = (
        sighting_rows.filter(F.col("in_time").isNotNull())
        .select("seq", "mmac", F.try_subtract("in_time", "dtime").alias("lag"))
        .distinct()
    )
    return lagged.groupBy("mmac").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.max("lag").alias("max_lag_ms"),
        F.avg("lag").alias("avg_lag_ms"),
        F.count(F.when(F.col("lag") > 1000, 1)).alias("over_1s"),
    )


def lag_sketches(sighting_rows: DataFrame, size: int = LAG_SKETCH_SIZE) -> DataFrame:
    """``mmac, start_time, sketch``: the lags of each probe and day of arrival, to be stored and merged.

    Log positions delivered again count once. Sightings without an insert time, or
    with a lag beyond 64 bits, are left out.
    """
    lagged = sighting_rows.select("seq", "mmac", "in_time", F.try_subtract("in_time", "dtime").alias("lag")).filter("lag IS NOT NULL").distinct()
    day = window_start(F.col("in_time"), DAY_MS, DAY_OFFSET_MS).alias("start_time")
    return lagged.groupBy("mmac", day).agg(F.kll_sketch_agg_bigint("lag", size).alias("sketch"))


def lag_percentiles(sketches: DataFrame) -> DataFrame:
    """``mmac, sightings, median_lag_ms, p99_lag_ms`` over all days in ``sketches``, from :func:`lag_sketches`.

    A percentile is the smallest lag that so large a share of the sightings does not exceed.
    """
    merged = sketches.groupBy("mmac").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(
        "mmac",
        F.kll_sketch_get_n_bigint("sketch").alias("sightings"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).alias("median_lag_ms"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.99)).alias("p99_lag_ms"),
    )


def mark_late(
    sighting_rows: DataFrame,
    window_ms: int = 1000,
    block_positions: int = DEFAULT_BLOCK_POSITIONS,
) -> DataFrame:
    """Distinct sightings with ``watermark`` and ``late``, as a zero-delay
    event-time stream reading the log in ``seq`` order would see them.

    The watermark of a sighting is the largest ``dtime`` of any sighting with
    a smaller ``seq``; it is late when that watermark has already reached the
    end of its window. Replayed copies of a position collapse to one row.

    The running maximum over the whole log is computed without gathering the
    log in one task: positions are cut into fixed blocks, each block takes a
    running maximum of its own, and a small table of block maxima supplies
    what came before each block.
    """
    s = sighting_rows.distinct().withColumn("_blk", F.expr(f"seq div {int(block_positions)}"))
    within = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_prev_in_block", F.max("dtime").over(within))
    block_max = s.groupBy("_blk").agg(F.max("dtime").alias("_blk_max"))
    # One row per block: the table is small by construction, so one ordered
    # pass over it is cheap, and the join below is broadcast at run time by
    # adaptive execution once its size is known.
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_blk", F.max("_blk_max").over(before).alias("_prev_blocks"))
    watermark = F.greatest(F.col("_prev_in_block"), F.col("_prev_blocks"))
    end = window_end(window_start(F.col("dtime"), window_ms), window_ms)
    return (
        s.join(prefix, "_blk")
        .withColumn("watermark", watermark)
        .withColumn("late", F.coalesce(end <= F.col("watermark"), F.lit(False)))
        .drop("_blk", "_prev_in_block", "_prev_blocks")
    )


def late_sightings(
    sighting_rows: DataFrame,
    window_ms: int = 1000,
    block_positions: int = DEFAULT_BLOCK_POSITIONS,
) -> DataFrame:
    """``seq, dtime, watermark`` for sightings a zero-delay event-time stream
    reading the log in order would drop as late."""
    marked = mark_late(sighting_rows.select("seq", "dtime"), window_ms, block_positions)
    return marked.filter(F.col("late")).select("seq", "dtime", "watermark")


def stream_loss_by_window(marked: DataFrame, key: str = "proid", window_ms: int = 1000) -> DataFrame:
    """``key, start_time, end_time, total, on_time_total, late_sightings``.

    ``total`` counts distinct devices over all sightings of the window,
    ``on_time_total`` over those the stream would keep (NULL counts once in
    both), ``late_sightings`` the distinct positions it would drop. A device
    counts as on time when any of its sightings in the window is on time.
    """
    per_device = (
        marked.withColumn("start_time", window_start(F.col("dtime"), window_ms))
        .groupBy(key, "start_time", "mac")
        .agg(
            F.max(~F.col("late")).alias("_on_time"),
            F.count(F.when(F.col("late"), 1)).alias("_late"),
        )
    )
    return per_device.groupBy(key, "start_time").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("_on_time"), 1)).alias("on_time_total"),
        F.sum("_late").cast("bigint").alias("late_sightings"),
    ).select(
        key,
        "start_time",
        window_end(F.col("start_time"), window_ms).alias("end_time"),
        "total",
        "on_time_total",
        "late_sightings",
    )


def lost_changes(log: DataFrame) -> DataFrame:
    """``seq, dataid, previous_seq``: records whose before-image is not what the record
    before of the same row left, so that changes between the two were never captured.

    Snapshot reads have no before-image to compare, but later records are compared
    with them. Records that do not bind or name no row are skipped.
    """
    bound = changes.bind_records(changes.select_tables(log), keep=("seq",), with_before=True)
    members = binding.bound_members(F.col("before"))
    keys = binding.bound_keys(members)
    collision = F.coalesce(binding.has_collision(keys), F.lit(False))
    fields = binding.bound_map(members, keys, collision)
    before = binding.bind_columns(fields)
    reason = F.coalesce("reject_reason", F.lit("null_dtime"))
    broken = ~reason.isin("null_dtime", "no_after") | collision | F.coalesce(binding.bad_number(fields, before), F.lit(False))
    existed, exists = F.col("before").isNotNull(), reason != "no_after"
    images = bound.filter(~broken).select(
        "seq", "op", F.when(exists, F.col("dataid")).otherwise(before["dataid"]).alias("dataid"),
        F.when(existed, F.struct(*(before[c].alias(c) for c in _COMPARED))).alias("before"),
        F.when(exists, F.struct(*_COMPARED)).alias("after"),
    )
    in_order = Window.partitionBy("dataid").orderBy("seq")
    steps = images.filter(F.col("dataid").isNotNull()).dropDuplicates(["seq"]).select(
        "seq", "dataid", "op", "before", F.lag("seq").over(in_order).alias("previous_seq"), F.lag("after").over(in_order).alias("left")
    )
    compared = F.col("previous_seq").isNotNull() & ~F.col("op").eqNullSafe("r")
    return steps.filter(compared & ~F.col("before").eqNullSafe(F.col("left"))).select("seq", "dataid", "previous_seq")
