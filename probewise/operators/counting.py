"""Windowed counts: exact and approximate distinct devices, and sightings.

Exact distinct counting is two aggregations: first on (key, window, device),
then a count per (key, window). The first shuffle is keyed by the device as
well, so a project or probe holding a large share of all rows is spread over
many tasks; both steps combine on the map side before shuffling, so repeated
devices and replayed records shrink before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewise.functions.timefmt import window_end, window_start


def _with_window(df: DataFrame, time_col: str, size_ms: int, offset_ms: int) -> DataFrame:
    return df.withColumn("start_time", window_start(F.col(time_col), size_ms, offset_ms))


def distinct_per_window(
    df: DataFrame,
    key: str,
    value: str = "mac",
    time_col: str = "dtime",
    size_ms: int = 1000,
    offset_ms: int = 0,
    total_name: str = "total",
) -> DataFrame:
    """``key, total, start_time, end_time``: distinct ``value`` per key and window.

    A NULL value counts as one value; a NULL key is a key of its own.
    """
    per_device = (
        _with_window(df.select(key, value, time_col), time_col, size_ms, offset_ms)
        .select(key, "start_time", value)
        .distinct()
    )
    return per_device.groupBy(key, "start_time").agg(F.count(F.lit(1)).alias(total_name)).select(
        key, total_name, "start_time", window_end(F.col("start_time"), size_ms).alias("end_time")
    )


def approx_distinct_per_window(
    df: DataFrame,
    key: str,
    value: str = "mac",
    time_col: str = "dtime",
    size_ms: int = 1000,
    offset_ms: int = 0,
    lg_config_k: int = 12,
) -> DataFrame:
    """``key, total_approx, start_time, end_time`` from a mergeable HLL sketch.

    Memory per group is bounded by ``2^lg_config_k`` registers whatever the
    number of devices (relative standard error about ``1.04 / 2^(lg_config_k/2)``,
    1.6% by default). Small groups keep an exact list of hashed devices, so
    windows with a handful of devices come out exact. NULL devices are counted
    exactly, as one value.
    """
    v = F.col(value)
    # The sketch skips empty strings, but an empty device id is a device of its
    # own; a fixed prefix keeps every value non-empty and distinct.
    item = F.concat(F.lit("d:"), v.cast("string"))
    return (
        _with_window(df.select(key, value, time_col), time_col, size_ms, offset_ms)
        .groupBy(key, "start_time")
        .agg(
            F.hll_sketch_agg(item, lg_config_k).alias("_sketch"),
            F.max(F.when(v.isNull(), 1).otherwise(0)).alias("_null"),
        )
        .select(
            key,
            F.greatest(
                F.round(F.hll_sketch_estimate("_sketch")).cast("bigint") + F.col("_null"), F.lit(1)
            ).alias("total_approx"),
            "start_time",
            window_end(F.col("start_time"), size_ms).alias("end_time"),
        )
    )


def distinct_rows_per_window(
    df: DataFrame,
    key: str,
    id_col: str = "seq",
    time_col: str = "dtime",
    size_ms: int = 1000,
    offset_ms: int = 0,
    count_name: str = "sightings",
) -> DataFrame:
    """``key, <count_name>, start_time, end_time``: distinct ``id_col`` per key and window.

    Counting distinct log positions makes replayed records count once.
    """
    return distinct_per_window(df, key, id_col, time_col, size_ms, offset_ms, count_name)


def sketch_per_window(
    df: DataFrame,
    key: str,
    value: str = "mac",
    time_col: str = "dtime",
    size_ms: int = 1000,
    lg_config_k: int = 12,
) -> DataFrame:
    """``key, start_time, sketch, has_null``: one mergeable HLL sketch of the
    devices per key and window, to be stored and rolled up later."""
    v = F.col(value)
    item = F.concat(F.lit("d:"), v.cast("string"))
    return (
        _with_window(df.select(key, value, time_col), time_col, size_ms, 0)
        .groupBy(key, "start_time")
        .agg(
            F.hll_sketch_agg(item, lg_config_k).alias("sketch"),
            F.max(v.isNull()).alias("has_null"),
        )
    )


def rollup_sketches(sketches: DataFrame, key: str, size_ms: int) -> DataFrame:
    """``key, total_approx, start_time, end_time`` for coarser windows, by
    merging stored per-window sketches; the finer windows must divide
    ``size_ms``. No sighting is read again."""
    coarse = sketches.withColumn("start_time", window_start(F.col("start_time"), size_ms))
    return (
        coarse.groupBy(key, "start_time")
        .agg(F.hll_union_agg("sketch").alias("_sketch"), F.max("has_null").alias("_null"))
        .select(
            key,
            (
                F.round(F.hll_sketch_estimate("_sketch")).cast("bigint")
                + F.col("_null").cast("bigint")
            ).alias("total_approx"),
            "start_time",
            window_end(F.col("start_time"), size_ms).alias("end_time"),
        )
    )


def window_devices(sightings: DataFrame, key: str = "proid", size_ms: int = 1000) -> DataFrame:
    """``key, mac, start_time, last``: each device of a window once, with its last time there."""
    return sightings.groupBy(key, "mac", window_start(F.col("dtime"), size_ms).alias("start_time")).agg(F.max("dtime").alias("last"))


def recount_windows(counted: DataFrame, arrived: DataFrame, key: str = "proid") -> DataFrame:
    """``key, start_time, old_total, total`` of the windows whose total later sightings change.

    ``counted`` and ``arrived`` come from :func:`window_devices`. Only the windows
    that ``arrived`` names are counted again. A NULL device is one device.
    """
    touched = arrived.select(key, "start_time").distinct()
    again = counted.join(touched, [key, "start_time"], "left_semi").select(key, "start_time", "mac", F.lit(1).alias("old"))
    devices = again.unionByName(arrived.select(key, "start_time", "mac", F.lit(0).alias("old"))).groupBy(key, "start_time", "mac").agg(F.max("old").alias("old"))
    totals = devices.groupBy(key, "start_time").agg(F.sum("old").alias("old_total"), F.count(F.lit(1)).alias("total"))
    return totals.filter(F.col("total") != F.col("old_total"))
