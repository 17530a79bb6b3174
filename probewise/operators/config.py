"""Time-versioned probe configuration: validity intervals, point-in-time
reads, comparison with the frozen owner dimension, and as-of lookups.

A configuration row is in force for its probe from its ``updated_at`` until
the next row of the same probe (ordered by ``updated_at``, then ``cfg_id``).
Turning the history into ``[valid_from, valid_to)`` intervals makes "the
configuration a sighting saw" an interval join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probewise.operators.dimension import UNKNOWN_PROJECT, broadcast_if_small, measure


def config_intervals(config: DataFrame) -> DataFrame:
    """``cfg_id, mmac, proid, valid_from, valid_to``, one row per config row.

    A row tied in ``updated_at`` with a later row gets an empty interval and
    is never in force. The window is partitioned by probe; the configuration
    is sized by the number of probes, not by traffic.
    """
    w = Window.partitionBy("mmac").orderBy("updated_at", "cfg_id")
    return config.select(
        "cfg_id",
        "mmac",
        "proid",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    )


def config_at_instant(config: DataFrame, instant) -> DataFrame:
    """``mmac, proid`` as a reload at ``instant`` would see it.

    Per probe, the row with the latest ``updated_at`` at or before the instant,
    ties to the larger ``cfg_id``; probes with no such row are absent.
    """
    at = instant if isinstance(instant, Column) else F.lit(instant).cast("timestamp")
    return (
        config.filter(F.col("updated_at") <= at)
        .groupBy("mmac")
        .agg(F.max_by("proid", F.struct("updated_at", "cfg_id")).alias("proid"))
    )


def dimension_disagreement(snapshot: DataFrame, at_instant: DataFrame) -> DataFrame:
    """``mac, owner_proid, config_proid`` for probes on both sides whose
    projects differ; NULL differs from any value and equals NULL."""
    owner = snapshot.select(F.col("mac"), F.col("proid").alias("owner_proid"))
    cfg = at_instant.select(F.col("mmac"), F.col("proid").alias("config_proid"))
    joined = owner.join(cfg, owner["mac"].eqNullSafe(cfg["mmac"]), "inner")
    return joined.filter(~F.col("owner_proid").eqNullSafe(F.col("config_proid"))).select(
        "mac", "owner_proid", "config_proid"
    )


def _at_or_after(instant: str) -> Column:
    """The first epoch millisecond that is not before a timestamp column."""
    us = F.unix_micros(instant)
    return F.call_function("div", us + F.pmod(-us, F.lit(1000)), F.lit(1000))


def lookup_as_of(
    sighting_rows: DataFrame, intervals: DataFrame, clock: str = "in_time", default: str = UNKNOWN_PROJECT
) -> DataFrame:
    """Add ``proid`` and ``matched`` from the configuration in force at ``clock``.

    ``clock`` is epoch milliseconds of any size; a NULL clock never matches. The
    join matches on the probe (NULL equals NULL) and tests the interval. A probe
    has few configuration rows and they do not overlap, so one row comes out
    per row in. The intervals are broadcast if they are measured to be small,
    so a busy probe is not dealt to one task.
    """
    iv = intervals.select(
        F.col("mmac").alias("_c_mmac"),
        F.col("proid").alias("_c_proid"),
        _at_or_after("valid_from").alias("_c_from"),
        _at_or_after("valid_to").alias("_c_to"),
    )
    t = F.col(clock)
    in_force = (F.col("_c_from") <= t) & (F.col("_c_to").isNull() | (t < F.col("_c_to")))
    joined = sighting_rows.join(
        broadcast_if_small(iv, *measure(iv)), sighting_rows["mmac"].eqNullSafe(iv["_c_mmac"]) & in_force, "left"
    )
    matched = F.col("_c_from").isNotNull()
    return joined.select(
        *[F.col(c) for c in sighting_rows.columns],
        F.when(matched, F.col("_c_proid")).otherwise(F.lit(default)).alias("proid"),
        matched.alias("matched"),
    )
