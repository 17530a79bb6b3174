"""Rebuild the current content of the source table from its change records.

Inserts, updates and snapshot reads set the row of their ``dataid``; deletes
remove the row named in their before-image. Applying records in log order is
the same as keeping, per ``dataid``, the record with the largest ``seq`` and
dropping the key when that record is a delete. That is one aggregation keyed
by ``dataid``, combined on the map side, so no ordering of the whole log is
ever needed and replayed copies collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probewise.functions import binding
from probewise.operators import changes
from probewise.schemas import SIGHTING_COLUMNS

MIRROR_COLUMNS = [*SIGHTING_COLUMNS, "last_seq"]
_SETTING_OPS = ("c", "u", "r")


def change_events(log: DataFrame) -> DataFrame:
    """``dataid, seq, <typed columns>, is_delete`` for every record that binds.

    Binding is that of the typed sightings except that a NULL ``dtime`` is
    allowed. Records that do not bind are skipped.
    """
    bound = changes.bind_records(changes.select_tables(log), keep=("seq",), with_before=True)
    members = binding.bound_members(F.col("before"))
    keys = binding.bound_keys(members)
    deleted = binding.bound_map(members, keys, binding.has_collision(keys))["dataid"]
    is_delete = F.col("op") == "d"
    sets = F.col("op").isin(*_SETTING_OPS) & (F.col("reject_reason").isNull() | (F.col("reject_reason") == "null_dtime"))
    events = bound.filter(is_delete | sets).select(
        F.when(is_delete, deleted).otherwise(F.col("dataid")).alias("dataid"),
        "seq",
        *[F.when(~is_delete, F.col(c)).alias(c) for c in SIGHTING_COLUMNS if c != "dataid"],
        is_delete.alias("is_delete"),
    )
    return events.filter(F.col("dataid").isNotNull())


def latest_events(events: DataFrame) -> DataFrame:
    """The last event of each ``dataid``, with the columns of ``events``."""
    rest = [c for c in events.columns if c != "dataid"]
    latest = events.groupBy("dataid").agg(F.max_by(F.struct(*rest), "seq").alias("_last"))
    return latest.select("dataid", *[F.col(f"_last.{c}").alias(c) for c in rest])


def apply_log(log: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The mirror to store after the records of ``log``, from the one stored before.

    A deleted ``dataid`` stays in it as its delete event: an older insert
    that is delivered again later must not bring the row back.
    """
    events = change_events(log)
    return latest_events(events if stored is None else stored.unionByName(events))


def current_rows(stored: DataFrame) -> DataFrame:
    """One row per ``dataid`` that is not deleted, with the position that set it."""
    return stored.filter(~F.col("is_delete")).withColumnRenamed("seq", "last_seq").select(*MIRROR_COLUMNS)
