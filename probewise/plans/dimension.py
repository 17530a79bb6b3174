"""Jobs over the owner dimension and the configuration history, and the
lookups that enrich sightings from them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.operators import changes, config, dimension
from probewise.plans.uv import Snapshot, countable, write_result
from probewise.operators.counting import distinct_per_window
from probewise.session import run_folder
from probewise.sources import files, jdbc

DEFAULT_OWNER_QUERY = "SELECT * FROM probe_owner"


def dim_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frozen owner dimension, one project per probe, latest row winning.

    Stored once per run and reused for the whole run.
    """
    run = run_folder(spark, "dim_snapshot")
    return Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot").df


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes with several owner rows, their distinct projects and the winner."""
    return dimension.dimension_conflicts(files.read_probe_owner(spark, tables_dir))


def lookup_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sighting with its probe's project or '000', written as the
    enriched sighting table."""
    run = run_folder(spark, "lookup_default")
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    rows = changes.sighting_rows(files.read_change_log(spark, tables_dir))
    return write_result(spark, dimension.lookup_default(rows, snap.df, snap.rows, snapshot_bytes=snap.bytes), f"{run}/enriched")


def unmatched_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probes that report sightings but have no owner row, with their volume."""
    run = run_folder(spark, "unmatched_probes")
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    rows = changes.sighting_rows(files.read_change_log(spark, tables_dir))
    return dimension.unmatched_probes(rows, snap.df, snap.rows, snap.bytes)


def dimension_scan(
    spark: SparkSession,
    tables_dir: str,
    query: str = DEFAULT_OWNER_QUERY,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """The owner table through a caller-given SQL query.

    With ``connection`` the query runs in the database over JDBC; without, it
    runs in Spark over the exported ``probe_owner`` table.
    """
    views = None if connection else {"probe_owner": files.read_probe_owner(spark, tables_dir)}
    return jdbc.scan_query(spark, query, connection=connection, views=views)


def camel_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner table with lower-camel-case column names."""
    return jdbc.camel_columns(files.read_probe_owner(spark, tables_dir))


def config_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configuration history as ``[valid_from, valid_to)`` intervals."""
    return config.config_intervals(files.read_probe_config(spark, tables_dir))


def _instant(instant: dt.datetime | None):
    return F.current_timestamp() if instant is None else instant


def config_at_instant(spark: SparkSession, tables_dir: str, instant: dt.datetime | None = None) -> DataFrame:
    """The configuration a reload at ``instant`` (default: now) would see."""
    return config.config_at_instant(files.read_probe_config(spark, tables_dir), _instant(instant))


def dimension_disagreement(
    spark: SparkSession, tables_dir: str, instant: dt.datetime | None = None
) -> DataFrame:
    """Probes the frozen owner dimension and the configuration in force at
    ``instant`` (default: now) map to different projects."""
    snap = dimension.dim_snapshot(files.read_probe_owner(spark, tables_dir))
    at = config.config_at_instant(files.read_probe_config(spark, tables_dir), _instant(instant))
    return config.dimension_disagreement(snap, at)


def lookup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sighting with the project its probe had when the sighting arrived
    (``in_time``), or '000'."""
    rows = changes.sighting_rows(files.read_change_log(spark, tables_dir))
    intervals = config.config_intervals(files.read_probe_config(spark, tables_dir))
    return config.lookup_as_of(rows, intervals).select("seq", "mmac", "in_time", "proid", "matched")


def uv_refreshing_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per project per 1-second window, each sighting keyed by
    the configuration in force when it arrived."""
    rows = changes.sighting_rows(files.read_change_log(spark, tables_dir)).select("seq", "mmac", "mac", "dtime", "in_time")
    intervals = config.config_intervals(files.read_probe_config(spark, tables_dir))
    return distinct_per_window(countable(config.lookup_as_of(rows, intervals)), "proid")
