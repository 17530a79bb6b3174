"""Jobs on what devices do, over the exported source table and the change log together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from probewise.operators import devices, probes
from probewise.operators.dimension import freeze
from probewise.plans.history import dump_and_log_sightings
from probewise.plans.uv import Snapshot, countable, enrich
from probewise.session import run_folder
from probewise.sources import files


def _enriched(spark: SparkSession, tables_dir: str, run: str, once: bool = False) -> DataFrame:
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    return enrich(dump_and_log_sightings(spark, tables_dir, once), snap)


def device_visits(spark: SparkSession, tables_dir: str, gap_ms: int = devices.VISIT_GAP_MS) -> DataFrame:
    """How long devices stay at a project: one row per visit, for dwell-time reports."""
    run = run_folder(spark, "device_visits")
    return devices.visits(countable(_enriched(spark, tables_dir, run, once=True)), gap_ms)


def new_and_returning_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's daily visitors, split into first-time and returning ones."""
    run = run_folder(spark, "new_and_returning_devices")
    return devices.new_and_returning(countable(_enriched(spark, tables_dir, run)))


def project_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many devices each pair of projects has in common."""
    run = run_folder(spark, "project_overlap")
    sets = devices.project_sets(countable(_enriched(spark, tables_dir, run)))
    return devices.project_overlap(freeze(spark, sets, f"{run}/project_sets"))


def project_overlap_approx(
    spark: SparkSession, tables_dir: str, project: str | None = None, first_ms: int | None = None, until_ms: int | None = None
) -> DataFrame:
    """About how many devices each project shares with one (by default the busiest), over any days.

    Daily sketches are written once; other projects and days need no sightings.
    """
    run = run_folder(spark, "project_overlap_approx")
    daily = freeze(spark, devices.daily_device_sets(countable(_enriched(spark, tables_dir, run))), f"{run}/daily")
    return devices.shared_with(freeze(spark, devices.merge_days(daily, first_ms, until_ms), f"{run}/merged"), project)


def owner_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A likely project for each probe without an owner, to repair the owner table."""
    run = run_folder(spark, "owner_suggestions")
    return devices.owner_suggestions(_enriched(spark, tables_dir, run))


def peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most devices at each project at one instant of each day, for staffing and safety limits."""
    run = run_folder(spark, "peak_occupancy")
    visits = devices.visits(countable(_enriched(spark, tables_dir, run)))
    return devices.peak_occupancy(freeze(spark, devices.presence_changes(visits), f"{run}/changes"))


def frequent_routes(spark: SparkSession, tables_dir: str, share: str = "0.01") -> DataFrame:
    """The usual orders in which devices visit projects within a day, to place signs and offers."""
    run = run_folder(spark, "frequent_routes")
    visits = devices.visits(countable(_enriched(spark, tables_dir, run)))
    return devices.frequent_routes(freeze(spark, devices.daily_routes(visits), f"{run}/routes"), Decimal(share))


def probe_handover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often devices pass from one probe to another within a minute, to map which probes are neighbours."""
    return probes.handovers(dump_and_log_sightings(spark, tables_dir))


def probe_volume_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a probe's volume changed for good, such as after it was moved, blocked or replaced."""
    counts = probes.hourly_counts(dump_and_log_sightings(spark, tables_dir, once=True))
    return probes.volume_shifts(freeze(spark, counts, f"{run_folder(spark, 'probe_volume_shifts')}/counts"))
