"""Jobs over the raw change records: reading, selecting, binding and auditing.

Each job takes the Spark session and the folder holding the tables, and
returns a DataFrame; jobs that must persist something write it below the
session's checkpoint folder first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.operators import audit, changes, dimension
from probewise.plans import ingest as ingest_stage
from probewise.plans.uv import Snapshot
from probewise.session import run_folder
from probewise.sources import files


def change_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change record with ``op``, the ``after`` map and a ``parsed`` flag."""
    return changes.change_envelope(files.read_change_log(spark, tables_dir))


def topic_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source database and table of every change record, from its topic."""
    return changes.topic_origin(files.read_change_log(spark, tables_dir, spread=False))


def table_selection(
    spark: SparkSession,
    tables_dir: str,
    databases=changes.DEFAULT_DATABASES,
    tables=changes.DEFAULT_TABLES,
) -> DataFrame:
    """Change records of the configured databases and tables, columns unchanged."""
    return changes.select_tables(files.read_change_log(spark, tables_dir, spread=False), databases, tables)


def op_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of change (CREATE, UPDATE, DELETE, READ) of every record."""
    return changes.op_tagging(files.read_change_log(spark, tables_dir))


def after_image_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected records reduced to ``{"after": {...}}`` without null members."""
    return changes.after_image(changes.select_tables(files.read_change_log(spark, tables_dir)))


def typed_detail(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every candidate record bound to the typed sighting columns or tagged with
    a reject reason; rejected records also go to a quarantine table."""
    if strict:
        return changes.typed_detail(files.read_change_log(spark, tables_dir), strict=True)
    run = run_folder(spark, "typed_detail")
    staged = ingest_stage.ingest(spark, files.read_change_log(spark, tables_dir), f"{run}/typed")
    return staged.table.select("seq", *[c for c in changes.SIGHTING_COLUMNS], "reject_reason")


def start_latest(spark: SparkSession, tables_dir: str, start_at: dt.datetime | None = None) -> DataFrame:
    """Change records committed strictly after the job's start instant.

    Without ``start_at`` the log is replayed as if the job had been started
    halfway through its capture span, so history before that point is skipped.
    For a running stream that resumes from its checkpoint, see
    :func:`probewise.streaming.ingest.start_position`.
    """
    log = files.read_change_log(spark, tables_dir, spread=False)
    if start_at is None:
        us = F.unix_micros("captured_at")
        lo, hi = log.agg(F.min(us), F.max(us)).first()
        if lo is None:
            return log
        return changes.start_after(log, F.timestamp_micros(F.lit((lo + hi) // 2)))
    return changes.start_after(log, start_at)


def probe_device_trace(
    spark: SparkSession, tables_dir: str, probe: str | None = None, device: str | None = None
) -> DataFrame:
    """All sightings of one probe (and optionally one device), typed.

    Without ``probe`` the busiest probe of the log is traced.
    """
    rows = changes.sighting_rows(files.read_change_log(spark, tables_dir))
    if probe is None:
        # Read twice below, parsed once.
        rows = dimension.freeze(spark, rows, f"{run_folder(spark, 'probe_device_trace')}/sightings")
        top = (
            rows.filter(F.col("mmac").isNotNull())
            .groupBy("mmac")
            .count()
            .orderBy(F.desc("count"), F.asc("mmac"))
            .first()
        )
        if top is None:
            return rows.filter(F.lit(False))
        probe = top["mmac"]
    return changes.probe_filter(rows, probe, device)


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log positions delivered more than once, with their number of copies."""
    return audit.redelivered_records(files.read_change_log(spark, tables_dir, spread=False).select("seq"))


def quarantine_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected change record with its raw value and reason, for repair.

    Sightings whose owner row has a NULL project are listed as ``null_project``:
    they bind, but no project can count them.
    """
    run = run_folder(spark, "quarantine_samples")
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    log = changes.detail_candidates(files.read_change_log(spark, tables_dir), changes.DEFAULT_DATABASES, changes.DEFAULT_TABLES)
    bound = changes.bind_records(log, keep=("seq", "topic", "value", "captured_at"))
    owned = dimension.lookup_default(bound, snap.df, snap.rows, snapshot_bytes=snap.bytes)
    no_project = F.when(F.col("matched") & F.col("proid").isNull(), "null_project")
    reasons = owned.withColumn("reject_reason", F.coalesce("reject_reason", no_project))
    return reasons.filter(F.col("reject_reason").isNotNull()).select("seq", "topic", "reject_reason", "value", "captured_at")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per topic and reason, as listed by :func:`quarantine_samples`."""
    return audit.reject_counts(quarantine_samples(spark, tables_dir).select("topic", "reject_reason"))


def arrival_lag_by_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per probe: sightings, largest and mean lag from sighting to insert, and
    how many arrived over a second late."""
    return audit.arrival_lag_by_probe(changes.sighting_rows(files.read_change_log(spark, tables_dir)))


def lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile of the lag per probe, merged from stored daily sketches."""
    sketches = audit.lag_sketches(changes.sighting_rows(files.read_change_log(spark, tables_dir)))
    return audit.lag_percentiles(dimension.freeze(spark, sketches, f"{run_folder(spark, 'lag_percentiles')}/daily"))


def late_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings a zero-delay event-time stream reading the log in order would drop."""
    rows = changes.sighting_rows(files.read_change_log(spark, tables_dir)).select("seq", "dtime")
    # The audit reads its input twice.
    return audit.late_sightings(dimension.freeze(spark, rows, f"{run_folder(spark, 'late_sightings')}/sightings"))


def lost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that show that the capture missed changes before them, such as while it was down."""
    return audit.lost_changes(files.read_change_log(spark, tables_dir))
