"""Jobs over the exported source table and the rebuilt current table: history
before the log, history and log together, and counts over current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.functions.timefmt import SOURCE_TIME_ZONE, local_to_epoch_ms
from probewise.operators import changes, counting, mirror
from probewise.plans.uv import Snapshot, countable, enrich, write_result
from probewise.session import run_folder
from probewise.sources import files

_SIGHTING_KEYS = ("mmac", "mac", "dtime")


def source_time_utc(spark: SparkSession, tables_dir: str, zone: str = SOURCE_TIME_ZONE) -> DataFrame:
    """Insert time of every exported row as UTC epoch milliseconds."""
    dump = files.read_detail_dump(spark, tables_dir)
    return dump.select("dataid", local_to_epoch_ms(F.col("create_time"), zone).alias("create_time_ms"))


def dump_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rows that can be sightings: those with a ``dtime``."""
    return files.read_detail_dump(spark, tables_dir).filter(F.col("dtime").isNotNull())


def dump_quarantine(spark: SparkSession, tables_dir: str, snap: Snapshot) -> DataFrame:
    """Exported rows that are not counted, with their reason: ``null_dtime``,
    or ``null_project`` when the probe's owner row has a NULL project."""
    dump = files.read_detail_dump(spark, tables_dir)
    no_time = dump.filter(F.col("dtime").isNull()).withColumn("reject_reason", F.lit("null_dtime"))
    enriched = enrich(dump.filter(F.col("dtime").isNotNull()), snap)
    no_project = enriched.filter(F.col("matched") & F.col("proid").isNull()).select(
        *dump.columns, F.lit("null_project").alias("reject_reason")
    )
    return no_time.unionByName(no_project)


def uv_backfill_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct devices per project per 1-second window over the export;
    rejected rows are written to a quarantine with their reason."""
    run = run_folder(spark, "uv_backfill_from_dump")
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    dump_quarantine(spark, tables_dir, snap).write.mode("errorifexists").parquet(f"{run}/quarantine")
    rows = dump_sightings(spark, tables_dir).select(*_SIGHTING_KEYS)
    result = counting.distinct_per_window(countable(enrich(rows, snap)), "proid")
    return write_result(spark, result, f"{run}/result")


def dump_and_log_sightings(spark: SparkSession, tables_dir: str, once: bool = False) -> DataFrame:
    """``mmac, mac, dtime`` of the sightings of the export and the log together.
    With ``once``, a log record delivered again is left out."""
    dump = dump_sightings(spark, tables_dir).select(*_SIGHTING_KEYS)
    log = changes.sighting_rows(files.read_change_log(spark, tables_dir)).select("seq", *_SIGHTING_KEYS)
    return dump.unionByName((log.distinct() if once else log).drop("seq"))


def uv_dump_and_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result over the export and the change log together: a device seen
    in both within a window counts once."""
    run = run_folder(spark, "uv_dump_and_log")
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    dump_quarantine(spark, tables_dir, snap).write.mode("errorifexists").parquet(f"{run}/quarantine")
    result = counting.distinct_per_window(countable(enrich(dump_and_log_sightings(spark, tables_dir), snap)), "proid")
    return write_result(spark, result, f"{run}/result")


def detail_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current content of the source table, rebuilt from the log and
    written as a mirror table."""
    run = run_folder(spark, "detail_mirror")
    table = mirror.apply_log(files.read_change_log(spark, tables_dir))
    return mirror.current_rows(write_result(spark, table, f"{run}/mirror"))


def uv_over_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per project per 1-second window over the current rows,
    after updates replaced and deletes removed sightings."""
    run = run_folder(spark, "uv_over_current_rows")
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    current = mirror.current_rows(mirror.apply_log(files.read_change_log(spark, tables_dir)))
    rows = current.filter(F.col("dtime").isNotNull()).select(*_SIGHTING_KEYS)
    return counting.distinct_per_window(countable(enrich(rows, snap)), "proid")
