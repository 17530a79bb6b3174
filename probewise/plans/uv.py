"""Unique-visitor jobs: exact distinct devices per project (or probe) and window.

The flagship is :func:`uv_by_project_second`, the batch form of the live job:
change log -> one parse into sightings and quarantine -> frozen owner snapshot
-> lookup with default project -> exact distinct devices per 1-second window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.functions import render
from probewise.functions.timefmt import window_end
from probewise.operators import audit, changes, counting, dimension
from probewise.plans import ingest as ingest_stage
from probewise.session import run_folder
from probewise.sources import files


class Snapshot:
    """A frozen owner dimension with its measured size, for the broadcast check."""

    def __init__(self, spark: SparkSession, owner: DataFrame, path: str):
        self.df = dimension.freeze(spark, dimension.dim_snapshot(owner), path)
        self.rows, self.bytes = dimension.measure(self.df)


def enrich(sightings: DataFrame, snap: Snapshot) -> DataFrame:
    """Sightings with ``proid`` and ``matched`` from the snapshot."""
    return dimension.lookup_default(sightings, snap.df, snap.rows, snapshot_bytes=snap.bytes)


def countable(enriched: DataFrame) -> DataFrame:
    """Drop sightings whose owner row has a NULL project; they cannot be keyed."""
    return enriched.filter(~(F.col("matched") & F.col("proid").isNull()))


def quarantine_unowned(table: DataFrame, snap: Snapshot, path: str) -> None:
    """Write the sightings of an ingested ``table`` that :func:`countable` drops, with their reason."""
    sightings = table.filter(F.col("status") == ingest_stage.SIGHTING).select("seq", "topic", "mmac")
    unowned = enrich(sightings, snap).filter(F.col("matched") & F.col("proid").isNull())
    unowned.select("seq", "topic", F.lit("null_project").alias("reject_reason")).write.mode("errorifexists").parquet(path)


def _project_sightings(spark: SparkSession, tables_dir: str, run: str):
    """Owner snapshot and the sightings straight from the log, without a quarantine."""
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    return snap, _log_sightings(spark, tables_dir)


def _log_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.sighting_rows(files.read_change_log(spark, tables_dir))


def write_result(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result table and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def uv_by_project_second(spark: SparkSession, tables_dir: str, window_ms: int = 1000) -> DataFrame:
    """Exact distinct devices per project per 1-second event-time window.

    Steps: keep the selected table, quarantine rejected records and sightings
    without a project with their reason, freeze one owner snapshot at job start, write the result table.
    """
    run = run_folder(spark, "uv_by_project_second")
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")
    staged = ingest_stage.ingest(spark, files.read_change_log(spark, tables_dir), f"{run}/typed")
    quarantine_unowned(staged.table, snap, f"{run}/quarantine_project")
    result = counting.distinct_per_window(countable(enrich(staged.sightings, snap)), "proid", size_ms=window_ms)
    return write_result(spark, result, f"{run}/result")


def uv_by_project_offset_window(
    spark: SparkSession, tables_dir: str, size_ms: int = 2000, offset_ms: int = 1000
) -> DataFrame:
    """Distinct devices per project over tumbling windows shifted by an offset."""
    run = run_folder(spark, "uv_by_project_offset_window")
    snap, rows = _project_sightings(spark, tables_dir, run)
    return counting.distinct_per_window(
        countable(enrich(rows, snap)), "proid", size_ms=size_ms, offset_ms=offset_ms
    )


def uv_by_project_approx(spark: SparkSession, tables_dir: str, window_ms: int = 1000, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct devices per project and window with bounded memory."""
    run = run_folder(spark, "uv_by_project_approx")
    snap, rows = _project_sightings(spark, tables_dir, run)
    return counting.approx_distinct_per_window(
        countable(enrich(rows, snap)), "proid", size_ms=window_ms, lg_config_k=lg_config_k
    )


def uv_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed output of the live job, one line per project window, also
    written to a text sink."""
    run = run_folder(spark, "uv_report_lines")
    snap, rows = _project_sightings(spark, tables_dir, run)
    result = counting.distinct_per_window(countable(enrich(rows, snap)), "proid")
    lines = result.select(
        render.uv_line(F.col("proid"), F.col("total"), F.col("start_time"), F.col("end_time")).alias("line")
    )
    lines.write.mode("errorifexists").text(f"{run}/lines")
    return spark.read.schema("line string").text(f"{run}/lines")


def uv_by_probe_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per probe per 1-second window, without the project lookup."""
    rows = _log_sightings(spark, tables_dir)
    return counting.distinct_per_window(rows, "mmac")


def sightings_by_probe_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings (distinct log positions) per probe per 1-second window, with a
    ``probe count`` line."""
    rows = _log_sightings(spark, tables_dir)
    counts = counting.distinct_rows_per_window(rows, "mmac")
    return counts.withColumn("line", render.key_count_line(F.col("mmac"), F.col("sightings")))


def uv_by_probe_arrival(spark: SparkSession, tables_dir: str, size_ms: int = 2000, offset_ms: int = 1000) -> DataFrame:
    """Distinct devices per probe per arrival-time window (``in_time``), 2 s offset 1 s."""
    rows = _log_sightings(spark, tables_dir)
    arrived = rows.filter(F.col("in_time").isNotNull())
    return counting.distinct_per_window(arrived, "mmac", time_col="in_time", size_ms=size_ms, offset_ms=offset_ms)


def sightings_by_probe_arrival(
    spark: SparkSession, tables_dir: str, size_ms: int = 2000, offset_ms: int = 1000
) -> DataFrame:
    """Sightings per probe per arrival-time window, with a ``probe count`` line."""
    rows = _log_sightings(spark, tables_dir)
    arrived = rows.filter(F.col("in_time").isNotNull())
    counts = counting.distinct_rows_per_window(
        arrived, "mmac", time_col="in_time", size_ms=size_ms, offset_ms=offset_ms
    )
    return counts.withColumn("line", render.key_count_line(F.col("mmac"), F.col("sightings")))


def uv_by_project_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct devices per project per minute, for dashboards that read
    coarser windows; counted from the sightings, not summed from seconds."""
    return uv_by_project_second(spark, tables_dir, window_ms=60_000)


def stream_loss_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the zero-delay live stream loses against the backfill, per project
    and 1-second window: exact total, on-time total and dropped sightings.

    Lateness is judged as the live stream judges it with one record per
    trigger, in log order: the watermark is the largest time of the counted
    sightings before it. Use it to pick the tolerated disorder of the live job.
    """
    run = run_folder(spark, "stream_loss_by_window")
    snap, rows = _project_sightings(spark, tables_dir, run)
    enriched = countable(enrich(rows.select("seq", "dtime", "mmac", "mac"), snap))
    # The audit reads its input twice.
    counted = dimension.freeze(spark, enriched.select("seq", "dtime", "proid", "mac"), f"{run}/sightings")
    marked = audit.mark_late(counted)
    return audit.stream_loss_by_window(marked, "proid")


def uv_by_project_hour_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per project per hour, rolled up from
    stored per-second sketches (relative standard error about 1.6%).

    The per-second sketches are written once as a table; any coarser window
    is then a merge of small binary sketches instead of a new pass over the
    sightings.
    """
    run = run_folder(spark, "uv_by_project_hour_sketch")
    snap, rows = _project_sightings(spark, tables_dir, run)
    sketches = counting.sketch_per_window(countable(enrich(rows, snap)), "proid")
    stored = write_result(spark, sketches, f"{run}/sketches_1s")
    return counting.rollup_sketches(stored, "proid", 3_600_000)


def recount_changed_windows(spark: SparkSession, tables_dir: str, first_until_us: int | None = None) -> DataFrame:
    """Corrections of published totals for the windows that late sightings changed.

    Totals are first published from the records captured up to ``first_until_us``
    (epoch microseconds, by default the middle of the log's span), for windows that
    were over by then. The published table, ``totals``, keeps each total with the
    ``version`` that set it; corrections are appended, and the highest version of
    a window is in force.
    """
    run = run_folder(spark, "recount_changed_windows")
    log = files.read_change_log(spark, tables_dir)
    captured = F.unix_micros("captured_at")
    if first_until_us is None:
        first, last = log.agg(F.min(captured), F.max(captured)).first()
        first_until_us = 0 if first is None else (first + last) // 2
    snap = Snapshot(spark, files.read_probe_owner(spark, tables_dir), f"{run}/dim_snapshot")

    def devices(rows: DataFrame, name: str) -> DataFrame:
        sightings = countable(enrich(changes.sighting_rows(rows).select("dtime", "mmac", "mac"), snap))
        return dimension.freeze(spark, counting.window_devices(sightings), f"{run}/{name}")

    def publish(totals: DataFrame, version: int) -> None:
        own = totals.select("proid", "old_total", "total", "start_time", window_end(F.col("start_time")).alias("end_time"))
        own.write.mode("errorifexists").parquet(f"{run}/totals/version={version}")

    counted = devices(log.filter(captured <= first_until_us), "counted")
    until = counted.agg(F.max("last")).first()[0]
    over = window_end(F.col("start_time")) <= F.lit(until).cast("long")
    counted = counted.filter(over)
    first_totals = counted.groupBy("proid", "start_time").agg(F.count(F.lit(1)).alias("total"))
    publish(first_totals.withColumn("old_total", F.lit(None).cast("long")), 1)
    arrived = devices(log.filter(captured > first_until_us), "arrived").filter(over)
    publish(counting.recount_windows(counted, arrived), 2)
    return spark.read.parquet(f"{run}/totals").filter("version = 2").drop("version")
