"""Processing-time views and live lookups of a running sighting stream.

Processing time is the wall clock of the stream: each micro-batch stamps its
rows with the batch's current time. Windows on that stamp are tumbling,
2 seconds long and shifted by 1 second. In update mode every trigger emits the
windows it changed; state for a window is dropped once the stamp has moved
past its end, so windows close as the clock advances.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewise.functions.binding import probe_name
from probewise.functions.render import key_count_line
from probewise.operators import config
from probewise.streaming.ingest import DEFAULT_TRIGGER, state_settings
from probewise.streaming.uv import finished_sessions

LIVE_WINDOW_MS = 2000
LIVE_OFFSET_MS = 1000
RELOAD_TRIGGER = {"processingTime": "2 seconds"}
ALERT = "mmac string, last_seen bigint"


def _stamped(sightings: DataFrame, window_ms: int, offset_ms: int) -> DataFrame:
    size = f"{window_ms} milliseconds"
    return (
        sightings.withColumn("arrival", F.current_timestamp())
        .withWatermark("arrival", "0 seconds")
        .withColumn("window", F.window("arrival", size, size, f"{offset_ms} milliseconds"))
    )


def _bounds(df: DataFrame) -> list:
    return [
        F.unix_millis(F.col("window.start")).alias("start_time"),
        F.unix_millis(F.col("window.end")).alias("end_time"),
    ]


def distinct_by_clock(
    sightings: DataFrame, key: str = "mmac", window_ms: int = LIVE_WINDOW_MS, offset_ms: int = LIVE_OFFSET_MS
) -> DataFrame:
    """Distinct devices per key and processing-time window (update mode)."""
    devices = _stamped(sightings, window_ms, offset_ms).dropDuplicates(["window", key, "mac"])
    counts = devices.groupBy("window", key).agg(F.count(F.lit(1)).alias("total"))
    return counts.select(key, "total", *_bounds(counts))


def partial_counts_by_clock(
    batch: DataFrame, key: str = "mmac", window_ms: int = LIVE_WINDOW_MS, offset_ms: int = LIVE_OFFSET_MS
) -> DataFrame:
    """Sightings per key and processing-time window within one micro-batch.

    Partial counts of the same window from different batches add up, so the
    running total is a sum over what was emitted.
    """
    size = f"{window_ms} milliseconds"
    stamped = batch.withColumn(
        "window", F.window(F.current_timestamp(), size, size, f"{offset_ms} milliseconds")
    )
    counts = stamped.groupBy("window", key).agg(F.count(F.lit(1)).alias("sightings"))
    return counts.select(
        key, "sightings", *_bounds(counts), key_count_line(F.col(key), F.col("sightings")).alias("line")
    )


def append_batches(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append each micro-batch (optionally transformed) to a Parquet table.

    Each attempt at a batch writes its own folder ``batch_id=<id>/attempt=<x>``.
    A batch replayed after a restart is skipped once an earlier attempt
    committed (Spark's ``_SUCCESS`` marker), so each batch lands exactly once;
    an attempt cut short leaves only a hidden ``_temporary`` folder, which
    readers ignore, and is simply written again. Nothing is ever deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{table_path}/batch_id={batch_id}"
        if _committed(batch.sparkSession, folder):
            return
        out = transform(batch) if transform else batch
        out.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex[:12]}")

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or RELOAD_TRIGGER))
        .start()
    )


def _committed(spark: SparkSession, batch_folder: str) -> bool:
    """True when some attempt at this batch finished its write."""
    try:
        spark.read.format("text").load(f"{batch_folder}/*/_SUCCESS")
    except AnalysisException:
        return False
    return True


def read_batches(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """The committed rows of a table written by :func:`append_batches`, with
    ``batch_id``; the attempt folder is dropped. With a
    ``schema``, a table without batches gives no rows."""
    if not schema:
        return spark.read.parquet(table_path).drop("attempt")
    columns = f"{schema}, batch_id bigint, attempt string"
    try:
        return spark.read.schema(columns).parquet(table_path).drop("attempt")
    except AnalysisException:  # no batch was written yet
        return spark.createDataFrame([], columns).drop("attempt")


def refreshing_lookup(load_config: Callable[[], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A micro-batch transform that reloads the configuration on every batch
    and keys each sighting by the configuration in force when it arrived."""

    def transform(batch: DataFrame) -> DataFrame:
        intervals = config.config_intervals(load_config())
        return config.lookup_as_of(batch, intervals)

    return transform


def silence_alerts(
    sightings: DataFrame, table_path: str, checkpoint: str, limit_ms: int, delay_ms: int = 0,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append ``mmac, last_seen`` to a table whenever a probe has been silent for ``limit_ms``.

    The sightings of all probes are the clock, so a stopped log raises no alerts.
    A probe's case and padding don't matter. A probe that reports again can fall
    silent again; a restart on the same checkpoint repeats and loses no alert.
    """
    named = sightings.withColumn("mmac", probe_name(F.col("mmac"))).filter(F.col("mmac").isNotNull())
    alerts = finished_sessions(named, ["mmac"], limit_ms, delay_ms).select("mmac", F.col("end_time").alias("last_seen"))
    with state_settings(sightings.sparkSession, state_partitions or sightings.sparkSession.sparkContext.defaultParallelism):
        writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start(table_path)
