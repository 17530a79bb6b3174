"""The live job as a stream: exact distinct devices per project and window.

Sightings stream from the ingested table, are enriched from a frozen owner
snapshot (a stream-static join, broadcast behind the row-count check), and
are counted per 1-second event-time window with zero tolerated disorder:

* the watermark is the largest counted ``dtime`` minus the delay;
* state holds one row per (window, project, device), deduplicated, and the
  count per (window, project) is an aggregate over it; both are evicted once
  the watermark passes the window end, so state stays bounded;
* a window is appended once, when final; a sighting for a window that is
  already final is dropped and counted in the query progress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probewise.functions.render import uv_line
from probewise.functions.timefmt import FIRST_MS, fits_timestamp, millis_to_timestamp
from probewise.streaming.ingest import DEFAULT_TRIGGER


def windowed_distinct(
    enriched: DataFrame,
    key: str = "proid",
    time_col: str = "dtime",
    window_ms: int = 1000,
    offset_ms: int = 0,
    delay_ms: int = 0,
) -> DataFrame:
    """``key, total, start_time, end_time`` from a stream, final windows only
    (append mode). A NULL device counts as one value. Times that no timestamp
    can hold are left out: they would stop the stream.

    A new stream's watermark stands at 1970 and would drop what came before,
    so event time is counted from the first time a timestamp can hold."""
    size = f"{window_ms} milliseconds"
    offset = f"{(offset_ms - FIRST_MS) % window_ms} milliseconds"
    timed = (
        enriched.filter(fits_timestamp(F.col(time_col)))
        .select(key, "mac", millis_to_timestamp(F.col(time_col) - FIRST_MS).alias("event_time"))
        .withWatermark("event_time", f"{delay_ms} milliseconds")
        .withColumn("window", F.window("event_time", size, size, offset))
    )
    devices = timed.dropDuplicates(["window", key, "mac"])
    return devices.groupBy("window", key).agg(F.count(F.lit(1)).alias("total")).select(
        key,
        "total",
        (F.unix_millis(F.col("window.start")) + FIRST_MS).alias("start_time"),
        (F.unix_millis(F.col("window.end")) + FIRST_MS).alias("end_time"),
    )


def finished_sessions(sightings: DataFrame, keys: Sequence[str], gap_ms: int, delay_ms: int = 0) -> DataFrame:
    """``*keys, start_time, end_time, sightings`` from a stream, once a session is over (append mode).

    A sighting up to ``gap_ms`` after the one before belongs to the same session.
    A session is over when the watermark, the largest ``dtime`` less ``delay_ms``,
    is more than ``gap_ms`` past its last sighting; a sighting as old as that on
    arrival is late and dropped. State holds open sessions with the log positions
    of their sightings, so that a record delivered again counts once. Times that
    no timestamp can hold are left out, and event time is counted as in
    :func:`windowed_distinct`.
    """
    timed = (
        sightings.filter(fits_timestamp(F.col("dtime")))
        .select(*keys, "seq", millis_to_timestamp(F.col("dtime") - FIRST_MS).alias("event_time"))
        .withWatermark("event_time", f"{delay_ms} milliseconds")
    )
    # A session ends before its window does.
    session = F.session_window("event_time", f"{gap_ms + 1} milliseconds").alias("session")
    found = timed.groupBy(*keys, session).agg(F.collect_set("seq").alias("seqs"))
    return found.select(
        *keys,
        (F.unix_millis(F.col("session.start")) + FIRST_MS).alias("start_time"),
        (F.unix_millis(F.col("session.end")) + (FIRST_MS - gap_ms - 1)).alias("end_time"),
        F.size("seqs").cast("long").alias("sightings"),
    )


def report_lines(
    counts: DataFrame, checkpoint: str, path: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Print each final window as ``UvCount{mmac='P', total=T, startTime=S, endTime=E}``.

    Lines go to a text sink under ``path``, or to the console without one.
    """
    lines = counts.select(
        uv_line(F.col("proid"), F.col("total"), F.col("start_time"), F.col("end_time")).alias("value")
    )
    writer = lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if path is None:
        return writer.format("console").option("truncate", "false").start()
    return writer.format("text").start(path)
