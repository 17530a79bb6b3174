"""Continuous mirror of the source table from its change records.

The stream is stateless: it binds each record into a set or delete event
keyed by ``dataid`` and appends it to an event table through a file sink, so
each record lands once and a stopped job resumes after the last applied
position kept in its checkpoint. The mirror itself is the latest event per
``dataid`` (deletes removing the key): one aggregation over the event table,
written out as the current table whenever it is needed. Work per micro-batch
is proportional to the batch, never to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from probewise.operators import mirror
from probewise.streaming.ingest import DEFAULT_TRIGGER

EVENTS = (
    "dataid string, seq bigint, ranges string, rssi0 string, dtime bigint, in_time bigint, "
    "mmac string, rid string, mac string, is_delete boolean"
)


def mirror_events_stream(
    log_stream: DataFrame, events_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start appending set and delete events of the log to ``events_path``."""
    return (
        mirror.change_events(log_stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start(events_path)
    )


def current_rows(spark: SparkSession, events_path: str) -> DataFrame:
    """The mirror as of the last committed micro-batch, one row per live ``dataid``."""
    return mirror.current_rows(mirror.latest_events(spark.read.schema(EVENTS).parquet(events_path)))
