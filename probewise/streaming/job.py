"""The whole live job, started or resumed by one call on a state folder.

Four streams, each with a checkpoint of its own: the log is parsed into
sightings and rejects, final windows are appended to the result table,
sightings that cannot be counted go to a quarantine, and each result becomes a
text line. What has to outlive a stop lies in the folder: progress, open
windows, results, and the number of sightings dropped as late.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from probewise import schemas
from probewise.functions.timefmt import fits_timestamp
from probewise.operators.devices import VISIT_GAP_MS, named_devices
from probewise.plans.uv import Snapshot, countable, enrich
from probewise.streaming import ingest, uv

TO_THE_END = {"availableNow": True}
VISIT = "proid string, mac string, start_time bigint, end_time bigint, sightings bigint, run int"
RESULT = T.StructType([*schemas.UV_RESULT.fields, T.StructField("run", T.IntegerType())])
_STARTS = "run int"
_PARTITIONS = "state_partitions int"
_DROPS = "batch_id bigint, dropped bigint"


def _store(spark: SparkSession, folder: str, row: tuple, schema: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").json(folder)


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).json(folder)
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], schema)


class LateDrops(StreamingQueryListener):
    """Stores how many sightings each batch of the query ``name`` drops as late.

    A query only remembers its last progress reports, and none after a stop.
    Reports follow a batch: one cut off by a crash at that very moment is lost.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark, self._folder, self._name = spark, folder, name
        self._run_id: str | None = None
        self._ended = threading.Event()
        self._ended.set()

    def wait(self, seconds: float = 600) -> None:
        """Return once all reports of the ended query are stored; at once if none was started."""
        if not self._ended.wait(seconds):
            raise TimeoutError("the last reports of the ended query did not arrive")

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._run_id = str(event.runId)
            self._ended.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name != self._name:
            return
        # A row dropped by one operator never reaches the next, so drops add up.
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        if dropped:
            _store(self._spark, self._folder, (progress.batchId, dropped), _DROPS)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run_id:
            self._ended.set()


@dataclass
class LiveJob:
    """A started job; ``queries`` are its running streams, none if it ran to the end."""

    spark: SparkSession
    state_dir: str
    run: int
    schema: T.StructType | str = RESULT
    queries: list[StreamingQuery] = field(default_factory=list)
    listener: LateDrops | None = None

    def results(self) -> DataFrame:
        """The final windows or visits, with the ``run`` that emitted each."""
        return self.spark.read.schema(self.schema).parquet(f"{self.state_dir}/result")

    def dropped_late(self) -> int:
        """Sightings dropped as late by all runs so far; a batch that had to run again counts once."""
        per_batch = _stored(self.spark, f"{self.state_dir}/late_drops", _DROPS).groupBy("batch_id").agg(F.max("dropped").alias("n"))
        return per_batch.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def stop(self) -> None:
        """Stop the running streams; the next start resumes them."""
        for query in self.queries:
            query.stop()
        if self.listener:
            self.listener.wait()
            self.spark.streams.removeListener(self.listener)
        self.queries, self.listener = [], None


def start(
    spark: SparkSession, log_stream: DataFrame, owner: DataFrame, state_dir: str,
    delay_ms: int = 0, window_ms: int = 1000, follow: bool = False, state_partitions: int | None = None,
) -> LiveJob:
    """Count distinct devices per project and window: start on ``state_dir``, or resume where the job stopped.

    Works through what the log holds and returns, or with ``follow`` keeps
    running, with a checkpoint every 5 seconds, until ``stop``. Each start takes a
    new snapshot of ``owner``. One job at a time may use a folder.

    Open windows are kept in ``state_partitions`` parts, by default one for each
    core of the first start. The folder keeps the number for good; a later start
    that asks for another one fails.
    """

    def windows(sightings: DataFrame) -> DataFrame:
        return uv.windowed_distinct(sightings, "proid", window_ms=window_ms, delay_ms=delay_ms)

    return _start(spark, log_stream, owner, state_dir, windows, RESULT, True, follow, state_partitions)


def start_visits(
    spark: SparkSession, log_stream: DataFrame, owner: DataFrame, state_dir: str,
    gap_ms: int = VISIT_GAP_MS, delay_ms: int = 0, follow: bool = False, state_partitions: int | None = None,
) -> LiveJob:
    """Report each visit of a device to a project once it is over; otherwise like :func:`start`.

    A visit is over when no sighting that is still accepted can belong to it:
    ``gap_ms`` after its last one, by the log's own clock. Sightings whose ``mac``
    names no device are left out.
    """

    def visits(sightings: DataFrame) -> DataFrame:
        return uv.finished_sessions(named_devices(sightings), ["proid", "mac"], gap_ms, delay_ms)

    return _start(spark, log_stream, owner, state_dir, visits, VISIT, False, follow, state_partitions)


def _state_partitions(spark: SparkSession, state_dir: str, wanted: int | None) -> int:
    """The number of state partitions that the first start has fixed."""
    folder = f"{state_dir}/state_partitions"
    row = _stored(spark, folder, _PARTITIONS).first()
    if row is None:
        row = (wanted or spark.sparkContext.defaultParallelism,)
        _store(spark, folder, row, _PARTITIONS)
    if wanted not in (None, row[0]):
        raise ValueError(f"{state_dir} keeps its state in {row[0]} partitions, not {wanted}; start on a new folder to change that")
    return row[0]


def _start(
    spark: SparkSession, log_stream: DataFrame, owner: DataFrame, state_dir: str,
    final_rows: Callable[[DataFrame], DataFrame], schema: T.StructType | str, with_lines: bool, follow: bool, state_partitions: int | None,
) -> LiveJob:
    partitions = _state_partitions(spark, state_dir, state_partitions)
    run = 1 + (_stored(spark, f"{state_dir}/starts", _STARTS).agg(F.max("run")).first()[0] or 0)
    _store(spark, f"{state_dir}/starts", (run,), _STARTS)
    snap = Snapshot(spark, owner, f"{state_dir}/owners/{run}")
    name = f"windows-{uuid.uuid4().hex[:12]}"
    job = LiveJob(spark, state_dir, run, schema, listener=LateDrops(spark, f"{state_dir}/late_drops", name))

    def checkpoint(of: str) -> str:
        return f"{state_dir}/checkpoints/{of}"

    def parse(trigger: dict) -> StreamingQuery:
        return ingest.ingest_stream(log_stream, f"{state_dir}/typed", checkpoint("typed"), trigger)

    def sightings() -> DataFrame:
        return enrich(ingest.sighting_stream(spark, f"{state_dir}/typed"), snap)

    def append(rows: DataFrame, to: str, trigger: dict, query_name: str | None = None) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint(to)).trigger(**trigger)
        return (writer.queryName(query_name) if query_name else writer).start(f"{state_dir}/{to}")

    def count(trigger: dict) -> StreamingQuery:
        with ingest.state_settings(spark, partitions):
            return append(final_rows(countable(sightings())).withColumn("run", F.lit(run)), "result", trigger, name)

    def set_aside(trigger: dict) -> StreamingQuery:
        no_project = F.col("matched") & F.col("proid").isNull()
        reason = F.when(no_project, "null_project").when(~fits_timestamp(F.col("dtime")), "time_out_of_range")
        uncounted = sightings().withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())
        return append(uncounted.drop("proid", "matched"), "quarantine", trigger)

    def report(trigger: dict) -> StreamingQuery:
        windows = spark.readStream.schema(RESULT).parquet(f"{state_dir}/result")
        return uv.report_lines(windows, checkpoint("lines"), f"{state_dir}/lines", trigger)

    spark.streams.addListener(job.listener)
    # Each step reads a table that the one before writes.
    steps = ((parse,), (count, set_aside), *([(report,)] if with_lines else []))
    following = False
    try:
        for step in steps:
            job.queries = [stream(TO_THE_END) for stream in step]
            for query in job.queries:
                ingest.run_to_end(query)
        job.listener.wait()
        job.queries = []
        if follow:
            for stream in chain(*steps):
                job.queries.append(stream(ingest.DEFAULT_TRIGGER))
            following = True
    finally:
        if not following:
            job.stop()
    return job
