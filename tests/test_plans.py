"""Physical plans: broadcast only under the size check, the other way past it,
pushdown into the scan, and no Python evaluation anywhere."""

from __future__ import annotations

from pyspark.sql import functions as F

from probewise.operators import changes, counting, dimension
from probewise.plans import changes as change_jobs
from probewise.plans import uv
from probewise.sources import files
from tests.helpers import bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_past_the_limit_is_a_shuffle_join_with_the_same_rows(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    snap = uv.Snapshot(spark, files.read_probe_owner(spark, folder), f"{scratch}/snap")
    rows = changes.sighting_rows(files.read_change_log(spark, folder)).select("seq", "mmac", "mac", "dtime")
    small = dimension.lookup_default(rows, snap.df, snap.rows, snapshot_bytes=snap.bytes)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = dimension.lookup_default(rows, snap.df, snap.rows, snapshot_bytes=dimension.BROADCAST_BYTE_LIMIT + 1)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert bag(large.collect()) == bag(small.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_counting_plan_prunes_pushes_and_stays_in_the_jvm(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    snap = uv.Snapshot(spark, files.read_probe_owner(spark, folder), f"{scratch}/snap")
    rows = changes.sighting_rows(files.read_change_log(spark, folder))
    result = counting.distinct_per_window(uv.countable(uv.enrich(rows, snap)), "proid")
    plan = result._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "StringContains(topic,.footfall.data_detail)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "value" in line]
    assert read == ["ReadSchema: struct<topic:string,value:string>"]  # captured_at and seq pruned
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan
    assert result.filter(F.col("total") < 1).count() == 0


def test_jobs_that_read_sightings_twice_parse_the_log_once(spark, data_root):
    """Their result comes from written sightings, not from a second pass over the raw values."""
    for job in (change_jobs.late_sightings, change_jobs.probe_device_trace, uv.stream_loss_by_window):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert "change_log" not in plan and "from_json" not in plan
