"""Every job returns its documented columns with stable types."""

from __future__ import annotations

import pytest

from probewise import schemas
from probewise.plans import changes
from probewise.session import run_folder
from probewise.sources import files

UV = "proid:string,total:bigint,start_time:bigint,end_time:bigint"
TYPED = "seq:bigint,dataid:string,ranges:string,rssi0:string,dtime:bigint,in_time:bigint,mmac:string,rid:string,mac:string"
LOG = "seq:bigint,topic:string,value:string,captured_at:timestamp"
PROBE_UV = "mmac:string,total:bigint,start_time:bigint,end_time:bigint"
PROBE_SIGHTINGS = "mmac:string,sightings:bigint,start_time:bigint,end_time:bigint,line:string"


@pytest.fixture(scope="module")
def empty_log(spark, data_root):
    """The side tables with a change log and an export without records."""
    folder = run_folder(spark, "no-records")
    for name in schemas.TABLE_SCHEMAS:
        table = files.read_table(spark, f"{data_root}/sf0.001", name)
        (table.limit(0) if name in ("change_log", "detail_dump") else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rejected_records_are_listed_whole(spark, data_root):
    """As many records for each topic and reason as the summary counts, each with its own value."""
    tables = f"{data_root}/odd"
    found = changes.quarantine_samples(spark, tables)
    log = files.read_change_log(spark, tables).select("seq", "topic", "value", "captured_at")
    assert found.drop("reject_reason").exceptAll(log).count() == 0
    counts = {(r.topic, r.reject_reason): r["count"] for r in found.groupBy("topic", "reject_reason").count().collect()}
    assert counts == {(r.topic, r.reject_reason): r.records for r in changes.reject_summary(spark, tables).collect()}
