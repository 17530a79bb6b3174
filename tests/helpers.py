"""Small builders for change records used across tests."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from probewise import schemas

DETAIL_TOPIC = "s.footfall.data_detail"


def record(after, op="c", before=None, extra=None) -> str:
    env = {"before": before, "after": after, "op": op}
    if extra:
        env.update(extra)
    return json.dumps(env)


def sighting(dataid, mmac, mac, dtime, in_time=None, **more) -> dict:
    row = {"DATAID": dataid, "RANGES": 3.5, "RSSI0": -60, "DTIME": dtime, "IN_TIME": in_time if in_time is not None else dtime + 100, "MMAC": mmac, "RID": "r1"}
    if mac is not None:
        row["MAC"] = mac
    row.update(more)
    return row


def change_log(spark: SparkSession, rows) -> DataFrame:
    """rows: (seq, topic, value) tuples; captured_at follows seq."""
    data = [(seq, topic, value, None) for seq, topic, value in rows]
    df = spark.createDataFrame(data, schemas.CHANGE_LOG)
    from pyspark.sql import functions as F

    return df.withColumn("captured_at", F.timestamp_seconds(F.col("seq") + F.lit(1_700_000_000)))


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
