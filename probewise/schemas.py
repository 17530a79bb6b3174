"""Declared schemas of the tables the jobs read and write.

Every reader passes one of these to Spark instead of inferring, so a new file
with a drifting type fails loudly rather than silently changing results.
"""

from pyspark.sql import types as T

# Raw change records as captured from the source database.
CHANGE_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]
)

# Export of the source table taken before the change log starts.
DETAIL_DUMP = T.StructType(
    [
        T.StructField("dataid", T.LongType()),
        T.StructField("ranges", T.StringType()),
        T.StructField("rssi0", T.StringType()),
        T.StructField("dtime", T.LongType()),
        T.StructField("in_time", T.LongType()),
        T.StructField("mmac", T.StringType()),
        T.StructField("rid", T.StringType()),
        T.StructField("mac", T.StringType()),
        T.StructField("create_time", T.TimestampNTZType()),
    ]
)

# Owner dimension: which project each probe belongs to.
PROBE_OWNER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("mac", T.StringType()),
        T.StructField("proid", T.StringType()),
        T.StructField("probe_name", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
    ]
)

# Project changes per probe over time.
PROBE_CONFIG = T.StructType(
    [
        T.StructField("cfg_id", T.LongType()),
        T.StructField("mmac", T.StringType()),
        T.StructField("proid", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "change_log": CHANGE_LOG,
    "detail_dump": DETAIL_DUMP,
    "probe_owner": PROBE_OWNER,
    "probe_config": PROBE_CONFIG,
}

# The eight typed sighting columns, in output order.
SIGHTING_COLUMNS = ["dataid", "ranges", "rssi0", "dtime", "in_time", "mmac", "rid", "mac"]

# A typed sighting row: log position, the eight columns and the reject reason.
TYPED_DETAIL = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [
        T.StructField(c, T.LongType() if c in ("dtime", "in_time") else T.StringType())
        for c in SIGHTING_COLUMNS
    ]
    + [T.StructField("reject_reason", T.StringType())]
)

# Result of the unique-visitor jobs.
UV_RESULT = T.StructType(
    [
        T.StructField("proid", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
    ]
)
