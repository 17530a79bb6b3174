"""Text renderings of results, for line-oriented sinks and log readers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printed form of one project-window result. The label ``mmac`` is kept as the
# printed name of the project, because readers of the existing output rely on it.
UV_LINE_FORMAT = "UvCount{mmac='%s', total=%d, startTime=%d, endTime=%d}"


def uv_line(proid: Column, total: Column, start: Column, end: Column) -> Column:
    """``UvCount{mmac='P', total=T, startTime=S, endTime=E}``; NULL prints as null."""
    return F.format_string(UV_LINE_FORMAT, F.coalesce(proid, F.lit("null")), total, start, end)


def key_count_line(key: Column, count: Column) -> Column:
    """``<key> <count>``, with a NULL key rendered as ``null``."""
    return F.concat_ws(" ", F.coalesce(key, F.lit("null")), count.cast("string"))


def camel_name(name: str) -> str:
    """Lower-case a column name, then turn ``_x`` into ``X``: ``in_time`` to ``inTime``."""
    return re.sub(r"_([a-z])", lambda m: m.group(1).upper(), name.lower())
