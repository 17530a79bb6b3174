"""Dimension scans, column renaming and processing-time views."""

from __future__ import annotations

import pytest

from probewise import schemas
from probewise.functions.render import camel_name
from probewise.sources import jdbc
from tests.helpers import bag


def test_camel_names():
    assert [camel_name(n) for n in ("IN_TIME", "probe_name", "startTime", "id", "a_b_c", "x_1")] == [
        "inTime", "probeName", "starttime", "id", "aBC", "x_1",
    ]


def test_scan_query_over_views_keeps_rows_and_nulls(spark):
    owner = spark.createDataFrame(
        [(1, "p1", "A", None, None), (2, None, None, "n", None), (3, "p1", "B", None, None)], schemas.PROBE_OWNER
    )
    everything = jdbc.scan_query(spark, "SELECT * FROM probe_owner", views={"probe_owner": owner})
    assert everything.columns == ["id", "mac", "proid", "probe_name", "installed_at"]
    assert bag(everything.collect()) == bag(owner.collect())
    picked = jdbc.scan_query(spark, "SELECT id FROM probe_owner WHERE proid IS NULL", views={"probe_owner": owner})
    assert [r["id"] for r in picked.collect()] == [2]
    assert jdbc.camel_columns(everything).columns == ["id", "mac", "proid", "probeName", "installedAt"]


def test_partitioned_query_needs_bounds(spark):
    with pytest.raises(ValueError, match="lower_bound"):
        jdbc.scan_query(spark, "SELECT 1 AS id", {"url": "jdbc:none"}, partition_column="id", lower_bound=1)
