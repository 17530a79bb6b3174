"""Envelope views checked against Python's JSON parser on the odd tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from probewise.plans import changes as jobs


def _number_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return v


def _parse(value):
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


@pytest.fixture(scope="module")
def odd_log(data_root):
    return pq.read_table(f"{data_root}/odd/change_log.parquet", columns=["seq", "topic", "value"]).to_pylist()


def test_after_image_json_matches_python(spark, data_root, odd_log):
    expected = []
    for r in odd_log:
        parts = r["topic"].split(".")
        if len(parts) < 3 or parts[1] != "footfall" or parts[2] != "data_detail":
            continue
        obj = _parse(r["value"])
        if obj is None or not isinstance(obj.get("after"), dict):
            continue
        expected.append((r["seq"], {"after": {k: v for k, v in obj["after"].items() if v is not None}}))
    got = [(row["seq"], json.loads(row["after_json"])) for row in jobs.after_image_json(spark, f"{data_root}/odd").collect()]
    # Compared as parsed JSON: member order, spacing and 7 against 7.0 are free.
    assert sorted(got, key=lambda x: x[0]) == sorted(expected, key=lambda x: x[0])


def test_change_envelope_matches_python(spark, data_root, odd_log):
    expected = []
    for r in odd_log:
        obj = _parse(r["value"])
        if obj is None:
            expected.append((r["seq"], r["topic"], None, json.dumps(None), False))
            continue
        op = obj.get("op")
        after = obj.get("after")
        after_map = {k: (None if v is None else _number_text(v)) for k, v in after.items()} if isinstance(after, dict) else None
        expected.append((r["seq"], r["topic"], None if op is None else _number_text(op), json.dumps(after_map, sort_keys=True), True))
    got = [
        (row["seq"], row["topic"], row["op"], json.dumps(row["after"], sort_keys=True) if row["after"] is not None else json.dumps(None), row["parsed"])
        for row in jobs.change_envelope(spark, f"{data_root}/odd").collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
