"""Typed binding of change records: reject reasons, lenient names, values."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from probewise.operators import changes
from tests.helpers import DETAIL_TOPIC, change_log, record, sighting


def _typed(spark, rows):
    out = changes.typed_detail(change_log(spark, rows)).orderBy("seq").collect()
    return {r["seq"]: r for r in out}


def test_reject_reasons_in_order(spark):
    good = sighting(1, "p1", "d1", 1000)
    rows = [
        (1, DETAIL_TOPIC, record(good)),
        (2, "s.footfall", record(good)),  # two-part topic
        (3, DETAIL_TOPIC, '{"op":"c","after":{"DATAID":1,'),  # cut off
        (4, DETAIL_TOPIC, None),
        (5, DETAIL_TOPIC, record(None, op="d", before=good)),
        (6, DETAIL_TOPIC, record(dict(good, mac="other"))),
        (7, DETAIL_TOPIC, record(dict(good, DTIME="x"))),
        (8, DETAIL_TOPIC, record({k: v for k, v in good.items() if k != "DTIME"})),
        (9, DETAIL_TOPIC, '{"op":"c","after":"text"}'),
        (10, DETAIL_TOPIC, "[1, 2]"),
        (11, DETAIL_TOPIC, record(dict(good, IN_TIME="NaN"))),
        (12, DETAIL_TOPIC, record(dict(good, DTIME=""))),
        (13, DETAIL_TOPIC, record(dict(good, DTIME=None))),
        (14, "__heartbeat.cap1", '{"ts_ms": 5}'),
    ]
    got = {seq: r["reject_reason"] for seq, r in _typed(spark, rows).items()}
    assert got == {
        1: None,
        2: "bad_topic",
        3: "bad_json",
        4: "bad_json",
        5: "no_after",
        6: "key_collision",
        7: "bad_number",
        8: "null_dtime",
        9: "no_after",
        10: "bad_json",
        11: "bad_number",
        12: "bad_number",
        13: "null_dtime",
        14: "bad_topic",
    }


def test_other_tables_are_not_candidates(spark):
    good = record(sighting(1, "p1", "d1", 1000))
    rows = [
        (1, "s.footfall.find_mac", good),
        (2, "s.footfall_test.data_detail", good),
        (3, "s.footfall.data_detail_bak", good),
        (4, "a.footfall.data_detail.extra", good),
        (5, "S.Footfall.data_detail", good),
    ]
    assert set(_typed(spark, rows)) == {4}


def test_lenient_names_and_values(spark):
    after_upper = {"DATAID": 7, "RANGES": 1.50, "RSSI0": -60, "DTIME": "1000", "IN_TIME": 1100,
                   "MMAC": "p1", "RID": "r", "MAC": "d1", "FW": "v2", "CREATE_TIME": "x"}
    after_lower = {"dataid": 8, "ranges": "2.5", "rssi0": "-61", "dtime": 2000, "in_time": 2100,
                   "mmac": "p2", "rid": "é", "mac": None}
    after_camel = {"dataId": 9, "Ranges": 3.0, "rssi0": -62, "dTime": 3000, "inTime": 3100,
                   "mMac": "p3", "rid": "r", "mac": "d3", "createTime": "y", "create_time": "z"}
    rows = [(1, DETAIL_TOPIC, record(after_upper)), (2, DETAIL_TOPIC, record(after_lower)),
            (3, DETAIL_TOPIC, record(after_camel))]
    got = _typed(spark, rows)
    assert got[1]["reject_reason"] is None
    assert (got[1]["dataid"], got[1]["ranges"], got[1]["rssi0"], got[1]["dtime"], got[1]["in_time"]) == ("7", "1.5", "-60", 1000, 1100)
    assert (got[2]["mmac"], got[2]["rid"], got[2]["mac"], got[2]["dtime"]) == ("p2", "é", None, 2000)
    assert got[2]["ranges"] == "2.5" and got[2]["rssi0"] == "-61"
    assert got[3]["reject_reason"] is None  # unbound keys may collide freely
    assert (got[3]["dataid"], got[3]["ranges"], got[3]["in_time"], got[3]["mmac"]) == ("9", "3.0", 3100, "p3")


def test_rejected_rows_have_null_typed_columns(spark):
    rows = [(1, DETAIL_TOPIC, record(dict(sighting(1, "p1", "d1", 1000), DTIME="17724x")))]
    r = _typed(spark, rows)[1]
    assert r["reject_reason"] == "bad_number"
    assert all(r[c] is None for c in ("dataid", "mmac", "mac", "dtime", "in_time"))


def test_strict_mode_fails_on_first_reject(spark):
    import pytest

    rows = [(1, DETAIL_TOPIC, "{oops")]
    with pytest.raises(Exception, match="rejected change record"):
        changes.typed_detail(change_log(spark, rows), strict=True).collect()


def test_envelope_op_and_after_image(spark):
    rows = [
        (1, DETAIL_TOPIC, record({"A": 1, "B": "x", "C": None, "D": 2.5}, op="u")),
        (2, DETAIL_TOPIC, '{"op":"z","after":null}'),
        (3, DETAIL_TOPIC, '{"after":{"A":1}'),
        (4, DETAIL_TOPIC, '{"op":5}'),
        (5, "s.other.table", record({"A": 1}, op="r")),
    ]
    log = change_log(spark, rows)
    env = {r["seq"]: r for r in changes.change_envelope(log).collect()}
    assert env[1]["parsed"] and env[1]["op"] == "u" and env[1]["after"] == {"A": "1", "B": "x", "C": None, "D": "2.5"}
    assert env[2]["parsed"] and env[2]["after"] is None
    assert not env[3]["parsed"] and env[3]["op"] is None and env[3]["after"] is None
    assert env[4]["op"] == "5"
    ops = {r["seq"]: r["op_name"] for r in changes.op_tagging(log).collect()}
    assert ops == {1: "UPDATE", 2: None, 3: None, 4: None, 5: "READ"}
    images = {r["seq"]: json.loads(r["after_json"]) for r in changes.after_image(changes.select_tables(log)).collect()}
    assert images == {1: {"after": {"A": 1, "B": "x", "D": 2.5}}}


def test_topic_origin_parts(spark):
    rows = [(1, "a.b.c", None), (2, "footfall.data_detail", None), (3, "a..c.d", None), (4, "solo", None)]
    got = {r["seq"]: (r["db_name"], r["table_name"]) for r in changes.topic_origin(change_log(spark, rows)).collect()}
    assert got == {1: ("b", "c"), 2: ("data_detail", None), 3: ("", "c"), 4: (None, None)}


def test_probe_filter_is_exact(spark):
    rows = [
        (1, DETAIL_TOPIC, record(sighting(1, "p1", "d1", 1000))),
        (2, DETAIL_TOPIC, record(sighting(2, "p1", "d2", 1200))),
        (3, DETAIL_TOPIC, record(sighting(3, "P1", "d1", 1300))),
        (4, DETAIL_TOPIC, record(sighting(4, "p1 ", "d1", 1400))),
        (5, DETAIL_TOPIC, record(sighting(5, "p1", "d1", 2000))),
    ]
    rows_df = changes.sighting_rows(change_log(spark, rows))
    assert sorted(r["seq"] for r in changes.probe_filter(rows_df, "p1", "d1").collect()) == [1, 5]
    assert sorted(r["seq"] for r in changes.probe_filter(rows_df, "p1").collect()) == [1, 2, 5]


def test_start_after_is_strict(spark):
    log = change_log(spark, [(1, DETAIL_TOPIC, None), (2, DETAIL_TOPIC, None), (3, DETAIL_TOPIC, None)])
    start = log.filter(F.col("seq") == 2).first()["captured_at"]
    assert sorted(r["seq"] for r in changes.start_after(log, start).collect()) == [3]


def test_only_whole_valid_json_binds(spark):
    good = record(sighting(1, "p1", "d1", 1000))
    values = {
        1: good, 2: f" {good}\n", 3: f"{good} junk", 4: f"{good}}}", 5: good.replace('"', "'"), 6: f"{good},{good}",
        7: good.replace("-60", "NaN"), 8: record(sighting(1, "p1", "d1", "1000\n", in_time=1100)),
    }
    rows = [(seq, DETAIL_TOPIC, value) for seq, value in values.items()]
    reasons = {seq: r["reject_reason"] for seq, r in _typed(spark, rows).items()}
    assert reasons == {1: None, 2: None, 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "bad_json", 7: "bad_json", 8: "bad_number"}
    log = change_log(spark, rows)
    assert {r.seq for r in changes.change_envelope(log).filter("parsed").collect()} == {1, 2, 8}
    assert {r.seq for r in changes.op_tagging(log).filter("op_name IS NOT NULL").collect()} == {1, 2, 8}
    assert {r.seq for r in changes.after_image(log).collect()} == {1, 2, 8}
