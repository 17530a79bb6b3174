"""Random after-images: Spark's binding against a plain-Python binder."""

from __future__ import annotations

import json
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from probewise.operators import changes
from tests.helpers import DETAIL_TOPIC, change_log

SPELLINGS = {
    "dataid": ["DATAID", "dataid", "dataId", "data_id"],
    "ranges": ["RANGES", "ranges", "Ranges"],
    "rssi0": ["RSSI0", "rssi0", "rssi_0"],
    "dtime": ["DTIME", "dtime", "dTime", "d-time"],
    "intime": ["IN_TIME", "in_time", "inTime", "IN-TIME"],
    "mmac": ["MMAC", "mmac", "mMac"],
    "rid": ["RID", "rid"],
    "mac": ["MAC", "mac", "Mac"],
}
UNKNOWN = ["FW", "NOTE", "CREATE_TIME", "create_time", "createTime", "x"]
COLUMNS = {"dataid": "dataid", "ranges": "ranges", "rssi0": "rssi0", "dtime": "dtime",
           "intime": "in_time", "mmac": "mmac", "rid": "rid", "mac": "mac"}

JUNK = ["", "x", "NaN", "17724x", " 12", "1772413825491", "-5", "3.65", "é", "a b "]


def random_value(rnd: random.Random):
    kind = rnd.randrange(5)
    if kind == 0:
        return None
    if kind == 1:
        return rnd.randint(-10**12, 2 * 10**12)
    if kind == 2:
        return rnd.choice(JUNK)
    if kind == 3:
        return round(rnd.uniform(-500, 500), rnd.choice([0, 1, 2]))
    return "".join(rnd.choice("abcXYZ09:+/= ") for _ in range(rnd.randrange(7)))


def random_after(rnd: random.Random) -> dict:
    after = {}
    for names in SPELLINGS.values():
        count = rnd.choice([0, 1, 1, 1, 2])
        for name in rnd.sample(names, min(count, len(names))):
            after[name] = random_value(rnd)
    for name in rnd.sample(UNKNOWN, rnd.randrange(3)):
        after[name] = random_value(rnd)
    return after


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return repr(v) if isinstance(v, float) else str(v)


def python_binding(after: dict):
    bound = {}
    for key, value in after.items():
        norm = key.lower().replace("_", "").replace("-", "")
        if norm in COLUMNS:
            bound.setdefault(norm, []).append(value)
    if any(len(v) > 1 for v in bound.values()):
        return "key_collision", {}
    raw = {COLUMNS[k]: _text(v[0]) for k, v in bound.items()}
    typed = dict(raw)
    for col in ("dtime", "in_time"):
        text = raw.get(col)
        if text is None:
            continue
        ok = re.fullmatch(r"-?[0-9]+", text) and -2**63 <= int(text) < 2**63
        if not ok:
            return "bad_number", {}
        typed[col] = int(text)
    if typed.get("dtime") is None:
        return "null_dtime", {}
    return None, typed


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=0, max_value=2**32))
def test_binding_matches_python(spark, seed):
    rnd = random.Random(seed)
    images = [random_after(rnd) for _ in range(300)]
    rows = [(i + 1, DETAIL_TOPIC, json.dumps({"op": "c", "after": a})) for i, a in enumerate(images)]
    got = {r["seq"]: r.asDict() for r in changes.typed_detail(change_log(spark, rows)).collect()}
    for i, after in enumerate(images):
        reason, typed = python_binding(after)
        row = got[i + 1]
        assert row["reject_reason"] == reason, (after, row)
        if reason is None:
            for col in ("dataid", "ranges", "rssi0", "dtime", "in_time", "mmac", "rid", "mac"):
                assert row[col] == typed.get(col), (col, after, row)
