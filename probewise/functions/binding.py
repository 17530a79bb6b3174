"""Lenient binding of an after-image map to the eight typed sighting columns.

Field names in the captured records vary in case and separators (``IN_TIME``,
``in_time``, ``inTime``). A key binds a column when, lower-cased and with
``_`` and ``-`` removed, it equals the column's name without underscores;
unknown keys are ignored. Two keys that bind the same column are a collision
and the record is rejected rather than resolved arbitrarily.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from probewise.schemas import SIGHTING_COLUMNS

# Normalised key each typed column binds from.
BIND_KEYS = {c: c.replace("_", "") for c in SIGHTING_COLUMNS}
INTEGER_COLUMNS = ("dtime", "in_time")

# Reasons a change record is not a sighting, in the order they are tested.
REJECT_REASONS = (
    "bad_topic",
    "bad_json",
    "no_after",
    "key_collision",
    "bad_number",
    "null_dtime",
)

_INTEGER_TEXT = r"\A-?[0-9]+\z"


def normalise_key(key: Column) -> Column:
    """Lower-case a field name and drop ``_`` and ``-``."""
    return F.translate(F.lower(key), "_-", "")


def bound_members(after: Column) -> Column:
    """The after-image entries whose key binds one of the columns."""
    names = list(BIND_KEYS.values())
    return F.map_filter(after, lambda k, v: normalise_key(k).isin(names))


def bound_keys(members: Column) -> Column:
    """Normalised keys of the bound entries, in entry order."""
    return F.transform(F.map_keys(members), normalise_key)


def has_collision(keys: Column) -> Column:
    """True when two entries bind the same column."""
    return F.size(keys) > F.size(F.array_distinct(keys))


def bound_map(members: Column, keys: Column, collision: Column) -> Column:
    """Normalised key to raw value, NULL when the keys collide."""
    return F.when(~collision, F.map_from_arrays(keys, F.map_values(members)))


def integer_value(text: Column) -> Column:
    """A 64-bit integer from integer text, NULL for anything else."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def bind_columns(fields: Column) -> dict[str, Column]:
    """The eight typed columns from the normalised map (values still raw text)."""
    out = {}
    for col, key in BIND_KEYS.items():
        raw = fields[key]
        out[col] = integer_value(raw) if col in INTEGER_COLUMNS else raw
    return out


def bad_number(fields: Column, typed: dict[str, Column]) -> Column:
    """True when dtime or in_time is present but not an integer."""
    cond = F.lit(False)
    for col in INTEGER_COLUMNS:
        cond = cond | (fields[BIND_KEYS[col]].isNotNull() & typed[col].isNull())
    return cond


def probe_name(mmac: Column) -> Column:
    """A probe's address without outer spaces and with A-Z in lower case; NULL if nothing is left."""
    name = F.translate(F.btrim(mmac, F.lit(" ")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.nullif(name, F.lit(""))
