"""Column expressions over raw change records: topic parts, envelope and op.

All of these are built-in Spark expressions, so they run inside the JVM, fuse
into whole-stage code generation where Spark supports it, and never ship rows
to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope members the jobs read. ``after`` and ``before`` become maps keyed by
# field name exactly as written; numbers come out as their decimal text and
# nested values as JSON text. A value that is not an object lands in the
# corrupt-record column instead.
CORRUPT = "_corrupt_record"
ENVELOPE_SCHEMA = f"op string, after map<string,string>, {CORRUPT} string"
ENVELOPE_WITH_BEFORE_SCHEMA = (
    f"op string, after map<string,string>, before map<string,string>, {CORRUPT} string"
)
# Same, but keeping JSON types of the after-image values.
ENVELOPE_TYPED_SCHEMA = f"after map<string,variant>, {CORRUPT} string"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Kinds of change, by the envelope's one-letter ``op`` code.
OP_NAMES = {"c": "CREATE", "u": "UPDATE", "d": "DELETE", "r": "READ"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_part_count(topic: str | Column = "topic") -> Column:
    """Number of '.'-separated parts of the topic (empty parts count)."""
    t = _col(topic)
    return F.length(t) - F.length(F.replace(t, F.lit("."), F.lit(""))) + F.lit(1)


def topic_part(n: int, topic: str | Column = "topic") -> Column:
    """The n-th (1-based) part of the topic, NULL when there are fewer parts.

    Plain substring search, no regular expression: this runs on every record
    before anything else.
    """
    t = _col(topic)
    part = F.substring_index(F.substring_index(t, ".", n), ".", -1)
    return F.when(topic_part_count(t) >= n, part)


def parse_envelope(value: str | Column = "value", with_before: bool = False) -> Column:
    """Parse a change record into ``struct<op, after, [before], _corrupt_record>``.

    One parse per record: the after-image is parsed straight into a map.
    """
    schema = ENVELOPE_WITH_BEFORE_SCHEMA if with_before else ENVELOPE_SCHEMA
    return F.from_json(value, schema, _JSON_OPTIONS)


def parse_envelope_typed(value: str | Column = "value") -> Column:
    """Parse a change record keeping the JSON types of the after-image values."""
    return F.from_json(value, ENVELOPE_TYPED_SCHEMA, _JSON_OPTIONS)


def is_json_object(envelope: Column, value: str | Column = "value") -> Column:
    """True when the raw value is a valid JSON object.

    The parse above marks a record corrupt both when the value is not an object
    and when a member has an unexpected shape (``"after": "text"``). Only for
    those rare rows is the value parsed again to tell the two apart. The parse
    also stops at the end of the object; that nothing follows it is tested by
    reading the value as the only element of an array.
    """
    value = F.col(value) if isinstance(value, str) else value
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    object_anyway = F.json_object_keys(value).isNotNull() & F.try_parse_json(value).isNotNull()
    return envelope.isNotNull() & F.coalesce(alone, F.lit(False)) & (envelope[CORRUPT].isNull() | object_anyway)


def op_name(op: Column) -> Column:
    """Map the one-letter op code to the kind of change, NULL for anything else."""
    expr = None
    for code, name in OP_NAMES.items():
        expr = (F.when(op == code, name) if expr is None else expr.when(op == code, name))
    return expr


def after_image_json(envelope_typed: Column) -> Column:
    """``{"after": {...}}`` holding the non-null members of the after object."""
    kept = F.map_filter(
        envelope_typed["after"], lambda k, v: v.isNotNull() & ~F.is_variant_null(v)
    )
    return F.to_json(F.struct(kept.alias("after")))
