"""Operators over raw change records: origin, selection, start position,
envelope, op tagging, after-image and typed binding with reject tagging.

Every operator is ``DataFrame -> DataFrame`` and works the same on a batch
read of the log and on a stream of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probewise.functions import binding, envelope
from probewise.schemas import SIGHTING_COLUMNS

DEFAULT_DATABASES = ("footfall",)
DEFAULT_TABLES = ("footfall.data_detail",)


def topic_origin(log: DataFrame) -> DataFrame:
    """``seq, topic, db_name, table_name``: the second and third topic parts."""
    return log.select(
        "seq",
        "topic",
        envelope.topic_part(2).alias("db_name"),
        envelope.topic_part(3).alias("table_name"),
    )


def _selected(databases: Sequence[str], tables: Sequence[str]) -> Column:
    db = envelope.topic_part(2)
    table = envelope.topic_part(3)
    return (
        (envelope.topic_part_count() >= 3)
        & db.isin(list(databases))
        & F.concat_ws(".", db, table).isin(list(tables))
    )


def _contains_hint(tables: Sequence[str]) -> Column | None:
    """A predicate implied by the selection that Parquet can push into its scan.

    Every selected topic contains ``.<database>.<table>``; ``contains`` is
    pushed to the reader, which skips row groups whose topic dictionary has no
    such value. The exact test is applied as well.
    """
    if not tables:
        return None
    hint = None
    for t in tables:
        c = F.col("topic").contains(f".{t}")
        hint = c if hint is None else (hint | c)
    return hint


def select_tables(
    log: DataFrame,
    databases: Sequence[str] = DEFAULT_DATABASES,
    tables: Sequence[str] = DEFAULT_TABLES,
) -> DataFrame:
    """Keep the records of the listed databases and ``database.table`` names.

    Matching is exact and case-sensitive; topics with fewer than three parts
    are not selected. Columns are unchanged.
    """
    hint = _contains_hint(tables)
    if hint is not None:
        log = log.filter(hint)
    return log.filter(_selected(databases, tables))


def start_after(log: DataFrame, start_at) -> DataFrame:
    """Keep records committed strictly after ``start_at`` (a timestamp or column)."""
    start = start_at if isinstance(start_at, Column) else F.lit(start_at).cast("timestamp")
    return log.filter(F.col("captured_at") > start)


def change_envelope(log: DataFrame) -> DataFrame:
    """``seq, topic, op, after, parsed``: envelope members addressable by name."""
    env = envelope.parse_envelope("value")
    return (
        log.select("seq", "topic", "value", env.alias("_env"))
        .withColumn("parsed", envelope.is_json_object(F.col("_env"), "value"))
        .select(
            "seq",
            "topic",
            F.when(F.col("parsed"), F.col("_env.op")).alias("op"),
            F.when(F.col("parsed"), F.col("_env.after")).alias("after"),
            "parsed",
        )
    )


def op_tagging(log: DataFrame) -> DataFrame:
    """``seq, op_name``: CREATE, UPDATE, DELETE or READ; NULL otherwise."""
    env = envelope.parse_envelope("value")
    return (
        log.select("seq", "value", env.alias("_env"))
        .withColumn("_parsed", envelope.is_json_object(F.col("_env"), "value"))
        .select("seq", F.when(F.col("_parsed"), envelope.op_name(F.col("_env.op"))).alias("op_name"))
    )


def after_image(log: DataFrame) -> DataFrame:
    """``seq, after_json``: ``{"after": {...}}`` without null members.

    Only records whose value is an object with an object ``after`` are kept.
    JSON types of the values are preserved.
    """
    env = envelope.parse_envelope_typed("value")
    return (
        log.select("seq", "value", env.alias("_env"))
        .filter(F.col("_env.after").isNotNull() & envelope.is_json_object(F.col("_env"), "value"))
        .select("seq", envelope.after_image_json(F.col("_env")).alias("after_json"))
    )


def detail_candidates(
    log: DataFrame, databases: Sequence[str], tables: Sequence[str]
) -> DataFrame:
    """Records of the selected tables, plus those whose topic is too short to tell."""
    short = envelope.topic_part_count() < 3
    return log.filter(short | _selected(databases, tables))


def bind_records(log: DataFrame, keep: Sequence[str] = ("seq",), with_before: bool = False) -> DataFrame:
    """Parse and bind each record; adds the typed columns, ``op`` and ``reject_reason``.

    ``reject_reason`` is the first of: bad_topic, bad_json, no_after,
    key_collision, bad_number, null_dtime; NULL for a sighting. Typed columns
    hold whatever bound, also on rejected rows; callers mask them as needed.
    """
    env = envelope.parse_envelope("value", with_before=with_before)
    staged = (
        log.select(
            *keep,
            *([] if "value" in keep else ["value"]),
            envelope.topic_part_count().alias("_parts"),
            env.alias("_env"),
        )
        .withColumn("_object", envelope.is_json_object(F.col("_env"), "value"))
        .withColumn("_bound", binding.bound_members(F.col("_env.after")))
        .withColumn("_keys", binding.bound_keys(F.col("_bound")))
    )
    staged = staged.withColumn("_collision", binding.has_collision(F.col("_keys"))).withColumn(
        "_fields", binding.bound_map(F.col("_bound"), F.col("_keys"), F.col("_collision"))
    )
    fields = F.col("_fields")
    typed = binding.bind_columns(fields)
    reason = (
        F.when(F.col("_parts") < 3, "bad_topic")
        .when(~F.col("_object"), "bad_json")
        .when(F.col("_env.after").isNull(), "no_after")
        .when(F.col("_collision"), "key_collision")
        .when(binding.bad_number(fields, typed), "bad_number")
        .when(typed["dtime"].isNull(), "null_dtime")
    )
    extra = [F.col("_env.op").alias("op")]
    if with_before:
        extra.append(F.col("_env.before").alias("before"))
    out = staged.select(
        *keep,
        *[typed[c].alias(c) for c in SIGHTING_COLUMNS],
        reason.alias("reject_reason"),
        *extra,
    )
    return observe_binding(out)


def observe_binding(bound: DataFrame) -> DataFrame:
    """Publish record and reject counts of a binding as observed metrics.

    The metrics report capture quality on every run (batch or stream). The
    observation also keeps later filters on the bound columns above the
    binding: without it, the optimizer would push such a filter below the
    projections and repeat the whole parse inside the filter condition.
    """
    reason = F.col("reject_reason")
    return bound.observe(
        f"binding_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("records"),
        F.count(reason).alias("rejected"),
    )


def typed_detail(
    log: DataFrame,
    databases: Sequence[str] = DEFAULT_DATABASES,
    tables: Sequence[str] = DEFAULT_TABLES,
    strict: bool = False,
) -> DataFrame:
    """Bind each selected record's after-image to the eight sighting columns.

    Rows are the selected table's records plus records with a topic under three
    parts (rejected as ``bad_topic``). Rejected rows keep ``seq`` and their
    reason with NULL typed columns. With ``strict=True`` the job fails on the
    first rejected record instead.
    """
    bound = bind_records(detail_candidates(log, databases, tables))
    reason = F.col("reject_reason")
    nulls = {c: F.when(reason.isNull(), F.col(c)) for c in SIGHTING_COLUMNS}
    out = bound.select("seq", *[nulls[c].alias(c) for c in SIGHTING_COLUMNS], "reject_reason")
    if strict:
        out = out.withColumn(
            "reject_reason",
            F.when(
                reason.isNotNull(),
                F.raise_error(F.concat(F.lit("rejected change record seq="), F.col("seq").cast("string"), F.lit(": "), reason)),
            ).otherwise(reason).cast("string"),
        )
    return out


def sightings(typed: DataFrame) -> DataFrame:
    """Accepted rows of :func:`typed_detail`, without the reject column."""
    return typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def sighting_rows(
    log: DataFrame,
    databases: Sequence[str] = DEFAULT_DATABASES,
    tables: Sequence[str] = DEFAULT_TABLES,
) -> DataFrame:
    """``seq`` and the typed columns of accepted sightings, straight from the log.

    Only the selected tables are parsed: records that could only be rejected
    are filtered out before the JSON parse.
    """
    bound = bind_records(select_tables(log, databases, tables))
    return bound.filter(F.col("reject_reason").isNull()).select("seq", *SIGHTING_COLUMNS)


def rejected(typed: DataFrame) -> DataFrame:
    """Rejected rows of :func:`typed_detail`."""
    return typed.filter(F.col("reject_reason").isNotNull())


def probe_filter(sighting_rows: DataFrame, probe: str, device: str | None = None) -> DataFrame:
    """Sightings of one probe, and optionally of one device; exact comparison."""
    cond = F.col("mmac") == F.lit(probe)
    if device is not None:
        cond = cond & (F.col("mac") == F.lit(device))
    return sighting_rows.filter(cond)
