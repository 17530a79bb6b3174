"""Conversations as training text with a loss flag for each segment.

A template says how a turn is marked, which roles are learnt and which role may
follow which. The roles of a conversation run through that table as a
finite-state machine. Everything is array functions over the turns of one
conversation; ``read_turns`` gets the turns back from the text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTED = "rejected"


@dataclass(frozen=True)
class Template:
    """``order`` maps a state to the roles that may follow and the states they lead to; a conversation starts in ``start``."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    start: str = "start"
    complete: tuple[str, ...] = ("answered",)
    order: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: {
        "start": {"system": "ready", "user": "asked"},
        "ready": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })


CHAT = Template()


def escape(text: Column) -> Column:
    r"""``text`` without control strings, which all hold ``<|``: that becomes ``<\|``, and a backslash two."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    r"""The text that ``escape`` was given; also turns ``\/``, a newline in a role, back."""
    plain = F.transform(F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\|"), F.lit("|")), F.lit("\\/"), F.lit("\n")))
    return F.array_join(plain, "\\")


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """``conv_id, segments, valid`` from ``conv_id, turn, role, text`` rows.

    ``segments`` is an array of ``text, loss``; joined, the texts are the whole
    conversation. Turns are ordered by ``turn``, then role and text; repeated
    rows are turns of their own. A null role or text counts as empty. ``valid``
    says whether the template allows the order of roles and a learnt turn ends it;
    conversations that break it are formatted all the same.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return talks.select("conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"), _in_order(F.col("turns"), template).alias("valid"))


def _segments(turn: Column, template: Template) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\/"))
    parts = [
        (F.concat(F.lit(template.turn_start), role, F.lit("\n")), F.lit(False)),
        (escape(turn["text"]), turn["role"].isin(*template.learnt)),
        (F.lit(template.turn_end), F.lit(False)),
    ]
    return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))


def _in_order(turns: Column, template: Template) -> Column:
    steps = [(f"{state} {role}", to) for state, roles in template.order.items() for role, to in roles.items()]
    table = F.create_map(*(F.lit(x) for step in steps for x in step))
    end = F.aggregate(turns, F.lit(template.start), lambda state, t: F.coalesce(table[F.concat_ws(" ", state, t["role"])], F.lit(REJECTED)))
    return end.isin(*template.complete)


def whole_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """Everything under the loss, with control strings as they were."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """``role, text`` of each turn, from the text of a formatted conversation."""
    marked = F.filter(F.split(text, _literal(template.turn_end)), lambda t: t != "")
    start = len(template.turn_start) + 1

    def turn(t: Column) -> Column:
        role = F.substring_index(F.substr(t, F.lit(start)), "\n", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(t, F.length(role) + start + 1)).alias("text"))

    return F.transform(marked, turn)


def _literal(text: str) -> str:
    return f"\\Q{text}\\E"


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """What a conversation's formatted text holds, read back from it: turns and learnt text as digests."""
    text = format_conversations(turns, template).select("conv_id", "segments", "valid", whole_text(F.col("segments")).alias("formatted"))
    read = text.select("conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("turns"), learnt_text(F.col("segments")).alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
