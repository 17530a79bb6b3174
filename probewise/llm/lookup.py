"""Joins with a table of facts about keys, some of which may be very frequent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Facts sent to every executor, in rows of a few numbers each.
BROADCAST_KEYS = 500_000


def attach(rows: DataFrame, facts: DataFrame, key: Sequence[str], times: str, most: int = BROADCAST_KEYS) -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each of their keys.

    The column ``times`` of ``facts`` says how many of the ``rows`` hold a key.
    ``facts`` of at most ``most`` keys are broadcast. Of more, only the keys of one
    in ``most`` rows or more are, which are at most ``most`` as well; the others
    meet their rows in a shuffle, where no key is frequent. Both tables are read
    more than once and should be stored.
    """
    keys, total = facts.agg(F.count(F.lit(1)), F.sum(times)).first()
    if keys <= most:
        return rows.join(F.broadcast(facts), list(key))
    often = F.col(times) * most >= total
    frequent = F.broadcast(facts.filter(often))
    rare = rows.join(frequent.select(*key), list(key), "left_anti").join(facts.filter(~often), list(key))
    return rows.join(frequent, list(key)).unionByName(rare)
