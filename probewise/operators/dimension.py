"""The probe-to-project owner dimension: snapshot, conflicts and lookups.

The dimension is sized by the number of probes, not by traffic, so after the
snapshot it is small. It is still only broadcast behind a row-count check;
past the limit the lookup falls back to a shuffle join, which adaptive query
execution splits when one probe is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest snapshot broadcast to every executor, in rows and in bytes of key
# and project text; past either limit the lookup is a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Project given to sightings of probes the dimension does not know.
UNKNOWN_PROJECT = "000"


def dim_snapshot(owner: DataFrame) -> DataFrame:
    """``mac, proid``: one row per probe, from its row with the largest ``id``.

    Keys compare exactly (case and spaces count) and NULL is one key. A NULL
    ``proid`` on the winning row stays NULL. The aggregation is partial on the
    map side, so repeated probes never meet in one task.
    """
    return owner.groupBy("mac").agg(F.max_by("proid", "id").alias("proid"))


def freeze(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back: a snapshot that later
    reads of the source cannot change, and a lineage cut for the job."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows and bytes of string payload of a small table, in one pass."""
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, t in df.dtypes if t == "string"]
    payload = sum(text[1:], text[0]) if text else F.lit(0)
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(payload), F.lit(0))).first()
    return int(rows), int(size)


def broadcast_if_small(
    df: DataFrame, rows: int, size: int | None = None,
    row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Hint a broadcast only when the side is known to fit both limits."""
    fits = rows <= row_limit and (size is None or size <= byte_limit)
    return F.broadcast(df) if fits else df


def dimension_conflicts(owner: DataFrame) -> DataFrame:
    """``mac, row_count, projects, winning_proid`` for probes with several rows."""
    return (
        owner.groupBy("mac")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("proid").alias("projects"),
            F.max_by("proid", "id").alias("winning_proid"),
        )
        .filter(F.col("row_count") >= 2)
    )


def lookup_default(
    sighting_rows: DataFrame,
    snapshot: DataFrame,
    snapshot_rows: int | None = None,
    default: str = UNKNOWN_PROJECT,
    snapshot_bytes: int | None = None,
) -> DataFrame:
    """Add ``proid`` and ``matched`` to every sighting; one row out per row in.

    ``matched`` is true when the snapshot holds a probe equal to ``mmac``
    (NULL equals NULL); ``proid`` is then its project, possibly NULL.
    Otherwise ``proid`` is ``default``. The snapshot has one row per key, so
    the join never multiplies sightings.
    """
    dim = snapshot.select(F.col("mac").alias("_dim_mac"), F.col("proid").alias("_dim_proid"), F.lit(True).alias("_hit"))
    if snapshot_rows is not None:
        dim = broadcast_if_small(dim, snapshot_rows, snapshot_bytes)
    joined = sighting_rows.join(dim, sighting_rows["mmac"].eqNullSafe(dim["_dim_mac"]), "left")
    matched = F.col("_hit").isNotNull()
    return joined.select(
        *[F.col(c) for c in sighting_rows.columns],
        F.when(matched, F.col("_dim_proid")).otherwise(F.lit(default)).alias("proid"),
        matched.alias("matched"),
    )


def unmatched_probes(
    sighting_rows: DataFrame, snapshot: DataFrame, snapshot_rows: int | None = None, snapshot_bytes: int | None = None
) -> DataFrame:
    """``mmac, sightings, devices`` for probes with no owner row at all.

    ``sightings`` counts distinct ``seq``; ``devices`` counts distinct ``mac``
    with NULL as one value. A probe whose owner rows carry a NULL project is
    matched and not listed.
    """
    dim = snapshot.select(F.col("mac").alias("_dim_mac"))
    if snapshot_rows is not None:
        dim = broadcast_if_small(dim, snapshot_rows, snapshot_bytes)
    missing = sighting_rows.join(dim, sighting_rows["mmac"].eqNullSafe(dim["_dim_mac"]), "left_anti")
    return missing.groupBy("mmac").agg(
        F.count_distinct("seq").alias("sightings"),
        F.count_distinct(F.struct("mac")).alias("devices"),
    )
