"""Mixing sources to target weights by capped water-filling.

Sources share a total by their weights. None may be repeated more than
``max_epochs`` times: what a source cannot take goes to the others by weight,
until none is above its cap. Each source then repeats all of its documents
whole, as often as its target allows, and a seeded choice of them once more.
One document per source may be cut, so that a source meets its target exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probewise.llm.text import SPACE_CLASS, word_count
from probewise.operators.dimension import freeze

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17

# Documents of a source are put in their seeded order within this many slots,
# so a source that holds most documents is ordered by many tasks.
SLOTS = 1024


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take the weights in turn. Targets add
    up to ``share`` of all sizes unless the caps forbid it. Sources are put in
    the order in which a rising level fills them: its last value, the greatest,
    is where the total is spent.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = total.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), (turn - 1) % len(weights)))
    capped = weighted.withColumn("cap", F.col("source_size") * float(max_epochs))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = capped.withColumn("level", (F.sum("source_size").over(everything) * float(share) - spent) / left)
    return level.select("source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix(
    spark: SparkSession, docs: DataFrame, folder: str, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
    max_epochs: int = MAX_EPOCHS, seed: int = SEED, doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """``doc_id, size, source_size, target, taken``, one row per document, in words.

    ``taken`` counts repeats. The taken words of a source add up to its target,
    rounded. The same documents and seed always give the same result. Null
    texts have no words; a null source is a source.
    """
    digest = F.when(F.col(doc_id).isNull(), F.xxhash64(text)).alias("digest")
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), digest)
    return _mixed(spark, own, folder, weights, share, max_epochs, seed).select("doc_id", "size", "source_size", "target", "taken")


def _mixed(
    spark: SparkSession, own: DataFrame, folder: str, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
    max_epochs: int = MAX_EPOCHS, seed: int = SEED,
) -> DataFrame:
    """``own`` (``doc_id, source, size, digest`` and more) with ``source_size``, ``target`` and ``taken``.

    Rows without an id are put in order by their digest.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("digest")))
    sizes = freeze(spark, own.withColumns({"order": order, "slot": F.pmod(order, F.lit(SLOTS)).cast("int")}), f"{folder}/sizes")
    slots = sizes.groupBy("source", "slot").agg(F.sum("size").alias("size"))
    aims = targets(slots, weights, share, max_epochs)
    epochs = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = slots.withColumn("slot_start", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    plan = placed.join(
        aims.withColumn("epochs", F.coalesce(epochs, F.lit(0))).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).select(F.col("source").alias("of"), F.col("slot").alias("at"), "slot_start", "source_size", "target", "epochs")
    joined = sizes.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
    within = Window.partitionBy("source", "slot").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("slot_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    once_more = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long") - start
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", once_more))
    return joined.select(*own.columns, "source_size", "target", taken.cast("long").alias("taken"))


def repeat_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with its own columns.

    A part of a document is its first words with the white space before them;
    ``n_chars`` follows where there is such a column. Documents without words are
    taken once. Rows that are equal in every column are one document, taken as
    often as all of them together; rows that only share an id are not.
    """
    known = docs.select("doc_id", "source", F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("own_id"), F.xxhash64(*docs.columns).alias("digest"))
    own = known.select("doc_id", "source", word_count(F.col("row.text")).alias("size"), "own_id", "digest")
    taken = _mixed(spark, own, folder).groupBy("own_id", "digest").agg(
        F.first("size").alias("size"), F.sum("taken").alias("taken"), F.count(F.lit(1)).alias("rows")
    )
    # Neither is ever null, so the join finds the rows where the first step has put them.
    row = known.select("own_id", "digest", "row").dropDuplicates(["own_id", "digest"]).join(taken, ["own_id", "digest"])
    text = F.col("row.text")
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(F.col("rows")).cast("int")
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(F.lit(0)).cast("int")
    words = F.split(text, f"(?<=[^{SPACE_CLASS}])(?=[{SPACE_CLASS}])")
    part = F.when(rest > 0, F.array(F.array_join(F.slice(words, 1, rest), ""))).otherwise(F.array().cast("array<string>"))
    each = row.select("row", F.explode(F.concat(F.array_repeat(text, whole), part)).alias("text"))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return each.select(*(own.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
