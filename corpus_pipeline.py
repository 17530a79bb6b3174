"""From raw documents to packed training rows.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the one before
kept. All but the last return the columns of ``documents``. ``run`` writes each
result to the shared folder that ``spark.checkpoint.dir`` names, so a later stage
never repeats an earlier one, whatever is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewise.llm import decontamination, mixture, packing, quality, simhash
from probewise.operators.dimension import freeze
from probewise.session import run_folder, table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that meet all quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link up."""
    return simhash.keep_one(spark, docs, run_folder(spark, "simhash"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.keep_clean(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixture.repeat_documents(spark, docs, run_folder(spark, "mixture"))


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in rows of equal length."""
    return packing.pack(docs, packing.Vocabulary.read())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage in turn over the ``documents`` table."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = freeze(spark, stage(spark, docs, tables_dir), f"{folder}/stage-{number}")
    return docs
