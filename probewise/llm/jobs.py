"""Corpus jobs over the tables of one folder, each taking ``(spark, tables_dir)``.

Tables are ``documents``, ``pages``, ``labels`` and ``benchmark``. Working tables
and archives go below the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm import (
    alignment, classifier, decontamination, maincontent, mixture, packing, passages, quality, resampling, simhash, urls, warc,
)
from probewise.session import run_folder, table_path

# Sites and sections that are blocked or allowed whatever their URLs look like.
URL_RULES = (
    urls.UrlRule("block", "net/"),
    urls.UrlRule("allow", "example.net/en/"),
    urls.UrlRule("block", "example.com/de/"),
    urls.UrlRule("allow", "org/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's URL, by fixed rules and by rules mined from labelled pages."""
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = _table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.coalesce(bad, F.lit(False)).alias("bad"))
    return urls.judge_urls(spark, _table(spark, tables_dir, "pages"), labels, URL_RULES, run_folder(spark, "url-rules"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mixed corpus takes of every document."""
    return mixture.mix(spark, _table(spark, tables_dir, "documents"), run_folder(spark, "mixture"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the characters that differ."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), short_items=True)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.duplicates(spark, _table(spark, tables_dir, "documents"), run_folder(spark, "simhash"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into web archives and report on each record as read back."""
    index = warc.write_archives(spark, _table(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    return warc.read_records(index).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document holds."""
    found = passages.repeated_passages(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("passages", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), _add_words, lambda s: s["n"])
    return found.select("doc_id", "n_words", removed.cast("long").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def _add_words(so_far, passage):
    """Count the words of passages in text order, where one may begin inside the last."""
    end = passage["start"] + passage["length"]
    return F.struct((so_far["n"] + end - F.greatest(so_far["end"], passage["start"])).alias("n"), end.alias("end"))


def quality_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    return quality.judge(_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = maincontent.extract(_table(spark, tables_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in rows of equal length."""
    return packing.pack(_table(spark, tables_dir, "documents"), packing.Vocabulary.read())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four fifths of the rows; the rest is held out to test it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, tables_dir, "documents")
    good = _table(spark, tables_dir, "labels").filter((F.col("quality") == 1) & ~held_out).select("doc_id")
    model = classifier.train(*classifier.examples(docs.filter(~held_out), good))
    return classifier.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= classifier.GOOD_FROM).cast("int").alias("predicted")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are in the corpus."""
    found = alignment.align(_table(spark, tables_dir, "documents"), alignment.Tokenizers.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = alignment.weigh_links(spark, found.withColumn("groups_sha256", digest).drop("groups"), run_folder(spark, "alignment"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents ranked by a weighted draw of those worded like the benchmark."""
    return resampling.resample(
        spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), run_folder(spark, "resampling")
    )
