"""Batch readers for the captured change log and the side tables.

Each reader declares its schema, so Parquet files are never sampled for types,
and returns an ordinary DataFrame: Catalyst prunes the columns a job does not
use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probewise import schemas
from probewise.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_change_log(spark: SparkSession, tables_dir: str, spread: bool = True) -> DataFrame:
    """The captured change log: ``seq, topic, value, captured_at``.

    Parsing the JSON values is the costly step of every job. A large log is
    stored in many files and row groups and is read by as many tasks; a log
    stored as few large row groups would be parsed by few tasks, so with
    ``spread`` its rows are first spread over all cores of the cluster. Jobs that
    parse nothing read it without.
    """
    log = read_table(spark, tables_dir, "change_log")
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if log.rdd.getNumPartitions() < cores:
            log = log.repartition(cores)
    return log


def read_detail_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export of the source table taken before the log starts."""
    return read_table(spark, tables_dir, "detail_dump")


def read_probe_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner dimension, probe to project, with one row per assignment."""
    return read_table(spark, tables_dir, "probe_owner")


def read_probe_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of project changes per probe."""
    return read_table(spark, tables_dir, "probe_config")
