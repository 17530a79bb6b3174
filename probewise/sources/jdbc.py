"""Dimension tables read through a SQL query over a database connection.

Connection settings always come from the caller. With settings the query runs
in the database through Spark's JDBC source; for a large table, pass a numeric
``partition_column`` with bounds so the read is split over many tasks. Without
settings the same query runs in Spark over tables registered as temporary
views, which serves tables already exported to files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from probewise.functions.render import camel_name


def scan_query(
    spark: SparkSession,
    query: str,
    connection: Mapping[str, str] | None = None,
    views: Mapping[str, DataFrame] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Every row and column the query returns, values and NULLs unchanged.

    ``connection`` holds JDBC options (``url``, ``user``, ``password``,
    ``driver``...). ``views`` maps view names to DataFrames for the Spark path.
    """
    if partition_column and (lower_bound is None or upper_bound is None):
        raise ValueError("a partitioned read needs lower_bound and upper_bound")
    if connection:
        reader = spark.read.format("jdbc").options(**dict(connection))
        if partition_column:
            # A partitioned read needs a table expression, not a bare query.
            reader = (
                reader.option("dbtable", f"({query}) scan_query")
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 8))
            )
        else:
            reader = reader.option("query", query)
        return reader.load()
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def camel_columns(df: DataFrame) -> DataFrame:
    """Rename columns from lower underscore to lower camel case: ``probe_name``
    to ``probeName``; an existing camel-case name loses its capitals first."""
    return df.toDF(*[camel_name(c) for c in df.columns])
