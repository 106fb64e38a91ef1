"""Working tables and query inputs shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.session import fresh_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a new folder under the cluster's shared folder and read it back.

    The result has no lineage, so losing an executor never repeats the work
    behind it, and every later use sees the same rows.
    """
    path = fresh_root(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
