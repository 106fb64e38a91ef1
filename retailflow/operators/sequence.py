"""Dense global numbering without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from retailflow.session import fresh_root


def _in_ranges(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    """`df` with the number of each row's range on the order columns, written once.

    Range boundaries are sampled anew by every exchange, so rows and range totals
    only fit together when both are read from the same stored table.
    """
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    path = fresh_root(spark, "ranges")
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def with_sequence(df: DataFrame, order_cols: list[str], name: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Add `name` = 1, 2, 3, ... following `order_cols` ascending.

    Rows are range-partitioned on the order columns, numbered inside each
    range, and shifted by the row count of all lower ranges.  Only one count
    per range partition is combined globally, so no task ever holds more than
    its own range.  `order_cols` must order the rows totally.
    """
    ranged = _in_ranges(df, order_cols, partitions)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_offset"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add `name` = max of `value_col` over all rows strictly before each row in `order_col` order.

    Computed like with_sequence: a running max inside each range partition,
    combined with the maxima of all lower ranges (one value per partition).
    NULL values are ignored; the first row gets NULL.
    """
    ranged = _in_ranges(df, [order_col], partitions)
    local = ranged.withColumn("_local", F.max(value_col).over(
        Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)))
    maxima = ranged.groupBy("_range").agg(F.max(value_col).alias("_m"))
    lower = maxima.select("_range", F.max("_m").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_lower"))
    return (local.join(F.broadcast(lower), "_range")
            .withColumn(name, F.greatest("_local", "_lower"))
            .drop("_range", "_local", "_lower"))
