"""Window analytics over aggregated store-month revenue and product rankings.

Windows run only after aggregation (a store has one row per month, a month
one row per product), so every window partition is small however large the
fact table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from retailflow.functions import month_index
from retailflow.model import REVENUE_TYPE


def _dated(monthly_store: DataFrame) -> DataFrame:
    return (monthly_store.where(F.col("year_month").isNotNull())
            .withColumn("_m", month_index("year_month")))


def store_revenue_share(monthly_store: DataFrame) -> DataFrame:
    """year_month, store_name, revenue_eur, share of the month's chain total."""
    w = Window.partitionBy("year_month")
    total = F.sum("revenue_eur").over(w)
    share = F.when(F.col("revenue_eur").isNotNull() & total.isNotNull() & (total != 0),
                   F.col("revenue_eur").cast("double") / total.cast("double"))
    return (monthly_store.where(F.col("year_month").isNotNull())
            .select("year_month", "store_name", "revenue_eur", share.alias("share")))


def store_revenue_growth(monthly_store: DataFrame) -> DataFrame:
    """store_name, year_month, revenue_eur, previous calendar month's revenue, growth."""
    d = _dated(monthly_store)
    w = Window.partitionBy("store_name").orderBy("_m")
    prev_m, prev_r = F.lag("_m").over(w), F.lag("revenue_eur").over(w)
    out = d.select("store_name", "year_month", "revenue_eur",
                   F.when(prev_m == F.col("_m") - 1, prev_r).alias("previous_revenue_eur"))
    growth = F.when(F.col("previous_revenue_eur").isNotNull() & (F.col("previous_revenue_eur") != 0)
                    & F.col("revenue_eur").isNotNull(),
                    F.col("revenue_eur").cast("double") / F.col("previous_revenue_eur").cast("double") - 1)
    return out.withColumn("growth", growth)


def store_cumulative_revenue(monthly_store: DataFrame) -> DataFrame:
    """store_name, year_month, revenue_eur, year-to-date revenue (restarts each January)."""
    d = _dated(monthly_store).withColumn("_y", F.substring("year_month", 1, 4))
    w = (Window.partitionBy("store_name", "_y").orderBy("_m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return d.select("store_name", "year_month", "revenue_eur",
                    F.sum("revenue_eur").over(w).cast(REVENUE_TYPE).alias("ytd_revenue_eur"))


def rolling_three_month_revenue(monthly_store: DataFrame) -> DataFrame:
    """store_name, year_month, trailing three calendar months' revenue and months present."""
    d = _dated(monthly_store)
    w = Window.partitionBy("store_name").orderBy("_m").rangeBetween(-2, 0)
    return d.select("store_name", "year_month",
                    F.sum("revenue_eur").over(w).cast(REVENUE_TYPE).alias("revenue_3m"),
                    F.count(F.lit(1)).over(w).cast("int").alias("months_present"))


def top_products_per_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """year_month, product_rank 1..k, product_name, revenue_eur (NULL revenue left out)."""
    sold = fact.where(F.col("year_month").isNotNull() & F.col("product_name").isNotNull())
    per = (sold.groupBy("year_month", "product_name")
           .agg(F.sum("amount_eur").cast(REVENUE_TYPE).alias("revenue_eur"))
           .where(F.col("revenue_eur").isNotNull()))
    w = Window.partitionBy("year_month").orderBy(F.col("revenue_eur").desc(), F.col("product_name").asc())
    return (per.withColumn("product_rank", F.row_number().over(w).cast("int"))
            .where(F.col("product_rank") <= k)
            .select("year_month", "product_rank", "product_name", "revenue_eur"))


def store_top_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """store_id, product_rank 1..k, product_name, units (NULL sums left out)."""
    sold = fact.where(F.col("product_name").isNotNull())
    per = (sold.groupBy("store_id", "product_name").agg(F.sum("quantity").cast("long").alias("units"))
           .where(F.col("units").isNotNull()))
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc(), F.col("product_name").asc())
    return (per.withColumn("product_rank", F.row_number().over(w).cast("int"))
            .where(F.col("product_rank") <= k)
            .select("store_id", "product_rank", "product_name", "units"))
