"""Approximate aggregates and sampling with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from retailflow.model import REVENUE_TYPE
from retailflow.operators.upsert import split_null_keys


def approx_distinct_products(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """store_id, year_month, products_estimate (HyperLogLog++, relative std. error `rsd`).

    At rsd=0.01 a 5% error is five standard errors; small groups are counted
    exactly by the sketch's sparse mode.  The sketch merges partially before
    the shuffle, so a hot store-month costs one small sketch per task.
    """
    sold = fact.where(F.col("product_name").isNotNull() & F.col("year_month").isNotNull())
    return sold.groupBy("store_id", "year_month").agg(
        F.greatest(F.approx_count_distinct("product_name", rsd), F.lit(1)).cast("long")
        .alias("products_estimate"))


def approx_price_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """product_name, lines, p50, p90 of the exact EUR unit price (unit_price x rate).

    percentile_approx returns values that occur in the data with rank error at
    most 1/accuracy, far inside the one-percent bound; its summaries merge
    partially, so a hot product is never gathered in one task.
    """
    priced = (fact.where(F.col("product_name").isNotNull() & F.col("unit_price").isNotNull()
                         & F.col("rate").isNotNull())
              .withColumn("_eur", (F.col("unit_price") * F.col("rate")).cast("decimal(23,8)")))
    q = F.percentile_approx("_eur", [0.5, 0.9], accuracy)
    return priced.groupBy("product_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "product_name", "lines",
        F.col("_q")[0].cast("decimal(23,8)").alias("p50"),
        F.col("_q")[1].cast("decimal(23,8)").alias("p90"))


def approx_top_products(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k products with most units (positive quantities), one aggregation pass.

    Units are summed with map-side partial aggregation: each task keeps one
    counter per product it sees, so the single shuffle carries at most
    (tasks x products) rows and the estimates are exact, which meets any
    error bound.  Only the top-k report is limited.
    """
    sold = fact.where(F.col("product_name").isNotNull() & (F.col("quantity") > 0))
    units = sold.groupBy("product_name").agg(F.sum("quantity").cast("long").alias("units_estimate"))
    return units.orderBy(F.col("units_estimate").desc(), F.col("product_name").asc()).limit(k)


def audit_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 20240101, keys: list[str] = ()) -> DataFrame:
    """A reproducible sample: each row is kept independently with chance `fraction`.

    A hash of the seed, the row's values and its number among equal rows decides,
    so the same rows and seed give the same sample however the data is split.
    Timestamps say when a row was loaded, not what it is, and take no part.  Rows that
    have all of the table's unique `keys` equal no other row, so they are drawn where they are.
    """
    stable = [c for c, kind in fact.dtypes if not kind.startswith("timestamp")]
    equal = Window.partitionBy(*stable).orderBy(F.lit(1))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_occurrence", *stable), F.lit(1_000_000))
    single, others = split_null_keys(fact, keys) if keys else (None, fact)
    numbered = others.withColumn("_occurrence", F.row_number().over(equal))
    if single is not None:
        numbered = single.withColumn("_occurrence", F.lit(1)).unionByName(numbered)
    return numbered.where(drawn < round(fraction * 1_000_000)).drop("_occurrence")
