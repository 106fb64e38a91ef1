"""Aggregates over fact rows.

All sums skip NULLs and give NULL for an all-NULL group; a NULL grouping key
is its own group.  Wide groupings first pre-aggregate on a finer key so that
distinct counts and hot products never reach a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from retailflow.model import REVENUE_TYPE
from retailflow.functions import to_eur
from retailflow.operators.joins import broadcast_if_small


def _revenue(col: str = "amount_eur") -> F.Column:
    return F.sum(col).cast(REVENUE_TYPE)


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """year_month, revenue_eur, ordered by month (NULL month first)."""
    return (fact.groupBy("year_month").agg(_revenue().alias("revenue_eur"))
            .orderBy(F.col("year_month").asc_nulls_first()))


def monthly_store_revenue(fact: DataFrame) -> DataFrame:
    """year_month, store_name, revenue_eur, ordered by month then store, NULLs first."""
    return (fact.groupBy("year_month", "store_name").agg(_revenue().alias("revenue_eur"))
            .orderBy(F.col("year_month").asc_nulls_first(), F.col("store_name").asc_nulls_first()))


def products_by_quantity(fact: DataFrame) -> DataFrame:
    """product_name, total_quantity: every product, largest first, ties by name."""
    return (fact.groupBy("product_name").agg(F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy(F.col("total_quantity").desc_nulls_last(), F.col("product_name").asc_nulls_first()))


def products_by_revenue(fact: DataFrame) -> DataFrame:
    """product_name, revenue_eur: every product, largest first, ties by name."""
    return (fact.groupBy("product_name").agg(_revenue().alias("revenue_eur"))
            .orderBy(F.col("revenue_eur").desc_nulls_last(), F.col("product_name").asc_nulls_first()))


KPI_TABLES = {
    "monthly_revenue": monthly_revenue,
    "monthly_store_revenue": monthly_store_revenue,
    "products_by_quantity": products_by_quantity,
    "products_by_revenue": products_by_revenue,
}

# Key columns, summed fact column and value column of each KPI table.
KPI_SHAPES = {
    "monthly_revenue": (["year_month"], "amount_eur", "revenue_eur"),
    "monthly_store_revenue": (["year_month", "store_name"], "amount_eur", "revenue_eur"),
    "products_by_quantity": (["product_name"], "quantity", "total_quantity"),
    "products_by_revenue": (["product_name"], "amount_eur", "revenue_eur"),
}
# Stored beside each value, so that changes can be applied to it: how many fact rows it has (_rows),
# how many of them have an amount (_valued), and the last batch of files applied (_batch).
KPI_COUNTS = ["_rows", "_valued", "_batch"]


def stored_kpi(name: str, fact: DataFrame) -> DataFrame:
    """A KPI table as it is stored, summed over all fact rows."""
    return _summed(name, fact.withColumn("_sign", F.lit(1)), F.lit(None))


def _summed(name: str, signed: DataFrame, batch: F.Column) -> DataFrame:
    keys, amount, value = KPI_SHAPES[name]
    kind = "bigint" if amount == "quantity" else REVENUE_TYPE
    return signed.groupBy(*keys).agg(
        F.sum(F.col(amount) * F.col("_sign")).cast(kind).alias(value), F.sum("_sign").alias("_rows"),
        F.sum(F.when(F.col(amount).isNotNull(), F.col("_sign")).otherwise(0)).alias("_valued"),
        F.first(batch).cast("bigint").alias("_batch"))


def updated_kpi(name: str, stored: DataFrame, old: DataFrame, new: DataFrame, batch: int) -> DataFrame:
    """The stored KPI table after fact rows `old` were replaced by `new`; a batch already applied changes nothing.

    Only the changed fact rows are summed, not the history behind the table.
    """
    if stored.where(F.col("_batch") == batch).head(1):
        return stored
    keys, amount, value = KPI_SHAPES[name]
    signed = old.select(*keys, amount, F.lit(-1).alias("_sign")).unionByName(new.select(*keys, amount, F.lit(1).alias("_sign")))
    parts = stored.unionByName(_summed(name, signed, F.lit(batch)))
    kept = parts.groupBy(*keys).agg(F.sum(value).cast(stored.schema[value].dataType).alias(value),
                                    F.sum("_rows").alias("_rows"), F.sum("_valued").alias("_valued")).where("_rows > 0")
    return kept.select(*keys, F.when(F.col("_valued") > 0, F.col(value)).alias(value), "_rows", "_valued",
                       F.lit(batch).cast("bigint").alias("_batch"))


def kpi_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """KPI rows added, removed or given another value: kpi, year_month, store_name, product_name, change, both values."""
    keys, _, value = KPI_SHAPES[name]
    sides = [df.select(*keys, F.lit(side).alias("side"), F.col(value).cast(REVENUE_TYPE).alias("value"))
             for side, df in ((0, before), (1, after))]
    at = lambda side: F.max(F.when(F.col("side") == side, F.col("value")))
    rows = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.min("side").alias("_first"), F.max("side").alias("_last"), at(0).alias("value_before"), at(1).alias("value_after"))
    change = (F.when(F.col("_first") == 1, "added").when(F.col("_last") == 0, "removed")
              .when(~F.col("value_before").eqNullSafe(F.col("value_after")), "changed"))
    column = lambda key: F.col(key) if key in keys else F.lit(None).cast("string").alias(key)
    return rows.withColumn("change", change).where("change is not null").select(
        F.lit(name).alias("kpi"), *map(column, ("year_month", "store_name", "product_name")), "change", "value_before", "value_after")


def kpi_order(name: str) -> list:
    """Report order of a stored KPI table."""
    return {
        "monthly_revenue": [F.col("year_month").asc_nulls_first()],
        "monthly_store_revenue": [F.col("year_month").asc_nulls_first(),
                                  F.col("store_name").asc_nulls_first()],
        "products_by_quantity": [F.col("total_quantity").desc_nulls_last(),
                                 F.col("product_name").asc_nulls_first()],
        "products_by_revenue": [F.col("revenue_eur").desc_nulls_last(),
                                F.col("product_name").asc_nulls_first()],
    }[name]


def category_monthly_revenue(fact: DataFrame) -> DataFrame:
    """year_month, category, revenue_eur, quantity, lines."""
    return fact.groupBy("year_month", "category").agg(
        _revenue().alias("revenue_eur"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"))


def country_monthly_revenue(fact: DataFrame) -> DataFrame:
    """country, year_month, revenue_eur, units, stores (distinct store_id)."""
    per_store = fact.groupBy("country", "year_month", "store_id").agg(
        F.sum("amount_eur").alias("r"), F.sum("quantity").alias("q"))
    return per_store.groupBy("country", "year_month").agg(
        F.sum("r").cast(REVENUE_TYPE).alias("revenue_eur"),
        F.sum("q").cast("long").alias("units"),
        F.count("store_id").cast("int").alias("stores"))


def currency_exposure(fact: DataFrame) -> DataFrame:
    """currency, year_month: local and EUR totals, lines, unconverted lines, has_rate."""
    return fact.groupBy("currency", "year_month").agg(
        F.sum("amount").cast("decimal(31,2)").alias("local_amount"),
        _revenue().alias("revenue_eur"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("amount").isNotNull() & F.col("amount_eur").isNull(), 1)).alias("unconverted_lines"),
        F.max(F.col("rate").isNotNull()).alias("has_rate"))


def returns_by_store_month(fact: DataFrame) -> DataFrame:
    """store_name, year_month with a return: return_lines, returned_units, refunded_eur."""
    returns = fact.where(F.col("quantity") < 0)
    return returns.groupBy("store_name", "year_month").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(-F.col("quantity")).cast("long").alias("returned_units"),
        F.sum(-F.col("amount_eur")).cast(REVENUE_TYPE).alias("refunded_eur"))


def store_month_summary(fact: DataFrame) -> DataFrame:
    """store_id, year_month: lines, units, distinct products, revenue_eur, missing_amount_lines."""
    per_product = fact.groupBy("store_id", "year_month", "product_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("amount_eur").alias("r"),
        F.count(F.when(F.col("amount_eur").isNull(), 1)).alias("m"))
    return per_product.groupBy("store_id", "year_month").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum("q").cast("long").alias("units"),
        F.count("product_name").cast("long").alias("products"),
        F.sum("r").cast(REVENUE_TYPE).alias("revenue_eur"),
        F.sum("m").cast("long").alias("missing_amount_lines"))


def product_lifecycle(fact: DataFrame) -> DataFrame:
    """product_name: first/last month, active months, stores, units."""
    sold = fact.where(F.col("product_name").isNotNull() & F.col("year_month").isNotNull())
    cells = sold.groupBy("product_name", "store_id", "year_month").agg(F.sum("quantity").alias("q"))
    return cells.groupBy("product_name").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count_distinct("year_month").cast("int").alias("active_months"),
        F.count_distinct("store_id").cast("int").alias("stores"),
        F.sum("q").cast("long").alias("units"))


def weekday_revenue(fact: DataFrame) -> DataFrame:
    """store_name, weekday (1 = Monday .. 7 = Sunday): revenue_eur, lines."""
    dated = fact.where(F.col("sale_date").isNotNull())
    return dated.groupBy("store_name", (F.weekday("sale_date") + 1).cast("int").alias("weekday")).agg(
        _revenue().alias("revenue_eur"), F.count(F.lit(1)).alias("lines"))


def product_price_history(fact: DataFrame) -> DataFrame:
    """store_id, product_name, year_month: currency, min/max price, price points, lines."""
    priced = fact.where(F.col("product_name").isNotNull() & F.col("year_month").isNotNull()
                        & F.col("unit_price").isNotNull())
    points = priced.groupBy("store_id", "product_name", "year_month", "unit_price").agg(
        F.max("currency").alias("currency"), F.count(F.lit(1)).alias("n"))
    return points.groupBy("store_id", "product_name", "year_month").agg(
        F.max("currency").alias("currency"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count(F.lit(1)).cast("int").alias("price_points"),
        F.sum("n").cast("long").alias("lines"))


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Rollup country > store_name > year_month with level 3..0, revenue_eur and lines."""
    rolled = fact.rollup("country", "store_name", "year_month").agg(
        _revenue().alias("revenue_eur"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "country", "store_name", "year_month",
                         "revenue_eur", "lines")


def missing_rate_exposure(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales in currencies without a rate, per (currency, store_id)."""
    missing = fact.join(broadcast_if_small(rates.select("currency")), "currency", "left_anti")
    return missing.groupBy("currency", "store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("amount").cast("decimal(31,2)").alias("local_amount"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"))


def rate_restatement(fact: DataFrame, revised_rates: DataFrame) -> DataFrame:
    """year_month: revenue at the fact's rates, restated at `revised_rates`, and the delta."""
    revised = revised_rates.select("currency", F.col("rate").alias("_new_rate"))
    both = fact.join(broadcast_if_small(revised), "currency", "left")
    out = both.groupBy("year_month").agg(
        _revenue().alias("revenue_eur"),
        F.sum(to_eur("amount", "_new_rate")).cast(REVENUE_TYPE).alias("restated_revenue_eur"))
    return out.withColumn("delta", (F.col("restated_revenue_eur") - F.col("revenue_eur")).cast("decimal(29,2)"))
