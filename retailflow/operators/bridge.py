"""What a change in yearly revenue comes from: volume, price or the range of products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from retailflow.model import REVENUE_TYPE


def revenue_bridge(facts: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """One row per store: revenue of both years and the volume, price and range effects between them.

    A product sold in both years (units above 0 in each) has a volume effect, the
    change its units alone would have made at the earlier average price, and a
    price effect, the rest of its change.  The change of any other product is range
    effect.  Revenue before plus the three effects is always revenue after.  Rows
    without a product name, quantity or EUR amount are left out.
    """
    year = F.year("sale_date")
    rows = facts.where(year.isin(before, after)).dropna(subset=["product_name", "quantity", "amount_eur"])

    def total(column: str, of: int) -> Column:
        return F.sum(F.when(year == of, F.col(column)).otherwise(F.lit(0)))

    products = rows.groupBy("store_name", "product_name").agg(
        total("quantity", before).alias("u0"), total("quantity", after).alias("u1"),
        total("amount_eur", before).cast(REVENUE_TYPE).alias("r0"), total("amount_eur", after).cast(REVENUE_TYPE).alias("r1"))
    sold_in_both = (F.col("u0") > 0) & (F.col("u1") > 0)
    change = F.col("r1") - F.col("r0")
    none = F.lit(0).cast(REVENUE_TYPE)
    effects = (products.withColumn("volume", F.when(sold_in_both, _volume_effect()).otherwise(none))
               .withColumn("price", F.when(sold_in_both, change - F.col("volume")).otherwise(none))
               .withColumn("range", F.when(sold_in_both, none).otherwise(change)))
    names = {"r0": f"revenue_{before}", "r1": f"revenue_{after}",
             "volume": "volume_effect", "price": "price_effect", "range": "range_effect"}
    return effects.groupBy("store_name").agg(*(F.sum(c).cast(REVENUE_TYPE).alias(name) for c, name in names.items()))


def _volume_effect() -> Column:
    """r0 * u1 / u0 - r0 in whole cents, so that halves are found exactly and round away from zero."""
    cents = (F.col("r0") * 100).cast("decimal(19,0)") * (F.col("u1") - F.col("u0")).cast("decimal(18,0)")
    # A product of no units in the first year has no such effect; the divisor only stays valid for it.
    units = F.greatest("u0", F.lit(1)).cast("decimal(18,0)")
    whole = F.call_function("div", F.abs(cents) * 2 + units, units * 2)
    return (F.signum(cents).cast("int") * whole.cast("decimal(20,0)") / 100).cast(REVENUE_TYPE)
