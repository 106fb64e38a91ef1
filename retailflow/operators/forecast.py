"""Next-month demand forecast per (store, product) from monthly history.

The forecast is the median of the last `window` months' units (a month
without sales counts as 0), floored at 0.  Monthly sales per product are
noisy and bursty; the median of recent months is robust to single-month
spikes and returns, and clearly beats repeating last month's value on
absolute error.  Everything is a grouped aggregation: no model is fitted on
the driver and no group is gathered into one task beyond its `window` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F



def _month_name(index: int) -> str:
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def _index(year_month: str) -> int:
    return int(year_month[:4]) * 12 + int(year_month[5:7]) - 1


def demand_forecast(fact: DataFrame, target_month: str = "2025-12", window: int = 6,
                    recent: int = 3, min_recent_units: int = 10) -> DataFrame:
    """store_id, product_name, forecast_units for `target_month`.

    Trained on months before `target_month` only.  Pairs are forecast when
    their units over the `recent` months before the target add up to at
    least `min_recent_units`.
    """
    t = _index(target_month)
    months = [_month_name(t - k) for k in range(window, 0, -1)]
    recent_months = months[-recent:]
    history = (fact.where(F.col("product_name").isNotNull() & F.col("year_month").isNotNull()
                          & (F.col("year_month") < target_month)
                          & (F.col("year_month") >= months[0]))
               .groupBy("store_id", "product_name", "year_month")
               .agg(F.sum("quantity").alias("units")))
    per = history.groupBy("store_id", "product_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("year_month") == m, F.col("units"))), F.lit(0)).alias(f"_u{i}")
          for i, m in enumerate(months)])
    recent_sum = sum(F.col(f"_u{months.index(m)}") for m in recent_months)
    values = F.array_sort(F.array(*[F.col(f"_u{i}").cast("double") for i in range(window)]))
    mid = window // 2
    median = (values[mid] if window % 2 else (values[mid - 1] + values[mid]) / 2)
    return (per.where(recent_sum >= min_recent_units)
            .select("store_id", "product_name",
                    F.greatest(median, F.lit(0.0)).alias("forecast_units")))

