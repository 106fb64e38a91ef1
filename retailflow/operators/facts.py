"""Fact rows: unified sales converted to EUR and bucketed by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from retailflow.functions import month_bucket, to_eur
from retailflow.model import FACT_COLUMNS, UNIFIED_COLUMNS
from retailflow.operators.joins import broadcast_if_small


def with_rates(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join on currency: rate is NULL for a currency without a rate."""
    return sales.join(broadcast_if_small(rates.select("currency", "rate")), "currency", "left")


def fact_rows(unified: DataFrame, rates: DataFrame, published_at: dt.datetime) -> DataFrame:
    """One fact row per unified row: rate, amount_eur, year_month, _published_at.

    amount_eur is the exact product rounded half away from zero to cents, NULL
    when the amount or the rate is NULL (such rows drop out of revenue but
    still count in quantities).
    """
    out = with_rates(unified.select(*UNIFIED_COLUMNS), rates)
    return out.select(
        *UNIFIED_COLUMNS,
        "rate",
        to_eur("amount", "rate").alias("amount_eur"),
        month_bucket("sale_date").alias("year_month"),
        F.lit(published_at).cast("timestamp").alias("_published_at"),
    ).select(*FACT_COLUMNS)


def fx_convert(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Per harmonised line: _source_file, sale_id, store_id, currency, amount, rate, amount_eur, year_month."""
    out = with_rates(lines, rates)
    return out.select("_source_file", "sale_id", "store_id", "currency", "amount", "rate",
                      to_eur("amount", "rate").alias("amount_eur"),
                      month_bucket("sale_date").alias("year_month"))
