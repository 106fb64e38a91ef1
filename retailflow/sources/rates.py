"""Exchange rates to EUR as an exact decimal relation."""

from __future__ import annotations

from decimal import Decimal
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from retailflow.model import RATE_TYPE

MAX_RATE_DECIMALS = 6


class InvalidRate(ValueError):
    """A configured rate cannot be represented exactly or is ambiguous."""


def rates_from_mapping(spark: SparkSession, rates: Mapping[str, float]) -> DataFrame:
    """Turn a {currency: rate} setting into an (currency, rate_to_eur) relation."""
    for cur, value in rates.items():
        exp = Decimal(repr(float(value))).normalize().as_tuple().exponent
        if -exp > MAX_RATE_DECIMALS:
            raise InvalidRate(f"rate {value!r} for {cur} needs more than {MAX_RATE_DECIMALS} decimals")
    return spark.createDataFrame([(c, float(v)) for c, v in rates.items()],
                                 "currency string, rate_to_eur double")


def rates_table(fx_rates: DataFrame) -> DataFrame:
    """currency, rate decimal(12,6): the exact rate of every listed currency.

    A rate whose shortest decimal form has more than six decimals, or one that
    does not fit decimal(12,6), or a currency listed twice with different
    rates, raises InvalidRate.  Currencies not listed have no row, so lookups
    on them give NULL.
    """
    exact = fx_rates.select(
        "currency", "rate_to_eur",
        F.col("rate_to_eur").try_cast("decimal(38,18)").alias("_wide"),
        F.col("rate_to_eur").try_cast(RATE_TYPE).alias("rate"))
    bad = (exact.where(F.col("rate").isNull()
                       | (F.col("rate").cast("decimal(38,18)") != F.col("_wide")))
           .select("currency", "rate_to_eur").limit(1).collect())
    if bad:
        raise InvalidRate(f"rate {bad[0]['rate_to_eur']!r} for {bad[0]['currency']} needs more "
                          f"than {MAX_RATE_DECIMALS} decimals or does not fit")
    dup = (exact.groupBy("currency").agg(F.count_distinct("rate").alias("n"))
           .where(F.col("n") > 1).limit(1).collect())
    if dup:
        raise InvalidRate(f"currency {dup[0]['currency']} is listed with different rates")
    return exact.select("currency", "rate").dropDuplicates()


def with_rate(fx_rates: DataFrame, currency: str, rate: float) -> DataFrame:
    """The rate relation with one currency's rate replaced (or added)."""
    spark = fx_rates.sparkSession
    repl = spark.createDataFrame([(currency, float(rate))], "currency string, rate_to_eur double")
    return (fx_rates.select("currency", "rate_to_eur")
            .where(F.col("currency") != currency).unionByName(repl))
