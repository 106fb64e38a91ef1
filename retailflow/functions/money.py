"""Exact money arithmetic and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from retailflow.model import EUR_TYPE


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_amount(unit_price: Column | str, quantity: Column | str) -> Column:
    """decimal(10,2) x int -> decimal(21,2), exact; NULL if either is NULL."""
    return _c(unit_price) * _c(quantity)


def to_eur(amount: Column | str, rate: Column | str) -> Column:
    """EUR amount: exact product, then rounded half away from zero to cents.

    decimal(21,2) x decimal(12,6) is exact as decimal(34,8); the cast to
    decimal(18,2) rounds HALF_UP, i.e. away from zero for negative amounts.
    An amount too large for decimal(18,2) gives NULL instead of failing the run.
    """
    return (_c(amount) * _c(rate)).try_cast(EUR_TYPE)


def month_bucket(sale_date: Column | str) -> Column:
    """Calendar month of a date as 'yyyy-MM'; NULL with the date."""
    return F.date_format(_c(sale_date), "yyyy-MM")


def month_index(year_month: Column | str) -> Column:
    """Months since year 0 of a 'yyyy-MM' string, for calendar arithmetic."""
    c = _c(year_month)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1
