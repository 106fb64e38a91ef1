"""Parsing of feed text into typed values.

Feed values arrive as text.  Each parser returns NULL for text it cannot read
rather than raising, so a single bad line never stops a load; the feed
validation report lists those lines with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from retailflow.model import PRICE_TYPE

# Integer with optional sign, blanks allowed around it.
_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# A calendar date at the start, alone or followed by a space or 'T' and anything.
_DATE_TEXT = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T].*)?$"
# Plain decimal number: digits, optional sign and decimal point.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_BLANK_TEXT = r"^\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True when the value is NULL or only blanks."""
    c = _c(col)
    return c.isNull() | c.rlike(_BLANK_TEXT)


def is_csv_name(file_name: Column | str) -> Column:
    """True when a file name ends in '.csv' in any letter case."""
    return F.lower(_c(file_name)).endswith(".csv")


def parse_sale_id(col: Column | str) -> Column:
    """Integer sale id; NULL when not an integer or outside the int range."""
    digits = F.regexp_extract(_c(col), _INT_TEXT, 1)
    return F.when(digits != "", digits).try_cast("int")


def parse_sale_date(col: Column | str) -> Column:
    """Date from text starting with a real yyyy-MM-dd date, else NULL."""
    day = F.regexp_extract(_c(col), _DATE_TEXT, 1)
    return F.when(day != "", day).try_cast("date")


def parse_unit_price(col: Column | str) -> Column:
    """Decimal(10,2) price rounded half away from zero.

    NULL for anything but a plain decimal number (a decimal comma is invalid)
    and for values of 10^8 or more, which do not fit.
    """
    c = _c(col)
    return F.when(c.rlike(_DECIMAL_TEXT), c).try_cast(PRICE_TYPE)


def parse_quantity(col: Column | str) -> Column:
    """Integer quantity, a decimal number truncated toward zero.

    The integer part is taken from the text itself, so no rounding of the
    fraction can ever carry into it ('2.999999999' gives 2).
    """
    c = _c(col)
    sign = F.regexp_extract(c, r"^([+-]?)", 1)
    whole = F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(c.rlike(_DECIMAL_TEXT), F.concat(sign, whole)).try_cast("int")
