"""Phone numbers and money amounts written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import AMOUNT_TEXT, is_digits

COUNTRY_CODE = "84"


def parse_amount(c: Column) -> Column:
    """Read an amount: blanks stripped, then sign, digits and optional fraction.

    Anything else ('N/A', '', 'junk', '1.5d') is NULL, so sums skip it instead of
    failing under ANSI mode.
    """
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(AMOUNT_TEXT), t.try_cast("double"))


def canonical_number(c: Column, country: str = COUNTRY_CODE) -> Column:
    """One spelling per phone number.

    NULL or empty gives NULL. Every '+' is removed; one leading '0' becomes the
    country code, text already starting with the country code is kept, anything
    else gets the country code in front. Nothing is trimmed.
    """
    s = F.replace(c, F.lit("+"), F.lit(""))
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
        .when(s.startswith("0"), F.concat(F.lit(country), F.substring(s, 2, 1 << 30)))
        .when(s.startswith(country), s)
        .otherwise(F.concat(F.lit(country), s))
    )


def digits_only(c: Column) -> Column:
    """True when a number is ASCII digits only; NULL for NULL."""
    return is_digits(c)
