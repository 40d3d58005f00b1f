"""Text rules shared by every feed.

Feeds arrive as text, padded with blanks and control characters. These helpers
are plain Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+0020, the set a JVM ``String.trim`` removes from both ends.
_EDGE_CONTROL_CHARS = "".join(chr(i) for i in range(0x21))

# Whole text made of ASCII digits only; \A and \z do not accept a trailing newline.
DIGITS_ONLY = r"\A[0-9]+\z"

# An optional sign, digits and an optional fraction: the only text read as an amount.
AMOUNT_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# A decimal amount inside a balance entry; a bare fraction such as ".5" is accepted too.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

LONG_TEXT = 1 << 30


def strip_control(c: Column) -> Column:
    """Remove blanks and control characters from both ends (NULL stays NULL)."""
    return F.trim(c, F.lit(_EDGE_CONTROL_CHARS))


def substr_from(c: Column, start: int) -> Column:
    """Characters from 1-based ``start`` to the end."""
    return F.substring(c, start, LONG_TEXT)


def is_digits(c: Column) -> Column:
    """True when the text is ASCII digits only; NULL for NULL."""
    return c.rlike(DIGITS_ONLY)


def int_or_null(c: Column) -> Column:
    """Read text as an int when it is an optional sign and digits, else NULL."""
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("int"))
