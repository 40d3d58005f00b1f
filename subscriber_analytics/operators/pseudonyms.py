"""Keyed pseudonyms in place of phone numbers, for feeds that leave the company."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric_text import canonical_number

NUMBER_COLUMNS = ("a_subs", "b_subs", "ma_tb", "so_tb")


def pseudonymiser(key: bytes) -> Callable[[Column], Column]:
    """A function giving the pseudonym column of a number column: HMAC-SHA256 of the canonical number, in hex.

    Equal numbers have equal pseudonyms in every table released with the same
    key. The key travels to the tasks inside the function and not as a literal,
    which would show in query plans and event logs.
    """

    @F.pandas_udf("string")
    def keyed(numbers: pd.Series) -> pd.Series:
        names = {n: hmac.new(key, n.encode(), hashlib.sha256).hexdigest() for n in numbers.dropna().unique()}
        return numbers.map(names).astype(object).where(numbers.notna(), None)

    return lambda number: keyed(canonical_number(number))


def pseudonymise(df: DataFrame, key: bytes) -> DataFrame:
    """``df`` with every phone number column replaced by pseudonyms; rows and other columns stay as they are."""
    if not key:
        raise ValueError("pseudonyms need a key that is not empty")
    pseudonym = pseudonymiser(key)
    return df.withColumns({c: pseudonym(F.col(c)) for c in df.columns if c in NUMBER_COLUMNS})
