"""Text rules shared by the corpus operators.

Case is folded for the letters A-Z only, and words are runs of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return, so
results do not depend on a locale or a Unicode version.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def column(name: str) -> Column:
    """A top-level column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


ROW_KEY = "__row_key__"


def with_row_key(rows: DataFrame) -> DataFrame:
    """``rows`` with the column ``ROW_KEY``, two hashes of all columns, by which decisions find their rows again.

    Ids may be null or repeated; rows with equal keys are equal in every column.
    """
    columns = [column(c) for c in rows.columns]
    return rows.withColumn(ROW_KEY, F.struct(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b")))


def one_row_each(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """One of the equal ``rows`` for each key in the column ``ROW_KEY`` of ``chosen``, all columns unchanged."""
    found = with_row_key(rows).join(chosen.select(ROW_KEY), ROW_KEY, "left_semi")
    return found.dropDuplicates([ROW_KEY]).select(*[column(c) for c in rows.columns])


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z folded to a-z. Pure ASCII text takes Spark's fast path."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(folded)


def words(data: bytes | None) -> list[bytes]:
    """The folded words of a UTF-8 text: ``bytes`` methods fold and split by exactly the rules above."""
    return data.lower().split() if data else []


def remainder_of_id(id_column: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: the fold by which rows are held out."""
    return F.crc32(id_column.cast("string").cast("binary")) % divisor
