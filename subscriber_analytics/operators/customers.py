"""Phone lines grouped by the person who registered them."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import strip_control
from ..sources.joins import join_groups
from ..sources.warehouse import materialize
from .graph import link_components


@F.pandas_udf(StringType())
def same_name(names: pd.Series) -> pd.Series:
    """Names in one case, one Unicode form and with single blanks; diacritics stay."""
    plain = {n: unicodedata.normalize("NFC", re.sub(r"[\x00-\x20]+", " ", n).casefold()) for n in names.dropna().unique()}
    return names.map(plain).astype(object).where(names.notna(), None)


def customer_lines(profiles: DataFrame) -> DataFrame:
    """(msisdn, customer, lines) from one current profile per line.

    Lines belong together if they share the idnumber, or both name and birthday,
    also through other lines. Empty values link nothing, nor do idnumbers made of
    one repeated character. Every line is linked with the first line of each of
    its keys only, so a key that many lines share gives as many links and no pairs.
    """
    idnumber, birthday, name = (strip_control(F.col(c)) for c in ("idnumber", "birthday", "name"))
    keys = F.array(
        F.when((idnumber != "") & ~idnumber.rlike(r"(?s)\A(.)\1*\z"), F.struct(F.lit("id").alias("kind"), idnumber.alias("a"), F.lit("").alias("b"))),
        F.when((name != "") & (birthday != ""), F.struct(F.lit("name").alias("kind"), same_name(name).alias("a"), birthday.alias("b"))),
    )
    lines = materialize(profiles.select("msisdn", keys.alias("keys")))
    held = lines.select("msisdn", F.explode(F.array_compact("keys")).alias("key"))
    first = held.groupBy("key").agg(F.min("msisdn").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    links = join_groups(held, first, "key").select("msisdn", "first")
    grouped = materialize(
        lines.select("msisdn")
        .join(link_components(links).withColumnRenamed("node", "msisdn"), "msisdn", "left")
        .select("msisdn", F.coalesce("component", "msisdn").alias("customer"))
    )
    sizes = grouped.groupBy("customer").agg(F.count(F.lit(1)).alias("lines"))
    return join_groups(grouped, sizes, "customer").select("msisdn", "customer", "lines")
