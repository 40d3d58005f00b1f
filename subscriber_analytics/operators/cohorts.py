"""Registration cohorts, line status flags and the subscriber dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import snapshot_month
from ..functions.text import int_or_null, substr_from

CANCELLED = "SP"
BARRED = "D"
DIMENSION_YEARS = (1971, 2017)


def _registration_year(registdate) -> F.Column:
    return F.substring(registdate, 7, 4)


def _cohort_of(registdate) -> F.Column:
    return int_or_null(F.concat(F.substring(registdate, 7, 4), F.substring(registdate, 4, 2)))


def registration_cohorts(subscribers: DataFrame, year: str = "2017") -> DataFrame:
    """Each subscriber registered in ``year``: the greatest ``yyyyMM`` of its registration dates in that year.

    The year test comes before the maximum. Profile versions and repeated rows
    collapse in a partial aggregate keyed by ``msisdn``.
    """
    r = F.col("registdate")
    return (
        subscribers.where(_registration_year(r) == year)
        .groupBy("msisdn")
        .agg(F.max(_cohort_of(r)).alias("cohort"))
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Subscribers per cohort; a NULL cohort is its own row."""
    return cohorts.groupBy("cohort").agg(F.count("msisdn").alias("cohort_size"))


def cohort_sizes_compat(subscribers: DataFrame, year: str = "2017") -> DataFrame:
    """Cohort sizes with the stricter test ``registdate`` from character 7 on equals the year.

    A date with a time suffix does not qualify.
    """
    r = F.col("registdate")
    qualifying = subscribers.where(substr_from(r, 7) == year)
    return cohort_sizes(qualifying.groupBy("msisdn").agg(F.max(_cohort_of(r)).alias("cohort")))


def attach_cohort(facts: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Facts of cohort members with their cohort; ``msisdn`` matched as exact text."""
    return facts.join(cohorts, "msisdn", "inner")


def line_status_flags(line_status: DataFrame) -> DataFrame:
    """Every line status row with its snapshot month and 0/1 cancelled and barring flags."""
    di = F.col("goi_di") == BARRED
    den = F.col("goi_den") == BARRED
    return line_status.select(
        "so_tb",
        "ma_tinh",
        "last_updated_file",
        snapshot_month(F.col("last_updated_file")).alias("month"),
        F.when(F.col("trang_thai") == CANCELLED, 1).otherwise(0).alias("cancelled"),
        F.when(di & den, 1).otherwise(0).alias("barred_both"),
        F.when(di | den, 1).otherwise(0).alias("barred_any"),
    )


def _year_in_range(year, years: tuple[int, int]) -> F.Column:
    y = year.try_cast("int")
    return (y >= years[0]) & (y <= years[1])


def subscriber_dimension(
    line_status: DataFrame, subscribers: DataFrame, years: tuple[int, int] = DIMENSION_YEARS
) -> DataFrame:
    """One province and registration year per subscriber.

    Year: the greatest in-range registration year of its profile rows. Province:
    ``ma_tinh`` of its line status row greatest by (snapshot month, file name,
    province). Both sides are reduced to one row per number by partial
    aggregates before the join, so repeated snapshots and profile versions never
    multiply rows.
    """
    year = _registration_year(F.col("registdate"))
    reg = (
        subscribers.where(_year_in_range(year, years))
        .groupBy("msisdn")
        .agg(F.max(year).alias("reg_year"))
    )
    latest = F.struct(
        snapshot_month(F.col("last_updated_file")).alias("m"),
        F.col("last_updated_file").alias("f"),
        F.col("ma_tinh").alias("p"),
    )
    province = (
        line_status.groupBy(F.col("so_tb").alias("msisdn"))
        .agg(F.max(latest)["p"].alias("province"))
    )
    return province.join(reg, "msisdn", "inner").select("msisdn", "province", "reg_year")


def subscriber_dimension_pair_counts(
    line_status: DataFrame, subscribers: DataFrame, years: tuple[int, int] = DIMENSION_YEARS
) -> DataFrame:
    """(msisdn, province, reg_year, pairs): how many (line status row, profile row) pairs give each combination.

    This is the un-deduplicated join of the two tables, counted instead of
    listed: each side is first counted per (number, value), then the small
    per-number counts are joined and multiplied.
    """
    year = _registration_year(F.col("registdate"))
    years_side = (
        subscribers.where(_year_in_range(year, years))
        .groupBy("msisdn", year.alias("reg_year"))
        .agg(F.count(F.lit(1)).alias("n_profiles"))
    )
    province_side = line_status.groupBy(F.col("so_tb").alias("msisdn"), F.col("ma_tinh").alias("province")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return province_side.join(years_side, "msisdn", "inner").select(
        "msisdn", "province", "reg_year", (F.col("n_lines") * F.col("n_profiles")).alias("pairs")
    )


def subscriber_dimension_compat(
    line_status: DataFrame, subscribers: DataFrame, years: tuple[int, int] = DIMENSION_YEARS
) -> DataFrame:
    """Every (line status row, profile row) pair of one number with an in-range year, as rows."""
    year = _registration_year(F.col("registdate"))
    profiles = subscribers.where(_year_in_range(year, years)).select("msisdn", year.alias("reg_year"))
    lines = line_status.select(F.col("so_tb").alias("msisdn"), F.col("ma_tinh").alias("province"))
    return lines.join(profiles, "msisdn", "inner").select("msisdn", "province", "reg_year")
