"""Monthly reports over the warehouse tables.

Each report is one lazy DataFrame: Catalyst sees the whole plan from scans to
the final sort. Every fact table is aggregated to (subscriber, month) before it
meets a dimension, so joins run on compact, de-duplicated keys, and a bulk line
holding a large share of the raw rows becomes a handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import activity_month, bill_month, day_key_from_begin_date, is_month, month_after
from ..functions.numeric_text import canonical_number, parse_amount
from ..functions.text import int_or_null
from ..operators.charges import (
    DATA_CHARGE_COLUMNS,
    VOICE_CHARGE_COLUMNS,
    combine_charges,
    monthly_billing,
    monthly_billing_compat,
    monthly_data_charges,
    monthly_data_charges_compat,
    monthly_voice_charges,
    monthly_voice_charges_compat,
    spend_bands,
)
from ..operators.cohorts import (
    attach_cohort,
    cohort_sizes,
    cohort_sizes_compat,
    line_status_flags,
    registration_cohorts,
    subscriber_dimension,
    subscriber_dimension_pair_counts,
)
from ..operators.ingest import ingest_data_charges
from ..operators.ranking import top_n_per_group
from ..operators.usage import (
    DATA_USAGE_COLUMNS,
    VOICE_USAGE_COLUMNS,
    combine_usage,
    monthly_data_usage,
    monthly_data_usage_compat,
    monthly_voice_sms,
)
from ..sources.joins import join_groups

REPORT_CHARGE_COLUMNS = [
    "province", "reg_year", "month", "band", "subscribers", "core_total", "voice_core", "call_core", "sms_core",
    "voice_other_core", "call_promo", "sms_promo", "data_core", "data_other_core", "other_total",
]

# Upper edges of the payer histogram of the revenue report.
PAYER_BANDS = [
    ("payers_to_50k", 0.0, 50000.0),
    ("payers_50k_100k", 50000.0, 100000.0),
    ("payers_100k_200k", 100000.0, 200000.0),
    ("payers_200k_500k", 200000.0, 500000.0),
    ("payers_over_500k", 500000.0, None),
]


def subscriber_months(voice_charges: DataFrame, raw_data_charges: DataFrame) -> DataFrame:
    """Spend-banded subscriber-months: voice and data charges merged per (msisdn, yyyyMM)."""
    data = ingest_data_charges(raw_data_charges)
    return spend_bands(combine_charges(monthly_voice_charges(voice_charges), monthly_data_charges(data)))


def charge_segment_report(
    voice_charges: DataFrame, raw_data_charges: DataFrame, line_status: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Subscribers and spend by province, registration year, month and spend band."""
    return charge_segments_of_ingested(voice_charges, ingest_data_charges(raw_data_charges), line_status, subscribers)


def charge_segments_of_ingested(
    voice_charges: DataFrame, data_charges: DataFrame, line_status: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """The charge segment report over data charges that are already ingested, by their stored account totals."""
    months = spend_bands(combine_charges(monthly_voice_charges(voice_charges), monthly_data_charges(data_charges)))
    dim = subscriber_dimension(line_status, subscribers)
    rows = months.join(dim, "msisdn", "inner")
    return (
        rows.groupBy("province", "reg_year", "month", "band")
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            F.sum("core_total").alias("core_total"),
            *[F.sum(c).alias(c) for c in VOICE_CHARGE_COLUMNS],
            *[F.sum(c).alias(c) for c in DATA_CHARGE_COLUMNS],
            F.sum("other_total").alias("other_total"),
        )
        .select(*REPORT_CHARGE_COLUMNS)
        .orderBy("month", "province", "band", "reg_year")
    )


def charge_segment_report_compat(
    voice_charges: DataFrame, raw_data_charges: DataFrame, line_status: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """The charge report as the legacy definition computes it: month ``MM`` with years merged, the voice
    total counted twice (also reported as data spend), and every (line status row, profile
    row) pair of a subscriber counted.

    The pairs are never listed: each subscriber-month is joined to a count of
    its pairs per (province, year), and every sum is weighted by that count.
    """
    data = ingest_data_charges(raw_data_charges)
    months = spend_bands(
        combine_charges(monthly_voice_charges_compat(voice_charges), monthly_data_charges_compat(data))
    )
    pairs = subscriber_dimension_pair_counts(line_status, subscribers)
    rows = months.join(pairs, "msisdn", "inner")
    w = F.col("pairs")

    def weighted(c: str) -> F.Column:
        return F.sum(F.col(c) * w)

    return (
        rows.groupBy("province", "reg_year", "month", "band")
        .agg(
            F.sum(w).alias("subscribers"),
            F.sum(2 * F.coalesce(F.col("voice_core"), F.lit(0.0)) * w).alias("core_total"),
            *[weighted(c).alias(c) for c in VOICE_CHARGE_COLUMNS],
            weighted("voice_core").alias("data_core"),
            weighted("data_other_core").alias("data_other_core"),
            weighted("other_total").alias("other_total"),
        )
        .select(*REPORT_CHARGE_COLUMNS)
        .orderBy("month", "province", "band", "reg_year")
    )


def _revenue_histogram(facts: DataFrame) -> DataFrame:
    a = F.col("amount")
    bands = []
    for name, low, high in PAYER_BANDS:
        cond = a > low if high is None else (a > low) & (a <= high)
        bands.append(F.count(F.when(cond, 1)).alias(name))
    return (
        facts.groupBy("month", "cohort")
        .agg(F.sum(a).alias("revenue"), F.count(F.when(a > 0, 1)).alias("payers"), *bands)
        .orderBy("cohort", "month")
    )


def cohort_revenue_report(billing: DataFrame, subscribers: DataFrame, year: str = "2017") -> DataFrame:
    """Revenue and a histogram of paying subscribers per registration cohort and bill month."""
    return _revenue_histogram(attach_cohort(monthly_billing(billing), registration_cohorts(subscribers, year)))


def cohort_revenue_report_compat(billing: DataFrame, subscribers: DataFrame, year: str = "2017") -> DataFrame:
    """As :func:`cohort_revenue_report` counting each bill file separately."""
    facts = attach_cohort(monthly_billing_compat(billing), registration_cohorts(subscribers, year))
    return _revenue_histogram(facts)


def cohort_status_report(line_status: DataFrame, subscribers: DataFrame, year: str = "2017") -> DataFrame:
    """Cancelled and barred lines per registration cohort and snapshot month (snapshot rows counted)."""
    flags = line_status_flags(line_status).withColumnRenamed("so_tb", "msisdn")
    rows = attach_cohort(flags, registration_cohorts(subscribers, year))
    return (
        rows.groupBy("month", "cohort")
        .agg(
            F.sum("cancelled").cast("long").alias("cancelled"),
            F.sum("barred_both").cast("long").alias("barred_both"),
            F.sum("barred_any").cast("long").alias("barred_any"),
        )
        .orderBy("cohort", "month")
    )


def _usage_report(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    agg = (
        rows.where(F.col("cohort").isNotNull())
        .groupBy("cohort", "month")
        .agg(
            F.countDistinct("msisdn").alias("active"),
            *[F.sum(c).alias(c) for c in VOICE_USAGE_COLUMNS + DATA_USAGE_COLUMNS],
        )
    )
    return (
        agg.join(sizes, "cohort", "inner")
        .select(
            "cohort",
            "month",
            "cohort_size",
            (F.col("cohort_size") - F.col("active")).alias("inactive"),
            "active",
            *VOICE_USAGE_COLUMNS,
            *DATA_USAGE_COLUMNS,
        )
        .orderBy("cohort", "month")
    )


def cohort_usage_rows(calls: DataFrame, data_sessions: DataFrame, subscribers: DataFrame, year: str = "2017"):
    """Merged monthly voice/SMS and data usage of cohort members, and the cohorts."""
    cohorts = registration_cohorts(subscribers, year)
    voice = attach_cohort(monthly_voice_sms(calls, year), cohorts)
    data = attach_cohort(monthly_data_usage(data_sessions, year), cohorts)
    return combine_usage(voice, data), cohorts


def cohort_usage_report(
    calls: DataFrame, data_sessions: DataFrame, subscribers: DataFrame, year: str = "2017"
) -> DataFrame:
    """Active and inactive members and their traffic per registration cohort and month."""
    rows, cohorts = cohort_usage_rows(calls, data_sessions, subscribers, year)
    return _usage_report(rows, cohort_sizes(cohorts))


def cohort_usage_report_compat(
    calls: DataFrame, data_sessions: DataFrame, subscribers: DataFrame, year: str = "2017"
) -> DataFrame:
    """The usage report with data joined per day (voice figures repeat per data day) and the
    stricter cohort size, as the legacy definition computes it."""
    cohorts = registration_cohorts(subscribers, year)
    voice = attach_cohort(monthly_voice_sms(calls, year), cohorts)
    data = attach_cohort(monthly_data_usage_compat(data_sessions, year).drop("day"), cohorts)
    rows = combine_usage(voice, data)
    return _usage_report(rows, cohort_sizes_compat(subscribers, year))


def _activity(
    calls: DataFrame, data_sessions: DataFrame, voice_charges: DataFrame, raw_data_charges: DataFrame
) -> DataFrame:
    """(msisdn, month) of every row of the four usage and charge feeds."""
    def months(df: DataFrame, day: F.Column) -> DataFrame:
        return df.select(F.col("a_subs").alias("msisdn"), activity_month(day).alias("month"))

    dated = [months(df, F.col("activity_date")) for df in (calls, data_sessions, voice_charges)]
    rows = months(raw_data_charges, day_key_from_begin_date(F.col("begin_date")))
    for feed in dated:
        rows = rows.unionByName(feed)
    return rows


def activity_months(
    calls: DataFrame, data_sessions: DataFrame, voice_charges: DataFrame, raw_data_charges: DataFrame
) -> DataFrame:
    """Distinct (msisdn, month) with any call, data session, voice charge or data charge row.

    The month is the first six characters of the day key, so a data charge with
    the fallback day counts in month ``201700``.
    """
    return _activity(calls, data_sessions, voice_charges, raw_data_charges).distinct()


def _join_on_province(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on ``province`` where a NULL province matches itself (it is a group of its own)."""
    r = right.withColumnRenamed("province", "_p")
    return left.join(r, left["province"].eqNullSafe(r["_p"]), "inner").drop("_p")


def province_activity_report(dim: DataFrame, active: DataFrame) -> DataFrame:
    """Share of each province's subscribers active per month."""
    base = dim.groupBy("province").agg(F.count(F.lit(1)).alias("base"))
    counts = (
        active.join(dim.select("msisdn", "province"), "msisdn", "inner")
        .groupBy("province", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return _join_on_province(counts, base).select(
        "province", "month", "active", "base", (F.col("active") / F.col("base")).alias("active_share")
    )


def approx_active_subscribers(
    dim: DataFrame,
    calls: DataFrame,
    data_sessions: DataFrame,
    voice_charges: DataFrame,
    raw_data_charges: DataFrame,
    relative_error: float = 0.015,
) -> DataFrame:
    """Estimated distinct active members per (province, month) from HyperLogLog++ sketches.

    The stacked feeds meet the members in one join and are sketched right after
    it, so activity is never de-duplicated exactly and only one sketch per task,
    province and month is shuffled. Spark keeps these sketches in its hash
    aggregate at any number of groups, so the rows are not sorted for them.
    """
    active = _activity(calls, data_sessions, voice_charges, raw_data_charges)
    return (
        join_groups(active, dim.select("msisdn", "province"), "msisdn")
        .groupBy("province", "month")
        .agg(F.approx_count_distinct("msisdn", relative_error).cast("double").alias("active_estimate"))
    )


def province_spend_summary(months: DataFrame, dim: DataFrame) -> DataFrame:
    """Per province and month: charged and paying subscribers, total, mean and largest core spend."""
    rows = months.join(dim.select("msisdn", "province"), "msisdn", "inner")
    c = F.col("core_total")
    return rows.groupBy("province", "month").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(F.when(c > 0, 1)).alias("paying"),
        F.sum(c).alias("core_sum"),
        F.avg(c).alias("core_mean"),
        F.max(c).alias("core_max"),
    )


def top_spenders_by_province(months: DataFrame, dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest core spenders of each province and month."""
    rows = months.join(dim.select("msisdn", "province"), "msisdn", "inner").select(
        "province", "month", "msisdn", "core_total"
    )
    ranked = top_n_per_group(
        rows,
        ["province", "month"],
        [F.col("core_total").desc(), F.col("msisdn").asc()],
        n,
        salt_of=F.col("msisdn"),
    )
    return ranked.select("province", "month", F.col("rank").cast("int"), "msisdn", "core_total")


def spend_band_transitions(months: DataFrame) -> DataFrame:
    """Counts of subscribers moving from one band to another between consecutive calendar months.

    One windowed pass per subscriber (at most one row per month, so groups are
    small) pairs each month with the subscriber's previous one; a pair counts
    only when the two months are consecutive.
    """
    real = months.where(is_month(F.col("month"))).select(
        "msisdn", "month", "band"
    )
    w = Window.partitionBy("msisdn").orderBy("month")
    pairs = real.select(
        F.lag("month").over(w).alias("from_month"),
        F.lag("band").over(w).alias("from_band"),
        "month",
        F.col("band").alias("to_band"),
    ).where(month_after(F.col("from_month")) == F.col("month"))
    return pairs.groupBy(F.col("from_month").alias("month"), "from_band", "to_band").agg(
        F.count(F.lit(1)).alias("subscribers")
    )


def subscriber_month_summary(
    voice_usage: DataFrame, data_usage: DataFrame, months: DataFrame, billed: DataFrame
) -> DataFrame:
    """One row per (msisdn, month) of any source with usage, spend and billing side by side.

    The four per-month tables are stacked and grouped once; each has at most one
    row per key, so ``max`` picks that row's value (or NULL when it has none).
    """
    cols = ["sms", "duration", "downlink", "uplink", "core_total", "other_total", "band", "billed"]
    types = {"sms": "long", "duration": "double", "downlink": "double", "uplink": "double",
             "core_total": "double", "other_total": "double", "band": "int", "billed": "double"}

    def shaped(df: DataFrame, present: dict[str, str]) -> DataFrame:
        return df.select(
            "msisdn",
            "month",
            *[
                (F.col(present[c]) if c in present else F.lit(None)).cast(types[c]).alias(c)
                for c in cols
            ],
        )

    stacked = (
        shaped(voice_usage, {"sms": "sms", "duration": "duration"})
        .unionByName(shaped(data_usage, {"downlink": "downlink", "uplink": "uplink"}))
        .unionByName(shaped(months, {"core_total": "core_total", "other_total": "other_total", "band": "band"}))
        .unionByName(shaped(billed, {"billed": "amount"}))
    )
    return stacked.groupBy("msisdn", "month").agg(*[F.max(c).alias(c) for c in cols])


def cohort_churn_curve(line_status: DataFrame, subscribers: DataFrame, year: str = "2017",
                       last_month: str = "201712") -> DataFrame:
    """Cumulative cancelled members of each cohort by months since registration."""
    members = registration_cohorts(subscribers, year).where(F.col("cohort").isNotNull())
    flags = line_status_flags(line_status)
    cancel = (
        flags.where(F.col("cancelled") == 1)
        .groupBy(F.col("so_tb").alias("msisdn"))
        .agg(F.min("month").alias("cancel_month"))
    )

    def index(ym: F.Column) -> F.Column:
        return F.floor(ym / 100) * 12 + F.pmod(ym, F.lit(100))

    cm = int_or_null(F.col("cancel_month"))
    k = F.greatest(index(cm) - index(F.col("cohort")), F.lit(0)).cast("int")
    per_member = members.join(cancel, "msisdn", "left").select("cohort", F.when(cm.isNotNull(), k).alias("k"))
    sizes = per_member.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    cancels = per_member.where(F.col("k").isNotNull()).groupBy("cohort", "k").agg(F.count(F.lit(1)).alias("n"))
    last = F.lit(int(last_month))
    grid = sizes.select(
        "cohort",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.greatest(index(last) - index(F.col("cohort")), F.lit(0)).cast("int")))
        .alias("months_since"),
    )
    w = Window.partitionBy("cohort").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(cancels.withColumnRenamed("k", "months_since"), ["cohort", "months_since"], "left")
        .select(
            "cohort",
            F.col("months_since").cast("int"),
            F.sum(F.coalesce(F.col("n"), F.lit(0))).over(w).cast("long").alias("cancelled"),
            "cohort_size",
        )
    )


def device_mix_report(dim: DataFrame, latest_devices: DataFrame) -> DataFrame:
    """Handset brand shares per province among subscribers with a known current device."""
    brand = F.upper(F.trim(F.col("brand")))
    brand = F.when(brand.isNull() | (brand == ""), F.lit("UNKNOWN")).otherwise(brand)
    counts = (
        dim.join(latest_devices.select("msisdn", brand.alias("brand")), "msisdn", "inner")
        .groupBy("province", "brand")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )
    totals = counts.groupBy("province").agg(F.sum("subscribers").alias("_total"))
    return _join_on_province(counts, totals).select(
        "province", "brand", "subscribers", (F.col("subscribers") / F.col("_total")).alias("share")
    )


def dormant_subscribers(subscribers: DataFrame, active: DataFrame, quiet_from: str = "201710") -> DataFrame:
    """Profiles whose last activity month is missing or before ``quiet_from``."""
    population = subscribers.select("msisdn").distinct()
    last = active.groupBy("msisdn").agg(F.max("month").alias("last_active_month"))
    return (
        population.join(last, "msisdn", "left")
        .where(F.col("last_active_month").isNull() | (F.col("last_active_month") < quiet_from))
        .select("msisdn", "last_active_month")
    )


def billing_charge_reconciliation(
    billing: DataFrame, voice_charges: DataFrame, raw_data_charges: DataFrame
) -> DataFrame:
    """Billed versus charged (voice core plus data account 1) per canonical number and month."""
    data = ingest_data_charges(raw_data_charges)
    billed = billing.select(
        canonical_number(F.col("ma_tb")).alias("number"),
        bill_month(F.col("last_updated_file")).alias("month"),
        parse_amount(F.col("tien")).alias("billed"),
        F.lit(None).cast("double").alias("charged"),
    )
    voice = voice_charges.select(
        canonical_number(F.col("a_subs")).alias("number"),
        activity_month(F.col("activity_date")).alias("month"),
        F.lit(None).cast("double").alias("billed"),
        parse_amount(F.col("core_balance")).alias("charged"),
    )
    data_side = data.select(
        canonical_number(F.col("a_subs")).alias("number"),
        activity_month(F.col("activity_date")).alias("month"),
        F.lit(None).cast("double").alias("billed"),
        F.col("core_balance").alias("charged"),
    )
    stacked = billed.unionByName(voice).unionByName(data_side).where(F.col("number").isNotNull())
    # A side "has the number" when it contributes a row, even if its amounts are NULL.
    agg = stacked.groupBy("number", "month").agg(
        F.sum("billed").alias("billed"),
        F.sum("charged").alias("charged"),
    )
    return agg.select(
        "number",
        "month",
        "billed",
        "charged",
        (F.coalesce(F.col("billed"), F.lit(0.0)) - F.coalesce(F.col("charged"), F.lit(0.0))).alias("difference"),
    )



def spend_quantiles(months: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: subscriber-months and the 50th, 90th and 99th percentile of core spend.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    month's values are never gathered in one place; ranks are within
    ``1 / accuracy`` of exact and every value returned occurs in the data.
    """
    q = F.percentile_approx("core_total", [0.5, 0.9, 0.99], accuracy)
    return (
        months.groupBy("month")
        .agg(F.count(F.lit(1)).alias("subscriber_months"), q.alias("_q"))
        .select("month", "subscriber_months", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def data_bundle_usage(data_sessions: DataFrame, raw_data_charges: DataFrame) -> DataFrame:
    """Per subscriber-month: data volume, core data spend and bytes per currency unit.

    Volume is downlink plus uplink of the data sessions; spend is the unpacked
    account-1 total of the data charges (month of the ingest day key). The two
    feeds are stacked and grouped once; bytes per unit is NULL unless spend is
    positive.
    """
    data = ingest_data_charges(raw_data_charges)
    volume = data_sessions.select(
        F.col("a_subs").alias("msisdn"),
        activity_month(F.col("activity_date")).alias("month"),
        (F.coalesce(parse_amount(F.col("downlink")), F.lit(0.0)) + F.coalesce(parse_amount(F.col("uplink")),
                                                                               F.lit(0.0))).alias("bytes"),
        F.lit(None).cast("double").alias("spend"),
    )
    spend = data.select(
        F.col("a_subs").alias("msisdn"),
        activity_month(F.col("activity_date")).alias("month"),
        F.lit(None).cast("double").alias("bytes"),
        F.col("core_balance").alias("spend"),
    )
    agg = volume.unionByName(spend).groupBy("msisdn", "month").agg(
        F.sum("bytes").alias("data_bytes"), F.sum("spend").alias("data_core")
    )
    return agg.select(
        "msisdn",
        "month",
        "data_bytes",
        "data_core",
        F.when(F.col("data_core") > 0, F.col("data_bytes") / F.col("data_core")).alias("bytes_per_unit"),
    )


def subscriber_tenure_report(line_status: DataFrame, as_of: str = "201712") -> DataFrame:
    """Lines per province and tenure (months from a line's first snapshot to ``as_of``), with the cancelled share.

    Each line is reduced to one row (first and latest snapshot, province of the
    latest snapshot as in the subscriber dimension, ever cancelled) by a partial
    aggregate, so repeated snapshots never count twice. Snapshot months that are
    not numbers are left out.
    """
    flags = line_status_flags(line_status).where(F.col("month").rlike(r"\A[0-9]{6}\z"))
    latest = F.struct(F.col("month").alias("m"), F.col("last_updated_file").alias("f"), F.col("ma_tinh").alias("p"))
    lines = flags.groupBy("so_tb").agg(
        F.min("month").alias("first_month"),
        F.max(latest)["p"].alias("province"),
        F.max("cancelled").alias("cancelled"),
    )

    def index(ym: F.Column) -> F.Column:
        v = ym.cast("int")
        return F.floor(v / 100) * 12 + F.pmod(v, F.lit(100))

    tenure = F.greatest(index(F.lit(as_of)) - index(F.col("first_month")), F.lit(0)).cast("int")
    return (
        lines.select("province", tenure.alias("tenure_months"), "cancelled")
        .groupBy("province", "tenure_months")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("cancelled").cast("long").alias("cancelled"))
        .withColumn("cancelled_share", F.col("cancelled") / F.col("lines"))
    )
