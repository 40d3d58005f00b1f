"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Every job reads the whole source tables it needs (as ``<name>.parquet`` under
``source_dir``) and returns one lazy DataFrame; nothing is collected. Jobs that
write (warehouse loads, relational publishing) do so under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    audits, charges, cohorts, customers, export, graph, ingest, models, network, partners, phone_numbers, profiles,
    pseudonyms, revenue, similar_contacts, travel, usage,
)
from ..sources import jdbc, warehouse
from ..sources.tables import Tables, scan_source, scan_warehouse, table_path
from . import loading, reports

# --- charges and bands -------------------------------------------------------------------------


def monthly_voice_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core and promotional voice/SMS spend per subscriber and yyyyMM month."""
    return charges.monthly_voice_charges(Tables(spark, source_dir).voice_charges)


def monthly_voice_charges_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voice/SMS spend per subscriber and MM month, years merged, as the legacy report defined it."""
    return charges.monthly_voice_charges_compat(Tables(spark, source_dir).voice_charges)


def monthly_data_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core data spend and its non unit-based part per subscriber and yyyyMM of the ingest day key."""
    return charges.monthly_data_charges(ingest.ingest_data_charges(Tables(spark, source_dir).raw_data_charges))


def monthly_data_charges_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data spend per subscriber and MM month of the ingest day key, years merged."""
    data = ingest.ingest_data_charges(Tables(spark, source_dir).raw_data_charges)
    return charges.monthly_data_charges_compat(data)


def combine_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly voice and data charges merged per (msisdn, month), one side possibly missing."""
    t = Tables(spark, source_dir)
    data = ingest.ingest_data_charges(t.raw_data_charges)
    return charges.combine_charges(charges.monthly_voice_charges(t.voice_charges), charges.monthly_data_charges(data))


def spend_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber-months with core and other totals and the 22-way spend band."""
    t = Tables(spark, source_dir)
    return reports.subscriber_months(t.voice_charges, t.raw_data_charges).select(
        "msisdn", "month", "core_total", "other_total", "band"
    )


def monthly_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed amount per subscriber and bill month."""
    return charges.monthly_billing(Tables(spark, source_dir).billing)


def monthly_billing_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed amount per subscriber and bill file."""
    return charges.monthly_billing_compat(Tables(spark, source_dir).billing)


# --- cohorts and dimension ---------------------------------------------------------------------


def registration_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest 2017 registration month (yyyyMM) of every subscriber registered in 2017."""
    return cohorts.registration_cohorts(Tables(spark, source_dir).subscribers)


def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers per 2017 registration cohort."""
    return cohorts.cohort_sizes(cohorts.registration_cohorts(Tables(spark, source_dir).subscribers))


def cohort_sizes_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort sizes under the stricter registration-date test of the legacy usage report."""
    return cohorts.cohort_sizes_compat(Tables(spark, source_dir).subscribers)


def attach_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly billing facts of 2017 cohort members with their cohort."""
    t = Tables(spark, source_dir)
    return cohorts.attach_cohort(charges.monthly_billing(t.billing), cohorts.registration_cohorts(t.subscribers))


def line_status_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line status row with snapshot month and cancelled/barred flags."""
    return cohorts.line_status_flags(Tables(spark, source_dir).line_status)


def subscriber_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One province and registration year per subscriber."""
    t = Tables(spark, source_dir)
    return cohorts.subscriber_dimension(t.line_status, t.subscribers)


def subscriber_dimension_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (line status row, profile row) pair of a subscriber with an in-range year."""
    t = Tables(spark, source_dir)
    return cohorts.subscriber_dimension_compat(t.line_status, t.subscribers)


# --- usage -------------------------------------------------------------------------------------


def monthly_voice_sms(spark: SparkSession, source_dir: str) -> DataFrame:
    """SMS sent and call seconds per subscriber-month of 2017, total and on/off-net."""
    return usage.monthly_voice_sms(Tables(spark, source_dir).calls)


def monthly_data_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downlink and uplink per subscriber-month of 2017."""
    return usage.monthly_data_usage(Tables(spark, source_dir).data_sessions)


def monthly_data_usage_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downlink and uplink per subscriber and day of 2017, labelled with the month."""
    return usage.monthly_data_usage_compat(Tables(spark, source_dir).data_sessions)


def combine_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort members' monthly voice/SMS and data usage merged per (msisdn, cohort, month)."""
    t = Tables(spark, source_dir)
    rows, _ = reports.cohort_usage_rows(t.calls, t.data_sessions, t.subscribers)
    return rows


def weekend_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outgoing call seconds per subscriber on weekdays and weekends."""
    return usage.weekend_activity(Tables(spark, source_dir).calls)


def usage_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest and largest data session downlink per subscriber."""
    return usage.usage_extremes(Tables(spark, source_dir).data_sessions)


def keyed_daily_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber-day data totals with the 32-bit key of the pair."""
    return usage.keyed_daily_usage(Tables(spark, source_dir).data_sessions)


def daily_usage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outgoing calls, call seconds, SMS sent and data volume per subscriber and day."""
    t = Tables(spark, source_dir)
    return usage.daily_usage_rollup(t.calls, t.data_sessions)


def called_network_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outgoing calls, seconds, SMS and distinct callers per month and called network prefix."""
    return usage.called_network_traffic(Tables(spark, source_dir).calls)


def on_net_traffic_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly SMS and call seconds to on-net and off-net numbers with on-net shares."""
    return usage.on_net_traffic_share(Tables(spark, source_dir).calls)


# --- reports -----------------------------------------------------------------------------------


def charge_segment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship report, published to the relational table ``report_charge`` and read back.

    The target database is the one in the session's settings (see
    :data:`jdbc.TARGET_SETTINGS`); without any, a local run uses an in-process one.
    """
    return publish_report_table(spark, source_dir)


def charge_segment_report_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship report as a DataFrame, without publishing it."""
    t = Tables(spark, source_dir)
    return reports.charge_segment_report(t.voice_charges, t.raw_data_charges, t.line_status, t.subscribers)


def charge_segment_report_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The charge segment report as the legacy report definition computes it."""
    t = Tables(spark, source_dir)
    return reports.charge_segment_report_compat(t.voice_charges, t.raw_data_charges, t.line_status, t.subscribers)


def publish_report_table(
    spark: SparkSession,
    source_dir: str,
    table: str = "report_charge",
    url: str | None = None,
    properties: dict[str, str] | None = None,
    batchsize: int = jdbc.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Compute the charge report, replace ``table`` with it over JDBC, and read the table back."""
    url, props = jdbc.session_target(spark, url, properties)
    jdbc.check_identifier(table)
    report = charge_segment_report_frame(spark, source_dir)
    jdbc.publish_jdbc(report, url, table, props, batchsize=batchsize)
    back = jdbc.read_jdbc(spark, url, table, props)
    return back.select(
        *[F.col(c).cast(report.schema[c].dataType).alias(c) for c in reports.REPORT_CHARGE_COLUMNS]
    ).orderBy("month", "province", "band", "reg_year")


def cohort_revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and payer histogram per registration cohort and bill month."""
    t = Tables(spark, source_dir)
    return reports.cohort_revenue_report(t.billing, t.subscribers)


def cohort_revenue_report_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue report counting each bill file separately."""
    t = Tables(spark, source_dir)
    return reports.cohort_revenue_report_compat(t.billing, t.subscribers)


def cohort_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled and barred lines per registration cohort and snapshot month."""
    t = Tables(spark, source_dir)
    return reports.cohort_status_report(t.line_status, t.subscribers)


def cohort_usage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and inactive members and their traffic per cohort and month."""
    t = Tables(spark, source_dir)
    return reports.cohort_usage_report(t.calls, t.data_sessions, t.subscribers)


def cohort_usage_report_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The usage report with data joined per day and the stricter cohort size."""
    t = Tables(spark, source_dir)
    return reports.cohort_usage_report_compat(t.calls, t.data_sessions, t.subscribers)


def _active_months(t: Tables) -> DataFrame:
    return reports.activity_months(t.calls, t.data_sessions, t.voice_charges, t.raw_data_charges)


def province_activity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each province's subscribers active per month."""
    t = Tables(spark, source_dir)
    dim = cohorts.subscriber_dimension(t.line_status, t.subscribers)
    return reports.province_activity_report(dim, _active_months(t))


def approx_active_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of the active members per province and month."""
    t = Tables(spark, source_dir)
    dim = cohorts.subscriber_dimension(t.line_status, t.subscribers)
    return reports.approx_active_subscribers(dim, t.calls, t.data_sessions, t.voice_charges, t.raw_data_charges)


def province_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charged and paying subscribers, total, mean and largest core spend per province and month."""
    t = Tables(spark, source_dir)
    months = reports.subscriber_months(t.voice_charges, t.raw_data_charges)
    return reports.province_spend_summary(months, cohorts.subscriber_dimension(t.line_status, t.subscribers))


def top_spenders_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest core spenders of each province and month."""
    t = Tables(spark, source_dir)
    months = reports.subscriber_months(t.voice_charges, t.raw_data_charges)
    return reports.top_spenders_by_province(months, cohorts.subscriber_dimension(t.line_status, t.subscribers))


def spend_band_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers moving between spend bands from one calendar month to the next."""
    t = Tables(spark, source_dir)
    return reports.spend_band_transitions(reports.subscriber_months(t.voice_charges, t.raw_data_charges))


def subscriber_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per subscriber-month with usage, spend, band and billing."""
    t = Tables(spark, source_dir)
    return reports.subscriber_month_summary(
        usage.monthly_voice_sms(t.calls),
        usage.monthly_data_usage(t.data_sessions),
        reports.subscriber_months(t.voice_charges, t.raw_data_charges),
        charges.monthly_billing(t.billing),
    )


def data_bundle_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data volume, core data spend and bytes per currency unit per subscriber-month."""
    t = Tables(spark, source_dir)
    return reports.data_bundle_usage(t.data_sessions, t.raw_data_charges)


def subscriber_tenure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per province and months since first snapshot, with the share ever cancelled."""
    return reports.subscriber_tenure_report(Tables(spark, source_dir).line_status)


def cohort_churn_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative cancellations of each 2017 cohort by months since registration."""
    t = Tables(spark, source_dir)
    return reports.cohort_churn_curve(t.line_status, t.subscribers)


def device_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Handset brand shares per province among subscribers with a current device."""
    t = Tables(spark, source_dir)
    dim = cohorts.subscriber_dimension(t.line_status, t.subscribers)
    return reports.device_mix_report(dim, profiles.latest_device_per_subscriber(t.devices))


def dormant_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles with no activity from October 2017 on."""
    t = Tables(spark, source_dir)
    return reports.dormant_subscribers(t.subscribers, _active_months(t))


def billing_charge_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed versus charged per canonical number and month."""
    t = Tables(spark, source_dir)
    return reports.billing_charge_reconciliation(t.billing, t.voice_charges, t.raw_data_charges)


# --- numbers -----------------------------------------------------------------------------------


def consolidate_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical caller numbers of the switch records with row and spelling counts."""
    return phone_numbers.consolidate_numbers(Tables(spark, source_dir).calls, "a_subs")


def subscriber_key_unification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every canonical number across all feeds with spelling count and rows per feed."""
    t = Tables(spark, source_dir)
    feeds = {name: t[name] for name, _ in phone_numbers.KEY_COLUMNS if name != "data_charges"}
    feeds["data_charges"] = t.raw_data_charges
    return phone_numbers.subscriber_key_unification(feeds)


def top_callers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty numbers with the most switch records and their share."""
    return phone_numbers.top_callers(Tables(spark, source_dir).calls)


def heavy_hitter_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers with at least one percent of the switch records."""
    return phone_numbers.heavy_hitter_numbers(Tables(spark, source_dir).calls)


def approx_distinct_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimate of distinct numbers each caller called or texted."""
    return phone_numbers.approx_distinct_contacts(Tables(spark, source_dir).calls)


# --- network -----------------------------------------------------------------------------------


def _located(t: Tables) -> DataFrame:
    return network.locate_events(t.signalling, t.cells)


def locate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every signalling event with its cell's province and coordinates."""
    return _located(Tables(spark, source_dir))


def movement_hops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance and speed from each located event to the previous one of its SIM."""
    return network.movement_hops(_located(Tables(spark, source_dir)))


def clean_location_traces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signalling events kept after removing implausible location jumps."""
    return network.clean_location_traces(_located(Tables(spark, source_dir)))


def subscriber_mobility_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept events, distance, top speed and provinces per SIM and day."""
    return network.subscriber_mobility_daily(clean_location_traces(spark, source_dir))


def province_travel_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys between provinces and distinct travellers per day, from cleaned traces."""
    return travel.province_travel_flows(clean_location_traces(spark, source_dir))


def locate_missing_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated province and position of cells that the cell table lacks."""
    return travel.locate_missing_cells(_located(Tables(spark, source_dir)))


def cell_traffic_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct SIMs per cell and day."""
    t = Tables(spark, source_dir)
    return network.cell_traffic_daily(t.signalling, t.cells)


def cell_busy_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest quarter-hour of each cell and day, with the day's events, for capacity planning."""
    t = Tables(spark, source_dir)
    return network.cell_busy_windows(t.signalling, t.cells)


def home_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent province of each SIM and the phone number of its latest handset row."""
    t = Tables(spark, source_dir)
    return network.home_province(_located(t), t.devices)


# --- profiles ----------------------------------------------------------------------------------


def latest_subscriber_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest profile version of every number."""
    return profiles.latest_subscriber_profile(Tables(spark, source_dir).subscribers)


def subscriber_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each number's profile versions."""
    return profiles.subscriber_profile_history(Tables(spark, source_dir).subscribers)


def latest_device_per_subscriber(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each number's most recent handset row."""
    return profiles.latest_device_per_subscriber(Tables(spark, source_dir).devices)


# --- audits ------------------------------------------------------------------------------------

AUDITED_TABLES = ["calls", "data_sessions", "voice_charges", "raw_data_charges", "billing", "line_status"]


def duplicate_record_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and largest copy count of each raw activity table."""
    t = Tables(spark, source_dir)
    return audits.duplicate_record_audit({name: t[name] for name in AUDITED_TABLES})


def balance_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: records, empty balances, stopped balance scans and entries lost after a stop."""
    return audits.balance_parse_audit(Tables(spark, source_dir).raw_data_charges)


def balance_account_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, amounts and subscribers per month and balance account, accounts that ingest skips included."""
    return charges.balance_account_ledger(Tables(spark, source_dir).raw_data_charges)


# --- traffic with other operators --------------------------------------------------------------


def interconnect_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes and SMS exchanged with each partner network per month, and the balance owed."""
    t = Tables(spark, source_dir)
    return partners.interconnect_settlement(t.calls, t.tariffs)


def roaming_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls, SMS and data per number, visited foreign network and month."""
    t = Tables(spark, source_dir)
    return partners.roaming_usage(t.calls, t.raw_data_charges, t.attachments)


# --- scans, ingest and export ------------------------------------------------------------------


def scan_source_columns(
    spark: SparkSession,
    source_dir: str,
    table: str = "raw_data_charges",
    columns: tuple[str, ...] = ("a_subs", "begin_date", "activity_type", "balances_info", "usage"),
) -> DataFrame:
    """Named columns of a source table in the given order, every row."""
    return scan_source(spark, "parquet", {"path": table_path(source_dir, table)}, list(columns))


def scan_warehouse_year(spark: SparkSession, source_dir: str, year: str = "2017") -> DataFrame:
    """Rows of the calls table whose activity day starts with the year."""
    return scan_warehouse(Tables(spark, source_dir).calls, year)


def _load_into_new_table(spark: SparkSession, rows: DataFrame, label: str) -> str:
    table = warehouse.unique_table_name(label)
    warehouse.create_partitioned_table(spark, table, rows.schema, warehouse.new_work_dir(spark, label))
    warehouse.append_partitioned(rows, table)
    return table


def ingest_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all profile rows into a new day-partitioned warehouse table and read it back."""
    rows = ingest.ingest_subscribers(Tables(spark, source_dir).subscribers)
    table = _load_into_new_table(spark, rows, "subscribers_wh")
    return warehouse.read_partitioned(spark, table).select(*rows.columns)


def ingest_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all handset rows into a new day-partitioned warehouse table and read it back."""
    rows = ingest.ingest_devices(Tables(spark, source_dir).devices)
    table = _load_into_new_table(spark, rows, "devices_wh")
    return warehouse.read_partitioned(spark, table).select(*rows.columns)


def ingest_data_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all data charging rows, balances unpacked, into a new day-partitioned table and read it back."""
    rows = ingest.ingest_data_charges(Tables(spark, source_dir).raw_data_charges)
    table = _load_into_new_table(spark, rows, "data_charges_wh")
    return warehouse.read_partitioned(spark, table).select(*rows.columns)


def quarantine_raw_data_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split data charging records into the data charge table and a quarantine table with reasons.

    Returns every input row with its reasons, read back from the two tables.
    """
    tagged = ingest.data_charge_reasons(Tables(spark, source_dir).raw_data_charges)
    valid = ingest.ingest_data_charges(tagged.where(F.size("reasons") == 0).drop("reasons"))
    rejected = tagged.where(F.size("reasons") > 0).select("a_subs", "begin_date", "balances_info", "session_id",
                                                          "reasons")
    good_table = _load_into_new_table(spark, valid, "data_charges_valid")
    bad_table = warehouse.unique_table_name("data_charges_quarantine")
    rejected.write.option("path", warehouse.new_work_dir(spark, "data_charges_quarantine")).saveAsTable(bad_table)
    good = spark.table(good_table).select(
        "a_subs", "begin_date", "balances_info", "session_id", F.array().cast("array<string>").alias("reasons")
    )
    return good.unionByName(spark.table(bad_table))


def conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relational target name of every column that the source tables have."""
    names = ["subscribers", "devices", "line_status", "billing", "calls", "data_sessions", "voice_charges",
             "raw_data_charges", "signalling", "cells"]
    return export.conform_columns_frame(spark, {n: spark.read.parquet(table_path(source_dir, n)) for n in names})


CONFORMED_VALUE_COLUMNS = ["msisdn", "address", "name", "registdate", "lac", "cell", "lat", "lon"]


def conform_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile and cell rows with relational-safe types, defaults and cut text."""
    t = Tables(spark, source_dir)
    subs = export.conform_values(t.subscribers).select(F.lit("subscribers").alias("table_name"), "msisdn", "address",
                                                        "name", "registdate")
    cells = export.conform_values(t.cells).select(F.lit("cells").alias("table_name"), "lac", "cell", "lat", "lon")
    return subs.unionByName(cells, allowMissingColumns=True).select("table_name", *CONFORMED_VALUE_COLUMNS)


def backup_table(
    spark: SparkSession,
    source_dir: str,
    table: str = "subscribers",
    url: str | None = None,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the whole ``table``, every column that its files have, to a relational table of the same name and read it back in ranges."""
    url, props = jdbc.session_target(spark, url, properties)
    source = spark.read.parquet(table_path(source_dir, table))
    export.backup_table(source, url, table, props, num_partitions=num_partitions, names=names)
    conformed = export.conform_table(source, names=names)
    back = jdbc.read_jdbc(spark, url, table, props, split_on=conformed.columns[0], num_partitions=num_partitions)
    return back.select(*[F.col(c).cast(conformed.schema[c].dataType).alias(c) for c in conformed.columns])


SOURCE_TABLES = ["subscribers", "devices", "line_status", "billing", "calls", "data_sessions", "voice_charges",
                 "raw_data_charges", "signalling", "cells", "attachments", "tariffs"]
BACKUP_NAMES = {"cells": ["area", "cell_code", "region", "latitude", "longitude"]}


def backup_warehouse(
    spark: SparkSession,
    source_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    names: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Copy every source table to a relational database; per column, what the copy replaced or cut."""
    url, props = jdbc.session_target(spark, url, properties)
    tables = {name: spark.read.parquet(table_path(source_dir, name)) for name in SOURCE_TABLES}
    return export.backup_tables(tables, url, props, BACKUP_NAMES if names is None else names)


RELEASED_FEEDS = ["calls", "data_sessions", "voice_charges", "billing", "line_status"]
# Spark hides settings with "secret" in their name from its logs and pages.
PSEUDONYM_KEY_SETTING = "spark.subscriber_analytics.pseudonym.secret"


def pseudonymised_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write copies of the usage feeds with keyed pseudonyms for phone numbers and return the released calls.

    The key is read from the session setting ``PSEUDONYM_KEY_SETTING``. Without
    one, a random key is made and forgotten, so the copies of this run join with
    each other and with no other release.
    """
    key = (spark.conf.get(PSEUDONYM_KEY_SETTING, None) or secrets.token_hex(32)).encode()
    release = warehouse.new_work_dir(spark, "released_feeds")
    for name in RELEASED_FEEDS:
        pseudonyms.pseudonymise(Tables(spark, source_dir)[name], key).write.parquet(table_path(release, name))
    calls = spark.read.parquet(table_path(release, "calls"))
    return calls.withColumnsRenamed({"a_subs": "caller", "b_subs": "called"})


# --- revenue control and customers ---------------------------------------------------------------


def uncharged_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage without charges and charges without usage, per number, month and service."""
    t = Tables(spark, source_dir)
    return revenue.uncharged_usage(t.calls, t.data_sessions, t.voice_charges, t.raw_data_charges)


SIMULATED_ON_NET = [*usage.ON_NET_PREFIXES, "8456"]


def price_plan_simulation(
    spark: SparkSession,
    source_dir: str,
    plan: revenue.PricePlan = revenue.PricePlan(),
    on_net: list[str] | None = None,
) -> DataFrame:
    """How the subscriber-months of 2017 would move between spend bands under ``plan``.

    ``on_net`` lists the called prefixes priced as the operator's own network;
    by default these are its prefixes and one that it plans to take over.
    """
    t = Tables(spark, source_dir)
    voice = usage.monthly_voice_sms(t.calls, on_net=SIMULATED_ON_NET if on_net is None else on_net)
    return revenue.price_plan_simulation(
        voice, usage.monthly_data_usage(t.data_sessions), combine_charges(spark, source_dir), plan
    )


def customer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer of every line and the number of lines that the customer holds."""
    return customers.customer_lines(profiles.latest_subscriber_profile(Tables(spark, source_dir).subscribers))


def second_line_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every caller the one with the most similar contacts."""
    return similar_contacts.second_line_candidates(Tables(spark, source_dir).calls)


TYPED_TABLES = ["subscribers", "devices", "billing", "calls", "data_sessions", "voice_charges", "raw_data_charges"]


def typed_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write typed copies of the text tables as warehouse tables; per column, what could not be read."""
    folder = warehouse.new_work_dir(spark, "typed")

    def write(name: str, rows: DataFrame) -> None:
        rows.write.option("path", f"{folder}/{name}").saveAsTable(warehouse.unique_table_name(f"typed_{name}"))

    return loading.type_tables({name: Tables(spark, source_dir)[name] for name in TYPED_TABLES}, write)


# --- graph, sketches and models ----------------------------------------------------------------


def call_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Community (smallest reachable number) of every number in the call graph."""
    return graph.connected_components(graph.call_graph_rows(Tables(spark, source_dir).calls))


def call_graph_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of every number in the directed call graph."""
    return graph.page_rank(graph.call_graph_rows(Tables(spark, source_dir).calls))


def approx_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: subscriber-months and the 50th, 90th and 99th percentile of core spend."""
    t = Tables(spark, source_dir)
    return reports.spend_quantiles(reports.subscriber_months(t.voice_charges, t.raw_data_charges))


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn score of every line not cancelled before June 2017."""
    t = Tables(spark, source_dir)
    feats = models.churn_features(t.line_status, t.calls, t.data_sessions, t.voice_charges, t.billing)
    return models.churn_prediction(feats)


def spend_band_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted December 2017 spend band per subscriber."""
    t = Tables(spark, source_dir)
    return models.spend_band_forecast(reports.subscriber_months(t.voice_charges, t.raw_data_charges))


def subscriber_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural segment of every subscriber."""
    return models.subscriber_segmentation(subscriber_month_summary(spark, source_dir))

