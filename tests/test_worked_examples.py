"""Small hand-built inputs with known answers for the reports and the per-row rules."""

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from subscriber_analytics.functions.dates import day_key_from_update_time, lenient_day, is_weekend
from subscriber_analytics.functions.geo import haversine_km, pad_code, round_half_up
from subscriber_analytics.functions.hashing import java_string_hash
from subscriber_analytics.functions.numeric_text import canonical_number
from subscriber_analytics.operators.ingest import ingest_data_charges
from subscriber_analytics.plans import reports
from subscriber_analytics.sources.tables import SCHEMAS

# A made-up phone number for the hand-built rows below.
A = "84910000001"


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def subscribers(spark, *rows):
    return frame(spark, "subscribers", [{"msisdn": m, "registdate": d} for m, d in rows])


def line_status_example(spark):
    return frame(spark, "line_status", [
        {"so_tb": A, "ma_tinh": "P1", "trang_thai": "SP", "goi_di": "D", "goi_den": "D",
         "last_updated_file": "THUEBAO_30042017.txt"},
        {"so_tb": A, "ma_tinh": "P1", "trang_thai": "OK", "goi_di": "D", "goi_den": None,
         "last_updated_file": "THUEBAO_20170415.txt"},
    ])


def test_revenue_report_both_modes(spark):
    subs = subscribers(spark, (A, "15/03/2017"))
    billing = frame(spark, "billing", [
        {"ma_tb": A, "tien": "30000", "last_updated_file": "042017_THDD_01.dat"},
        {"ma_tb": A, "tien": "30000", "last_updated_file": "042017_THDD_02.dat"},
    ])
    default = [tuple(r) for r in reports.cohort_revenue_report(billing, subs).collect()]
    compat = [tuple(r) for r in reports.cohort_revenue_report_compat(billing, subs).collect()]
    assert default == [("201704", 201703, 60000.0, 1, 0, 1, 0, 0, 0)]
    assert compat == [("201704", 201703, 60000.0, 2, 2, 0, 0, 0, 0)]


def test_status_report(spark):
    rows = reports.cohort_status_report(line_status_example(spark), subscribers(spark, (A, "15/03/2017")))
    assert [tuple(r) for r in rows.collect()] == [("201704", 201703, 1, 1, 2)]


def test_usage_report_both_modes(spark):
    b, c = "84910000002", "84910000003"
    subs = subscribers(spark, (A, "15/03/2017"), (b, "20/03/2017 08:00:00"), (c, "01/03/2017"))
    calls = frame(spark, "calls", [
        {"a_subs": A, "activity_date": "20170402", "call_type": "MOC", "b_subs_type": "8491", "call_duration": "60"},
        {"a_subs": A, "activity_date": "20170403", "call_type": "SMO", "b_subs_type": "8498", "call_duration": "0"},
    ])
    data = frame(spark, "data_sessions", [
        {"a_subs": A, "activity_date": "20170402", "downlink": "10", "uplink": "1"},
        {"a_subs": A, "activity_date": "20170403", "downlink": "20", "uplink": "2"},
        {"a_subs": b, "activity_date": "20170405", "downlink": "5", "uplink": "1"},
    ])
    default = [tuple(r) for r in reports.cohort_usage_report(calls, data, subs).collect()]
    compat = [tuple(r) for r in reports.cohort_usage_report_compat(calls, data, subs).collect()]
    assert default == [(201703, "201704", 3, 1, 2, 1, None, 1, 60.0, 60.0, None, 35.0, 4.0)]
    assert compat == [(201703, "201704", 2, 0, 2, 2, None, 2, 120.0, 120.0, None, 35.0, 4.0)]


def _charge_inputs(spark):
    voice = frame(spark, "voice_charges", [
        {"a_subs": A, "activity_date": "20170405", "activity_type": "OutgoingCallAttempt", "core_balance": "3000",
         "voice_and_sms_on_net": "100"},
        {"a_subs": A, "activity_date": "20160410", "activity_type": "Cap3OriginatingSms", "core_balance": "1000",
         "voice_and_sms_on_net": "50"},
    ])
    raw = frame(spark, "raw_data_charges", [
        {"a_subs": A, "begin_date": "20170407120000", "activity_type": "unitBasedCharge", "balances_info": "[1~0~2500]"},
        {"a_subs": A, "begin_date": "20170501120000", "activity_type": "Other", "balances_info": "[1~0~700]"},
    ])
    return voice, raw, line_status_example(spark), subscribers(spark, (A, "15/03/2017"))


def test_charge_report_default(spark):
    got = [tuple(r) for r in reports.charge_segment_report(*_charge_inputs(spark)).collect()]
    assert got == [
        ("P1", "2017", "201604", 1, 1, 1000.0, 1000.0, 0.0, 1000.0, 0.0, 0.0, 50.0, None, None, 0.0),
        ("P1", "2017", "201704", 2, 1, 5500.0, 3000.0, 3000.0, 0.0, 0.0, 100.0, 0.0, 2500.0, 0.0, 0.0),
        ("P1", "2017", "201705", 1, 1, 700.0, None, None, None, None, None, None, 700.0, 700.0, 700.0),
    ]


def test_charge_report_compat(spark):
    got = [tuple(r) for r in reports.charge_segment_report_compat(*_charge_inputs(spark)).collect()]
    assert got == [
        ("P1", "2017", "04", 2, 2, 16000.0, 8000.0, 6000.0, 2000.0, 0.0, 200.0, 100.0, 8000.0, 0.0, 0.0),
        ("P1", "2017", "05", 1, 2, 0.0, None, None, None, None, None, None, None, 1400.0, 1400.0),
    ]


def test_balance_rules(spark):
    raw = frame(spark, "raw_data_charges", [
        {"a_subs": "1", "balances_info": "[1~9~10.5][2~9~3][1~9~4]"},
        {"a_subs": "2", "balances_info": "[1~9~5][2~9~x][1~9~7]"},
        {"a_subs": "3", "balances_info": "[1~9][1~9~7]"},
        {"a_subs": "4", "balances_info": "[9~9~x][1~9~7]"},
        {"a_subs": "5", "balances_info": "[ 1~9~5]"},
        {"a_subs": "6", "balances_info": None},
        {"a_subs": "7", "balances_info": "[01~9~5][162~0~2][4~0~3][142~0~4][62~0~5]"},
    ])
    got = {r.a_subs: (r.core_balance, r.voice_and_sms_on_net, r.on_net_credit, r.sms_on_net_currency,
                      r.data_currency, r.voice_on_net_seconds)
           for r in ingest_data_charges(raw).collect()}
    assert got["1"][:2] == (14.5, 3.0)
    assert got["2"][:2] == (5.0, 0.0)
    assert got["3"][0] == 0.0
    assert got["4"][0] == 7.0
    assert got["5"][0] == 0.0
    assert got["6"] == (0.0,) * 6
    assert got["7"] == (0.0, 0.0, 2.0, 3.0, 4.0, 5.0)


def test_day_keys(spark):
    df = spark.createDataFrame(
        [("2017-03-15 10:00:00",), (None,), ("2017-3",), ("abcdefghijk",), (" \t2017-07-02 14:57:51.0",)],
        StructType([StructField("t", StringType())]),
    )
    got = [r[0] for r in df.select(day_key_from_update_time(F.col("t"))).collect()]
    assert got == ["20170315", "20170000", "20170000", "abcdefghij", "20170702"]


def test_canonical_numbers(spark):
    # Made-up phone numbers in the spellings the feeds use.
    vals = ["+84910000001", "0910000001", "910000001", "", "+", "0084", None, "84910000001 "]
    df = spark.createDataFrame([(v,) for v in vals], StructType([StructField("n", StringType())]))
    got = [r[0] for r in df.select(canonical_number(F.col("n"))).collect()]
    assert got == [A, A, A, None, "84", "84084", None, "84910000001 "]


def test_codes_distance_and_rounding(spark):
    df = spark.createDataFrame([("42",), ("123456",)], ["c"])
    assert [r[0] for r in df.select(pad_code(F.col("c"))).collect()] == ["00042", "123456"]
    one = spark.range(1).select(
        round_half_up(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))).alias("d"),
        round_half_up(F.lit(0.125)).alias("a"),
        round_half_up(F.lit(-0.125)).alias("b"),
        round_half_up(F.lit(1.005)).alias("c"),
    ).first()
    assert (one.d, one.a, one.b, one.c) == (111.19, 0.13, -0.12, 1.0)


def test_lenient_weekend(spark):
    df = spark.createDataFrame([("20170625",), ("20170626",), ("20170631",), ("bad",)], ["d"])
    got = [(r[0], r[1]) for r in df.select(lenient_day(F.col("d")).cast("string"),
                                           is_weekend(lenient_day(F.col("d")))).collect()]
    assert got == [("2017-06-25", True), ("2017-06-26", False), ("2017-07-01", True), (None, None)]


def test_java_hash(spark):
    df = spark.createDataFrame(
        [("msisdn:84910000001,date:20170315",), ("msisdn:null,date:null",), ("Tiếng Việt 😀",)], ["s"]
    )
    got = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]

    def jvm_hash(s: str) -> int:
        h = 0
        for unit in s.encode("utf-16-be").hex(" ", 2).split():
            h = (31 * h + int(unit, 16)) % (1 << 32)
        return h - (1 << 32) if h >= (1 << 31) else h

    assert got[:2] == [1815146536, -396975730]
    assert got[2] == jvm_hash("Tiếng Việt 😀")
