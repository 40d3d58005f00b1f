"""Similar callers, customers behind lines, simulated prices and typed copies. All numbers and names are made up."""

import os
import random
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from subscriber_analytics.operators import customers, graph, similar_contacts, typed, usage
from subscriber_analytics.operators.similar_contacts import second_line_candidates
from subscriber_analytics.plans import loading
from subscriber_analytics.sources.warehouse import materialize


def best_matches(contacts):
    best = {}
    for a, mine in contacts.items():
        found = []
        for b, theirs in contacts.items():
            shared = len(mine & theirs)
            if a != b and shared >= 2:
                found.append((-shared / len(mine | theirs), b, shared))
        if found:
            similarity, match, shared = min(found)
            best[a] = (match, shared, pytest.approx(-similarity))
    return best


@pytest.mark.parametrize("popular", [0, 3, 12, 1000])
def test_best_matches_are_those_of_brute_force(spark, popular):
    rng = random.Random(popular)
    hotlines = [f"84199{i:04d}" for i in range(6)]
    others = [f"84911{i:04d}" for i in range(150)]
    contacts = defaultdict(set)
    for i in range(160):
        number = f"84123{i:05d}"
        contacts[number] |= set(rng.sample(hotlines, rng.randint(0, 4))) | set(rng.sample(others, rng.choice([0, 0, 1, 3, 8])))
        if i % 10 == 0:  # a second line of the number before
            contacts[number] |= set(rng.sample(sorted(contacts[f"84123{max(i - 1, 0):05d}"]), len(contacts[f"84123{max(i - 1, 0):05d}"]) // 2))
    contacts["84123bulk"] = set(others) | set(hotlines)
    rows = [(a, b, rng.choice(["MOC", "SMO"])) for a, bs in contacts.items() for b in bs for _ in range(rng.choice([1, 1, 2]))]
    rows += [("841230", "841230", "MOC"), ("841230", None, "MOC"), ("841231", others[0], "MTC")]
    found = second_line_candidates(spark.createDataFrame(rows, "a_subs string, b_subs string, call_type string"), popular)
    assert {r["number"]: (r["match"], r["shared"], r["similarity"]) for r in found.collect()} == best_matches(
        {a: bs for a, bs in contacts.items() if bs}
    )


def test_callers_with_one_contact_in_common_are_not_kept_as_pairs(spark, monkeypatch):
    kept = []

    def counted(df):
        df = materialize(df)
        kept.append(df.count())
        return df

    monkeypatch.setattr(similar_contacts, "materialize", counted)
    rows = [(f"84123{i:04d}", contact, "MOC") for i in range(60) for contact in ("84911", f"84912{i // 2:04d}" if i < 4 else f"84913{i:04d}")]
    found = second_line_candidates(spark.createDataFrame(rows, "a_subs string, b_subs string, call_type string"))
    assert {(r["number"], r["match"]) for r in found.collect()} == {(f"84123{i:04d}", f"84123{i ^ 1:04d}") for i in range(4)}
    assert max(kept) <= len(rows)  # 60 callers of one contact make 1770 pairs


def test_lines_of_one_customer(spark):
    name = "Nguyễn Văn An"
    rows = [
        ("841", " 123 ", name, "01/01/1980"),
        ("842", "123", "Other", None),
        ("843", "9987", unicodedata.normalize("NFD", name.upper()).replace(" ", "   "), "01/01/1980\t"),
        ("844", "9987", "", ""),
        ("845", "0000", "Nguyen Van An", "01/01/1980"),  # other diacritics, and an idnumber that says nothing
        ("846", "0000", None, "01/01/1980"),
        ("847", None, name, ""),
    ]
    found = customers.customer_lines(spark.createDataFrame(rows, "msisdn string, idnumber string, name string, birthday string"))
    assert {r["msisdn"]: (r["customer"], r["lines"]) for r in found.collect()} == {
        **{m: ("841", 4) for m in ("841", "842", "843", "844")}, **{m: (m, 1) for m in ("845", "846", "847")},
    }


def test_typed_columns(spark):
    cases = {
        "tien": [(" 12.5 ", 12.5), ("N/A", None), ("1e3", None)],
        "activity_date": [("20170228", "2017-02-28"), ("20170229", None), ("00000101", None), ("201702281", None)],
        "birthday": [("31-12-1999 08:00", "1999-12-31"), ("00/00/0000", None), ("1/2/1999", None)],
        "update_time": [("\t2017-03-01 23:59:59.0", "2017-03-01 23:59:59"), ("2017-03-01 24:00:00", None), ("20170301235959", None)],
        "begin_date": [("2017030123595912", "2017-03-01 23:59:59"), ("20170301", None)],
    }
    for column, values in cases.items():
        df = spark.createDataFrame([(text,) for text, _ in values], f"{column} string")
        assert [r[0] for r in df.select(typed.typed_column(column).cast("string")).collect()] == [
            want if want is None or column != "tien" else str(want) for _, want in values
        ], column
    times = spark.createDataFrame([("20170301", "235959"), ("2017", "235959"), ("20170301", "1")], "activity_date string, start_time string")
    assert [r[0] for r in typed.typed_table(times).select(F.col("start_time").cast("string")).collect()] == ["2017-03-01 23:59:59", None, None]


def test_typed_copies_report_what_was_not_read(spark):
    df = spark.createDataFrame([("x", "1", "a"), ("x", None, "b"), ("2", " ", "b"), ("y", "3", None)], "tien string, usage string, other string")
    written = {}
    report = loading.type_tables({"made_up": df}, written.__setitem__)
    assert sorted(map(tuple, report.collect())) == [("made_up", "tien", 4, 0, 1, 3, 2), ("made_up", "usage", 4, 2, 2, 0, 0)]
    assert written["made_up"].dtypes == [("tien", "double"), ("usage", "double"), ("other", "string")]
    assert sorted(map(tuple, written["rejected_texts"].collect())) == [("made_up", "tien", "x", 2), ("made_up", "tien", "y", 1)]


def test_ranking_shuffles_no_edges(spark):
    rows = spark.createDataFrame([(f"84{i % 7}", f"84{i % 11}") for i in range(77)], "src string, dst string")
    edges = graph._stored_by(rows, "src")
    joined = edges.join(rows.select("src").distinct().hint("merge"), "src")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    edge_side = next(part for part in re.split(r"\n[: ]*[:+]- (?=Sort)", plan) if "Bucketed: true" in part)
    assert "Exchange" not in edge_side.split("FileScan")[0]
