"""The corpus pipeline and its stages on odd rows. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from subscriber_analytics.llm import exact_dedup, mixing, simhash

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def sentence(rng, words=40):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [sentence(rng) for _ in range(40)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "xx", s, None, "its own") for i, t, s in rows], COLUMNS)


@pytest.mark.parametrize("stage", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_each_row_gets_its_own_decision(spark, texts, stage):
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (1, texts[2], "a"), (1, texts[2], "a"), (1, texts[3], None), (None, texts[3], "b")]
    kept = stage(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "component_id"]
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3])]
    )


def test_mixture_takes_repeated_rows_together(spark, texts):
    rows = [(1, texts[0], "a")] * 2 + [(None, texts[1], "a"), (None, texts[2], "a")] + [(1, texts[3], "b")]
    taken = Counter(r["text"] for r in mixing.repeat_to_mixture(table(spark, rows), weights=(1.0,), share=2.0).collect())
    assert taken == {texts[0]: 4, texts[1]: 2, texts[2]: 2, texts[3]: 2}


def test_whole_pipeline(spark, texts, tmp_path):
    toxic = [f"{t} you awful nasties" for t in texts[:20]]
    rows = [(i, t, "a") for i, t in enumerate(toxic + texts[20:])]
    rows += [(100, toxic[0].upper(), "a"), (101, texts[30].upper(), "a"), (None, texts[10] + " end", None), (None, None, "a")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 20)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r["doc_id"] for r in packed}
    # Of the two equal texts of 30 and 101 the larger id stays; toxic ones go, also where they are not labelled.
    assert found <= {*range(20, 40), 101, None} - {30} and not found & {*range(20), 100}
    assert len(found) > 10
    places = Counter((r["sequence_id"], r["offset"]) for r in packed if r["length"])
    assert max(places.values()) == 1
