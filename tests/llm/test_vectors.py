"""Vector search and codes against brute force. All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from subscriber_analytics.llm import top_matches, vector_codes

WHOLE = "vec_id long, embedding array<long>, score string"


def table(spark, ids, vectors):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v], "its own") for i, v in zip(ids, vectors)], WHOLE)


def best(ids, vectors, query, k):
    scores = [(-int(np.dot(v, vectors[query])), i) for i, v in zip(ids, vectors) if i != ids[query]]
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("spread", [3, 500])  # a small spread makes many ties
def test_matches_are_those_of_brute_force(spark, spread):
    random = np.random.default_rng(spread)
    centres = random.integers(-spread, spread + 1, (8, 12))
    vectors = centres[random.integers(0, 8, 600)] + random.integers(-spread // 3, spread // 3 + 1, (600, 12))
    vectors[7] = 0
    ids = [int(i) for i in random.permutation(5000)[:600]]
    rows = table(spark, ids, vectors)
    asked = [0, 7, 20, 599]
    found = {}
    for r in top_matches.top_matches(rows, rows.where(rows.vec_id.isin([ids[i] for i in asked])), 7).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert {q: sorted(m) for q, m in found.items()} == {ids[i]: best(ids, vectors, i, 7) for i in asked}


def test_matches_of_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, None), (4, [None, 1]), (None, [9, 9]), (5, []), (6, [-4, -4, -4])],
        "vec_id long, embedding array<long>",
    )
    found = top_matches.top_matches(rows, rows.where("vec_id <= 2"), 3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 3), (1, 2, 5, 0), (1, 3, 6, -12), (2, 1, 1, 3), (2, 2, 1, 3), (2, 3, 5, 0)]
    assert top_matches.top_matches(rows.limit(0), rows).count() == top_matches.top_matches(rows, rows.limit(0)).count() == 0


def lloyd(vectors, parts, entries, rounds):
    cut = np.array(vectors, np.int64).reshape(len(vectors), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]

    def assign(p):
        apart = ((cut[:, p, None] - books[p][None]) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        for p in range(parts):
            entry = assign(p)[0]
            for e in set(entry):
                books[p][e] = cut[entry == e, p].sum(0) // (entry == e).sum()
    found = [assign(p) for p in range(parts)]
    return books, np.stack([f[0] for f in found], 1).tolist(), sum(f[1] for f in found).tolist()


def test_codes_are_those_of_lloyd_in_memory(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "MEMBERS_PER_OWNER", 100)  # busy entries are split over owners
    random = np.random.default_rng(3)
    vectors = random.integers(-50, 50, (900, 12))
    vectors[300:] = vectors[5] + random.integers(-1, 2, (600, 12))
    books, codes, errors = lloyd(vectors, 4, 16, 3)
    ids = list(range(10, 910))
    rows, found = vector_codes.compress_vectors(table(spark, ids, vectors).repartition(7), keep=("score",), entries=16, rounds=3)
    assert [b.tolist() for b in found] == [b.tolist() for b in books]
    assert sorted((r["vec_id"], r["codes"], r["error"], r["score"]) for r in rows.collect()) == [
        (i, c, e, "its own") for i, c, e in zip(ids, codes, errors)
    ]


def test_large_components_stay_exact():
    parts, book = np.array([[2**29 + 1, 5]]), np.array([[2**29, 5], [2**29 + 1, 5], [2**29 + 1, 5]])
    entry, distance = vector_codes.nearest(parts, book)
    assert (entry[0], distance[0]) == (1, 0)


def test_codes_of_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, [4, 4, 4, 4, 4]), (1, [4, 4, 4, 4, 4]), (2, None), (3, [1]), (None, [5, 4, 4, 4, 4]), (4, [None] * 5), (5, [])],
        "vec_id long, embedding array<long>",
    )
    coded, books = vector_codes.compress_vectors(rows, entries=2, rounds=1)
    assert sorted((str(r["vec_id"]), r["codes"], r["error"]) for r in coded.collect()) == [
        ("1", [0, 0, 0, 0], 0), ("1", [0, 0, 0, 0], 0), ("2", None, None), ("3", None, None), ("4", None, None), ("5", None, None),
        ("None", [0, 0, 0, 0], 1),
    ]
    coded, books = vector_codes.compress_vectors(rows.limit(0))
    assert (coded.count(), books) == (0, [])


def test_embedding_codes_carry_label_errors_and_digest(spark, tmp_path):
    rows = [(i, [i / 64 + d for d in range(4)], i % 2 or None) for i in range(300)] + [(900, [float("nan")] * 4, 1), (901, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    books, codes, errors = lloyd([[16 * i + 1024 * d for d in range(4)] for i in range(300)], 4, 256, 4)
    found = {r["vec_id"]: r for r in vector_codes.codes_of_embeddings(spark, str(tmp_path)).collect()}
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    for i in range(300):
        label = sum(errors[i % 2 :: 2])
        assert tuple(found[i])[1:] == ("".join(f"{c:02x}" for c in codes[i]), errors[i], label, digest)
    assert len(found) == 300
