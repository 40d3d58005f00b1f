"""Duplicate search against brute force. All texts and vectors are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from subscriber_analytics.llm import embeddings, exact_dedup, simhash

DOCS = "doc_id long, text string"


def made_up_texts(n=300, seed=1):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(200)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(n)]
    copies = [t.upper() for t in texts[:20]] + [texts[3]] * 30
    near = []
    for text in texts[20:80]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return [*texts, *copies, *near, "", None, " \t\n", "É", "é", "one", "one\x0btwo", "a b " * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(made_up_texts())), DOCS)


def folded(text):
    return (text or "").encode().lower()


def test_exact_duplicates_match_grouping_in_memory(docs):
    groups = {}
    rows = {r["doc_id"]: folded(r["text"]) for r in docs.collect()}
    for i, text in rows.items():
        groups.setdefault(text, []).append(i)
    found = exact_dedup.exact_duplicates(docs, prefix_chars=8, filter_buckets=64, extra={"n": F.length("text")}).collect()
    assert len(found) == len(rows)
    for r in found:
        same = groups[rows[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), max(same) == r["doc_id"])
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)


def test_folded_digest_is_that_of_the_whole_text(spark, tmp_path):
    spark.createDataFrame([(1, "ÀB"), (2, None)], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["text_sha256"] for r in exact_dedup.exact_duplicate_documents(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256("Àb".encode()).hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def brute_fingerprint(text):
    words = folded(text).split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(linked):
    label = np.arange(len(linked))
    while (lower := np.array([label[row].min() for row in linked])).tolist() != label.tolist():
        label = lower
    return label


def test_simhash_components_match_all_pairs(docs):
    small = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 10_000)
    rows = small.orderBy("doc_id").collect()
    prints = np.array([brute_fingerprint(r["text"]) for r in rows], np.uint64)
    label = components(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(small).collect()}
    for r, print_, first in zip(rows, prints, label):
        assert found[r["doc_id"]]["fingerprint"] == print_.astype(np.int64)
        assert found[r["doc_id"]]["component_id"] == rows[first]["doc_id"]


@pytest.mark.parametrize("seed", range(4))
def test_hierarchical_index_finds_every_link_in_large_groups(seed):
    random_ = np.random.default_rng(seed)
    centres = random_.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << random_.integers(0, 64, (1500, 4)).astype(np.uint64)
    prints = np.unique(centres[random_.integers(0, 20, 1500)] ^ np.bitwise_xor.reduce(flips, axis=1))
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    group = np.sort(random_.integers(0, 3, len(prints)))
    prints = prints[np.lexsort((rank[random_.permutation(len(rank))] if seed == 3 else rank, group))]
    linked = (np.bitwise_count(prints[:, None] ^ prints[None]) <= 3) & (group[:, None] == group[None])
    assert simhash.clusters(group, prints, 3).tolist() == components(linked).tolist()


def test_similar_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(0)
    centres = random_.standard_normal((60, 32))
    vectors = [c + 0.15 * random_.standard_normal(32) for c in np.repeat(centres, 6, axis=0)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate([*vectors, vectors[0], vectors[0]])]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(table).collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    exact = linked.sum(1) - 1
    links = np.array([found[i]["n_links"] for i, _ in rows])
    assert (links <= exact).all() and links.sum() >= 0.95 * exact.sum()
    for i in range(1000, 1000 + len(odd)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


@pytest.mark.parametrize("vectors", [5_000, 1_000_000, 100_000_000])
def test_pairs_at_the_least_cosine_share_a_filter_at_any_table_size(vectors):
    caps = embeddings.CapFilters(64, vectors, 0.9)
    random_ = np.random.default_rng(3)
    one, apart = random_.standard_normal((2, 500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    apart -= (apart * one).sum(1, keepdims=True) * one
    other = 0.9 * one + 0.19**0.5 * apart / np.linalg.norm(apart, axis=1, keepdims=True)
    first, second = (set(zip(*map(np.ndarray.tolist, caps.passed(x)))) for x in (one, other))
    assert len({row for row, _ in first & second}) >= 0.97 * 500
    assert len(first) <= 100 * 500


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_a_rare_length_are_linked(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(50)] + [(50, [1.0, 2.0, 3.0]), (51, [1.0, 2.0, 3.1])]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found if r["vec_id"] >= 50} == {50: (1, 50), 51: (1, 50)}
