"""Archives, scores, classifiers, mixing, counts and packing on small rows made up for the tests."""

import base64
import functools
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subscriber_analytics.llm import context_tree, language, mixing, packing, token_counts, toxicity, warc

DOCS = "doc_id long, text string, source string, lang string, id string, size int"
ODD = [None, "", " ", "\n\n  x ", "a  b", "é ü", "<|x|>   y", "word " * 3000]


def made_up(spark, texts, sources=("a",), langs=("en",)):
    rows = [(i, t, sources[i % len(sources)], langs[i % len(langs)], "clash", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentences(n, seed=0, syllables=("an", "the", "er", "ion", "st")):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60))) for _ in range(n)]


def test_archives_round_trip(spark, tmp_path):
    payloads = ["<p>one</p>", "two\r\n\r\nWARC/1.1\r\n", None, "", "<p>one</p>", "é", "two\r\n\r\nWARC/1.1\r\n", "z" * 200_000]
    pages = spark.createDataFrame(
        [(i, f"http://x/{i}\r\nWARC-Type: fake" if i else None, p) for i, p in enumerate(payloads)], "page_id long, url string, html string"
    )
    folders = [str(tmp_path / name) for name in ("crawl", "packed")]
    warc.write_archives(warc.page_records(pages), folders[0])
    warc.deduplicate_archives(spark, *folders)
    assert [r["record_type"] for r in warc.read_archives(spark, folders[0]).collect()] == ["response"] * len(payloads)
    found = {int(r["record_id"]): r for r in warc.read_archives(spark, folders[1]).collect()}
    assert len(found) == len(payloads)
    for i, text in enumerate(payloads):
        data = (text or "").encode()
        first = next(j for j, other in enumerate(payloads) if (other or "") == (text or ""))
        r = found[i]
        assert (r["payload_digest"], r["payload_bytes"]) == (base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data))
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", str(first)))
        assert r["payload"] == (data if first == i else None)


def test_archive_dates_are_utc(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://x", "a")], "page_id long, url string, html string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        date = F.timestamp_seconds(F.lit(1_500_000_000))
        warc.write_archives(warc.page_records(pages), str(tmp_path / "dated"), date, compression="none")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    lines = [r["value"].strip() for r in spark.read.text(str(tmp_path / "dated")).collect()]
    assert "WARC-Date: 2017-07-14T02:40:00Z" in lines


def test_context_tree_probabilities_add_up_and_match_word_baseline(spark):
    texts = sentences(40) + [None, "", "é"]
    docs = made_up(spark, texts).withColumn("train", F.col("doc_id") % 3 != 0)
    found = {r["doc_id"]: r for r in context_tree.score_texts(docs, "train").collect()}
    counts = Counter()
    for i, text in enumerate(texts):
        if i % 3:
            counts.update([*(text or "").encode().lower().split(), None])
    for i, text in enumerate(texts):
        words = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_known"] == sum(counts[w] > 0 for w in words)
    # After any context, the chances of all bytes add up to one.
    keys, n = np.unique(np.concatenate([context_tree.grams([(t or "").encode()]) for t in texts]), return_counts=True)
    asked = np.unique(np.concatenate([keys, (keys[len(keys) // 2] >> 8 << 8) + np.arange(256)]))
    counted = np.zeros(len(asked), np.int64)
    counted[np.searchsorted(asked, keys)] = n
    rows = spark.createDataFrame([(int(a), int(b)) for a, b in zip(asked, counted)], "gram long, n long")
    chances = {r["gram"]: 10 ** r["value"] for r in context_tree.gram_scores(rows).collect()}
    context = int(keys[len(keys) // 2] >> 8)
    assert sum(v for k, v in chances.items() if k >> 8 == context) == pytest.approx(1)


def tree_score(text, training, depth=context_tree.DEPTH):
    """log10 of a text's probability by a context tree that is walked node by node."""
    edge = [255] * depth
    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)

    def bits(data):
        """(contexts by depth, nearest byte first; the bits before; the bit) for every bit of the text and its end."""
        data = edge + list(data.lower()) + [255]
        for at in range(depth, len(data)):
            near = tuple(reversed(data[at - depth : at]))
            for bit in range(8):
                yield [(near[:d], (1 << bit) | data[at] >> (8 - bit)) for d in range(depth + 1)], data[at] >> (7 - bit) & 1

    for known in training:
        for nodes, bit in bits(known):
            for node, deeper in zip(nodes, [*nodes[1:], None]):
                counts[node][bit] += 1
                children[node] |= {deeper} - {None}

    def own(node):
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def whole(node):
        if len(node[0]) == depth:
            return own(node)
        a, b = own(node), sum(map(whole, children[node]))
        return max(a, b) + math.log1p(math.exp(-abs(a - b))) - math.log(2)

    def chance(nodes, bit):
        node, *deeper = nodes
        alone = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
        if not deeper or not sum(counts[deeper[0]]):
            return alone
        share = math.exp(own(node) - math.log(2) - whole(node))
        return share * alone + (1 - share) * chance(deeper, bit)

    return sum(math.log10(chance(nodes, bit)) for nodes, bit in bits(text))


def test_context_tree_scores_match_a_walk_of_the_tree(spark):
    texts = sentences(24, seed=4) + ["", None, "é the", "unseen Words"]
    docs = made_up(spark, texts).withColumn("train", F.col("doc_id") % 2 == 0)
    found = {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs, "train").collect()}
    data = [(t or "").encode() for t in texts]
    for i in (0, 1, 7, 24, 25, 26, 27):
        assert found[i] == pytest.approx(tree_score(data[i], data[::2]), rel=1e-6), i


def test_grams_of_a_chunk_are_given_out_when_the_next_begins(monkeypatch):
    monkeypatch.setattr(context_tree, "SLICES_MERGED", 3)
    monkeypatch.setattr(context_tree, "KEYS_MERGED", 100)
    texts, read = [t.encode() for t in sentences(80, seed=5)], []

    def batches():
        for i in range(0, 80, 5):
            read.append(i // 40)
            rows = [{"id": j, "train": j % 3 > 0, "text": texts[j], "chunk": i // 40} for j in range(i, i + 5)]
            yield pa.RecordBatch.from_pylist(rows)

    found = [{}, {}]
    for part in context_tree._occurring(batches()):
        for chunk, key, n in zip(*(c.to_pylist() for c in part.columns)):
            assert key not in found[chunk]
            found[chunk][key] = n
            assert chunk or read.count(1) == 1
    for chunk in (0, 1):
        counts = Counter()
        for j in range(chunk * 40, chunk * 40 + 40):
            keys = np.concatenate([context_tree.grams([texts[j]]), context_tree.word_keys([texts[j]])[0]])
            counts.update({int(k): 0 for k in keys})
            counts.update(keys.tolist() if j % 3 else [])
        assert found[chunk] == counts


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(0)
    # Made up: 700 examples over 200 terms, the first of them common; example 699 repeats 3 and has a smaller id.
    counts = (rng.random((700, 200)) < np.r_[np.full(20, 0.5), np.full(180, 0.03)]) * rng.integers(1, 4, (700, 200))
    counts[699] = counts[3]
    counts[5] = 0
    importance, ids = rng.uniform(1, 3, 200), np.arange(700)[::-1]
    example, term = np.nonzero(counts)
    labels = rng.integers(0, 2, 700)
    index = toxicity.NearestExamples(np.arange(200), importance, ids, labels, (example, term, counts[example, term]), (10.0, 5.0))
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * importance
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)
    found = index.nearest([(np.flatnonzero(c), c[c > 0]) for c in counts[:60]])
    for cosines, (places, near) in zip(weights[:60] @ weights.T, found):
        best = sorted(((-c, i) for c, i in zip(cosines.round(toxicity.DIGITS), ids) if c > 0))[: index.neighbours]
        assert near == pytest.approx([-c for c, _ in best], abs=2e-6)
        assert index.ids[places].tolist() == [i for _, i in best]


def test_toxic_texts_are_told_from_clean_ones(spark):
    texts = [t + (" you awful nasties" if i % 4 == 0 else "") for i, t in enumerate(sentences(600))] + ODD
    docs = made_up(spark, texts)
    labels = docs.where("doc_id < 600 and doc_id % 5 != 0").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels)).collect()}
    assert len(found) == len(texts)
    held_out = [(found[i]["predicted"], int(i % 4 == 0)) for i in range(0, 600, 5)]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    nothing = toxicity.fit_examples(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("score between 0 and 1").count() == len(texts)


def test_toxic_wordings_with_few_examples_are_found(spark):
    # Made up: one in a hundred toxic texts is worded unlike all others.
    texts = [t + (" krummel vostig" if i % 200 == 0 else " you awful nasties" if i % 2 == 0 else "") for i, t in enumerate(sentences(2000))]
    docs = made_up(spark, texts)
    labels = docs.where("doc_id % 1000 != 0").select("doc_id", (F.col("doc_id") % 2 == 0).cast("int"))
    index = toxicity.fit_examples(docs, labels)
    found = toxicity.score_toxicity(made_up(spark, ["Krummel vostig"]), index).first()
    assert found["predicted"] == 1 and len(found["evidence"]) == 3 and all(i % 200 == 0 for i in found["evidence"])


def test_all_of_a_word_counts():
    # Made up: in text without spaces, the telling characters stand in the middle; long words differ at their end.
    def shared(a, b):
        return set(toxicity.term_counts(a.encode())[0].tolist()) & set(toxicity.term_counts(b.encode())[0].tolist())

    assert shared("今日は馬鹿者だね", "あの馬鹿者め") and not shared("今日は晴れ", "あの馬鹿者め")
    assert len(shared("understanding", "understandable")) < len(shared("understanding", "Understanding"))
    assert shared("unbelievable", "believe") and not shared("a  b", "c")
    long = "ab cde " * 300_000
    assert toxicity.term_counts(long.encode())[1].tolist() == [300_000] * 2


def test_languages_are_told_apart(spark):
    mixed = [x for pair in zip(sentences(300), sentences(300, 1, ("ein", "sch", "und", "ü", "ge"))) for x in pair]
    docs = made_up(spark, mixed + ODD + ["123 !"], langs=("en", "de"))
    model = language.train_language_model(docs.where("doc_id < 400"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert sum(found[i] == ("en", "de")[i % 2] for i in range(400, 600)) >= 190
    assert all(found[i] == "und" for i in (600, 601, 602, 608))
    assert language.train_language_model(docs.limit(0)) is None


def test_network_gradients_match_differences():
    model = language.ByteGru(["a", "b"])
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    data, labels = np.random.default_rng(1).integers(0, 256, (6, 4)), np.array([0, 1, 1, 0])

    def loss():
        return -np.log(model.positions(data)[:, np.arange(4), labels]).mean()

    slopes = model.gradients(data, labels)
    for name, place in (("hf", (1, 2)), ("hb", (3, 20)), ("xf", (data[2, 1], 9)), ("out", (4, 1)), ("xb", (data[0, 0], 17))):
        weight = model.weights[name]
        weight[place] += 1e-2
        high = loss()
        weight[place] -= 2e-2
        low = loss()
        weight[place] += 1e-2
        assert slopes[name][place] == pytest.approx((high - low) / 2e-2, rel=0.02, abs=1e-4)


def test_mixture_meets_its_targets(spark):
    docs = made_up(spark, sentences(3000) + [None, ""], sources=("b", None, "a", "é", "a", "a"))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 3002
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    # Weights 3, 1, 2, 3 by code point, null last; what is above two epochs is shared by the others.
    weights, open_sources, left = {"a": 3, "b": 1, "é": 2, None: 3}, {"a", "b", "é", None}, 1.5 * sum(sizes.values())
    want = {}
    while full := {s for s in open_sources if left * weights[s] / sum(weights[o] for o in open_sources) > 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in full}
        open_sources -= full
        left -= sum(2 * sizes[s] for s in full)
    want |= {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
    assert targets == pytest.approx(want)
    for source, target in targets.items():
        assert target <= 2 * sizes[source] * (1 + 1e-9) and abs(taken[source] - target) <= 60
    assert sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    repeated = mixing.repeat_to_mixture(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r["taken"] // r["size"] if r["size"] else 1 for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_token_counts_match_splits_scored_one_by_one(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    pieces, texts = token_counts.read_pieces(vocabulary), sentences(20) + ODD

    def tokens(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[s][0] + pieces[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in pieces))
        return -best[-1][1]

    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(made_up(spark, texts), vocabulary).collect()}
    assert found == {i: sum(map(tokens, token_counts.text_words((t or "").encode()))) for i, t in enumerate(texts)}


def test_packed_sequences_hold_every_id_without_gaps(spark):
    from tokenizers import Tokenizer

    path = packing.default_vocabulary()
    tokenizer, texts = Tokenizer.from_file(path), sentences(200) + ODD
    encoder = packing.Encoder(path)
    for text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")
        assert encoder(text) == ids.tobytes()
    rows = packing.pack_documents(made_up(spark, texts), path, capacity=128).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    for r in rows:  # made_up() numbers the texts
        ids = np.frombuffer(encoder(texts[r["doc_id"]]) + bytes(4), "<u4")
        first = len(ids) % 128 or 128
        assert (r["start"], r["length"]) == ((0, first) if r["piece"] == 0 else (first + 128 * (r["piece"] - 1), 128))
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    total = sum(r["length"] for r in rows)
    assert total == sum(len(encoder(t)) // 4 + 1 for t in texts)
    assert len(sequences) <= math.ceil(total / 128) * 1.03 + 1
    assert packing.pack_documents(made_up(spark, texts).limit(0), path).count() == 0


def test_packing_reaches_known_optima():
    over = 0
    for seed in range(60):
        # Made up: full sequences are cut at random, so the fewest that can hold the pieces are known.
        rng = random.Random(seed)
        capacity, fewest, lengths = rng.choice([50, 100, 2048]), rng.randint(3, 25), []
        for _ in range(fewest):
            left = capacity
            while left:
                lengths.append(left if rng.random() < 0.25 else rng.randint(1, left))
                left -= lengths[-1]
        patterns = packing.pack_lengths(Counter(lengths), capacity)
        assert Counter(x for items, times in patterns for x in items * times) == Counter(lengths)
        assert all(sum(items) <= capacity for items, _ in patterns)
        over += sum(times for _, times in patterns) > fewest
    assert over <= 1


def test_texts_without_spaces_are_not_kept(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_BYTES", 10_000)
    encoder = packing.Encoder(packing.default_vocabulary())
    texts = ["\u4eca\u65e5" * n for n in range(500, 600)] + ["ab cd"]
    assert all(encoder(t) == encoder(t) for t in texts)
    assert encoder.first.held + encoder.later.held <= 10_000
    monkeypatch.setattr(token_counts, "CACHED_BYTES", 10_000)
    trie = token_counts.PrefixTrie({b"a": -1.0, b"ab": -1.5})
    assert trie.count([[b"ab" * 6_000], [b"ab"]]) == [6_000, 1]
    assert trie.held == 0 and len(trie.terminal) == 1


def test_signs_that_are_no_letters_have_no_language(spark):
    model = language.ByteGru(["xx"])
    found = language.identify_languages(made_up(spark, ["\u00bd \u00b2", "\u2460", "\u2167", "\u00e9"]), model).collect()
    assert [r["lang_pred"] for r in sorted(found, key=lambda r: r["doc_id"])] == ["und", "und", "und", "xx"]


def test_pages_without_id_are_archived(spark, tmp_path):
    pages = [(None, "u", "same"), (5, "u", "same"), (None, "u", "alone"), (3, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {(r["page_id"], r["payload_bytes"]): (r["record_type"], r["refers_to"]) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {(None, 4): ("revisit", 5), (5, 4): ("response", None), (None, 5): ("response", None), (3, 0): ("response", None)}
