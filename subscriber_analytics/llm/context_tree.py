"""Language-model scores by context-tree weighting over bytes.

A byte is predicted bit by bit. Every context, from none to the last ``DEPTH``
bytes, keeps a Krichevsky-Trofimov estimate of each bit, and the estimates of
all depths are mixed by how well each context did on the training texts. A
context that training never saw leaves the choice to the shorter ones. A
text's score is the logarithm of the probability of its folded bytes and its end.

The tree grows with the corpus, so no task holds it. What is counted are
distinct grams, a byte with its context, and distinct words for a baseline.
Grams are spread by their last three context bytes, which keeps each deeper
part of the tree in one task; the nodes above (at most 2^16 contexts) are
summed up and shared. Texts are then scored in chunks of bounded size, each
joined with the grams and words that occur in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.warehouse import materialize
from .batches import text_slices, whole_groups
from .text import column, read_table, remainder_of_id, words

DEPTH = 5
# Depth from which a part of the tree lies in one task.
SPREAD = 3
# Stands for the end of a text and for what lies before its start; never part of UTF-8.
EDGE = b"\xff"
CHUNK_BYTES = 24 << 20
# Distinct grams of this many slices of texts are merged at a time, about so many of the longest list at once.
SLICES_MERGED = 16
KEYS_MERGED = 50_000


def grams(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts and their ends with its context, as one number: nearest context byte first, the byte itself last."""
    edge = EDGE * DEPTH
    data = np.frombuffer(edge + b"".join(t.lower() + edge for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = DEPTH + np.cumsum(sizes + DEPTH - 1) - (sizes + DEPTH - 1)
    at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    found = np.zeros(len(at), np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        found <<= 8
        found |= data[at - back]
    return found


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting small arguments up."""
    shifted, less = np.array(x, np.float64), np.zeros(len(x))
    for _ in range(8):
        small = shifted < 8
        less[small] += np.log(shifted[small])
        shifted[small] += 1
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + series - less


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that Krichevsky and Trofimov's estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _mixed(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of a node, half its own estimate and half its contexts', and the own estimate's share of it."""
    whole = np.logaddexp(own, below) - math.log(2)
    return whole, np.exp(own - math.log(2) - whole)


class SharedNodes:
    """The tree above ``SPREAD``. For each node just above it, the chance of a one as a + b * (the chance below)."""

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
        order = np.argsort(node)
        self.node, zeros, ones, below = node[order], zeros[order], ones[order], below[order]
        place = np.arange(len(node))
        alone = base = slope = np.zeros(0)
        seen = np.zeros(0, bool)
        for depth in range(SPREAD - 1, -1, -1):
            whole, share = _mixed(_estimate(zeros, ones), below)
            count = zeros + ones
            chance, share = ((ones + 0.5) / (count + 1))[place], share[place]
            if depth == SPREAD - 1:
                alone, base, slope = chance, share * chance, 1 - share
            else:
                alone, base, slope = (
                    np.where(seen, share * chance + (1 - share) * alone, chance),
                    np.where(seen, share * chance + (1 - share) * base, chance),
                    np.where(seen, (1 - share) * slope, 0.0),
                )
            seen = (count > 0)[place]
            if depth:
                bits = self.node & 255
                context = self.node >> 8 >> 8 * (SPREAD - depth)
                _, new = np.unique(context << 8 | bits, return_inverse=True)
                first = np.zeros(place.max(initial=-1) + 1, np.int64)
                first[place] = new
                zeros, ones, below = (np.bincount(first, x) for x in (zeros, ones, whole))
                place = new
        self.alone, self.base, self.slope = alone, base, slope


def spread_part(keys: np.ndarray, counts: np.ndarray, shared: SharedNodes | None) -> tuple[np.ndarray, ...]:
    """Work on all grams of some contexts of ``SPREAD`` bytes.

    Without ``shared``: (node, zeros, ones, log-probability below) of the nodes
    just above. With it: the log10-probability of each gram's byte.
    """
    byte, total, sums = keys & 255, np.zeros(len(keys)), []
    for bit in range(8):
        prefix, one = 1 << bit | byte >> 8 - bit, byte >> 7 - bit & 1
        chance = seen = below = inside = None
        for depth in range(DEPTH, SPREAD - 2, -1):
            context = keys >> 8 * (DEPTH - depth + 1)
            node, place = np.unique(context << 8 | prefix, return_inverse=True)
            zeros, ones = (np.bincount(place, counts * x, len(node)) for x in (1 - one, one))
            if below is not None:
                above = np.zeros(len(below), np.int64)
                above[inside] = place
                below = np.bincount(above, below, len(node))
            if depth < SPREAD:
                break
            own = _estimate(zeros, ones)
            below, share = (own, np.ones(len(own))) if below is None else _mixed(own, below)
            count, hits = (zeros + ones)[place], np.where(one, ones[place], zeros[place])
            own_chance, share = (hits + 0.5) / (count + 1), share[place]
            chance = own_chance if chance is None else np.where(seen, share * own_chance + (1 - share) * chance, own_chance)
            seen, inside = count > 0, place
        if shared is None:
            sums.append((node, zeros, ones, below))
            continue
        at = np.searchsorted(shared.node, node)[place]
        base, alone = shared.base[at], shared.alone[at]
        base = np.where(one, base, 1 - base - shared.slope[at])
        total += np.log10(np.where(seen, base + shared.slope[at] * chance, np.where(one, alone, 1 - alone)))
    return (total,) if shared else tuple(np.concatenate(x) for x in zip(*sums))


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A negative number for every folded word of the texts, and how many words each text has.

    It holds 63 bits of the word's hash: among a million distinct words, two
    share a number with a chance of one in ten million.
    """
    split = [words(t) for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, int(sizes.sum()))
    return ~(hashes >> np.uint64(1)).astype(np.int64), sizes


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum up the counts of several sorted lists of keys, one range of keys after the other, so that little is copied at a time."""
    bounds = max((keys for keys, _ in parts), key=len)[KEYS_MERGED::KEYS_MERGED]
    ranges = [[np.split(x, np.searchsorted(keys, bounds)) for x in (keys, counts)] for keys, counts in parts]
    for at in range(len(bounds) + 1):
        keys, place = np.unique(np.concatenate([k[at] for k, _ in ranges]), return_inverse=True)
        yield keys, np.bincount(place, np.concatenate([n[at] for _, n in ranges])).astype(np.int64)


def _occurring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(chunk, key, n) of rows (id, train, text, chunk): each gram and word of a chunk once, with its count in training texts.

    The rows of a chunk must stand together: a chunk is given out when the next one begins.
    """
    chunks: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def ended(chunk: int) -> Iterator[pa.RecordBatch]:
        for keys, counts in _merged(chunks.pop(chunk)):
            columns = [pa.array(np.full(len(keys), chunk)), pa.array(keys), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "key", "n"])

    for part in text_slices(batches, 512):
        train, texts, owners = (part.column(c).to_pylist() for c in ("train", "text", "chunk"))
        for chunk, learned in set(zip(owners, train)):
            own = [t for t, owner, is_train in zip(texts, owners, train) if owner == chunk and is_train == learned]
            keys, counts = np.unique(np.concatenate([grams(own), word_keys(own)[0]]), return_counts=True)
            found = chunks.setdefault(chunk, [])
            found.append((keys, counts * learned))
            if len(found) > SLICES_MERGED:
                found[:] = [tuple(np.concatenate(x) for x in zip(*_merged(found)))]
        for chunk in [c for c in chunks if c != owners[-1]]:
            yield from ended(chunk)
    for chunk in list(chunks):
        yield from ended(chunk)


_OCCURRING = "chunk long, key long, n long"


class _Lookup:
    """Values by key. A hash table holds one key per slot; keys that lost theirs are found by bisection."""

    BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.zeros(1 << self.BITS, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.BITS)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        place = self.slots[self._slot(keys)]
        lost = np.flatnonzero(self.keys[place] != keys)
        place[lost] = np.searchsorted(self.keys, keys[lost])
        return self.values[place]


def gram_scores(counted: DataFrame) -> DataFrame:
    """(gram, value): the log10-probability of every gram of (gram, n)."""
    by_context = (
        counted.withColumn("context", F.shiftright("gram", 8 * (DEPTH - SPREAD + 1)))
        .repartition("context")
        .sortWithinPartitions("context")
    )

    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "context"):
            found = spread_part(table.column("gram").to_numpy(), table.column("n").to_numpy(), None)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "zeros", "ones", "below"])

    sums = by_context.mapInArrow(nodes, "node long, zeros double, ones double, below double").groupBy("node")
    above = sums.agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas()
    shared = counted.sparkSession.sparkContext.broadcast(SharedNodes(*(above[c].to_numpy() for c in above.columns)))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "context"):
            keys = table.column("gram").to_numpy()
            (value,) = spread_part(keys, table.column("n").to_numpy(), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(value)], ["gram", "value"])

    return by_context.mapInArrow(scores, "gram long, value double")


def score_texts(docs: DataFrame, train: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, train, n_tokens, n_known, train_tokens, base_score, score) of every row.

    ``train`` names the boolean column of rows to learn from. ``base_score`` is
    that of single words and an end token with add-one smoothing, for
    comparison. A null text is empty; an empty table gives an empty result;
    without training rows every bit has chance one half.
    """
    text = F.coalesce(column(text_column).cast("binary"), F.lit(b""))
    rows = docs.select(column(id_column).alias("id"), F.coalesce(column(train), F.lit(False)).alias("train"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 1).alias("bytes"), F.count(F.when(F.col("train"), 1)).alias("ends")).first()
    ends = size["ends"]
    counted = materialize(
        rows.withColumn("chunk", F.lit(0).cast("long")).mapInArrow(_occurring, _OCCURRING).groupBy("key").agg(F.sum("n").alias("n"))
    )
    counted_words = counted.where("key < 0")
    totals = counted_words.agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("distinct")).first()
    tokens = (totals["n"] or 0) + ends
    divisor = tokens + totals["distinct"] + bool(ends) + 1
    values = gram_scores(counted.where("key >= 0").select(F.col("key").alias("gram"), "n")).toDF("key", "value")
    values = values.unionByName(counted_words.select("key", F.col("n").cast("double").alias("value")))

    chunks = max(1, -(-(size["bytes"] or 0) // CHUNK_BYTES))
    # With more partitions than chunks, few tasks get several chunks, which they would have to sort on disk.
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks))).repartition(3 * chunks, "chunk")
    needed = chunked.sortWithinPartitions("chunk").mapInArrow(_occurring, _OCCURRING).join(values, "key").select("chunk", "key", "value")

    def scored(texts: pa.Table, known: pa.Table) -> pa.Table:
        value_of = _Lookup(known.column("key").to_numpy(), known.column("value").to_numpy())
        base, n_tokens, n_known, score = [], [], [], []
        for part in text_slices(texts.to_batches(), 128):
            data = part.column("text").to_pylist()
            sizes = np.array([len(t) + 1 for t in data])
            score.append(np.add.reduceat(value_of[grams(data)], np.cumsum(sizes) - sizes))
            keys, sizes = word_keys(data)
            # Every text ends with a token that training saw once per text.
            counts = np.insert(value_of[keys], np.cumsum(sizes), ends)
            starts = np.cumsum(sizes + 1) - (sizes + 1)
            base.append(np.add.reduceat(np.log10((counts + 1) / divisor), starts))
            n_known.append(np.add.reduceat((counts > 0).astype(np.int64), starts))
            n_tokens.append(sizes + 1)
        columns = [pa.array(np.concatenate(x)) for x in (n_tokens, n_known, base, score)]
        columns.insert(2, pa.array(np.full(texts.num_rows, tokens, np.int64)))
        return pa.table([texts.column("id"), texts.column("train"), *columns], names)

    names = ["id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    result = chunked.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInArrow(scored, schema)
    return result.withColumnRenamed("id", id_column)


def scores_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole documents table; a seventh of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs.withColumn("train", remainder_of_id(F.col("doc_id"), 7) != 2), "train")
    return scores.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
