"""Toxicity from the nearest labelled examples.

Texts are TF-IDF vectors over all terms of the labelled examples, and the
examples with the highest cosine vote on a document. Terms found more often in
toxic examples weigh more, by their relevance frequency; none is left out, so
a wording or language with few examples still counts. Terms in no example
would lower all cosines of a document alike and are not looked up.

The search is exact and uses an inverted index with block maxima: rare terms
have lists of examples, and what common terms can add at most to any example of
a block decides whether the block is looked at.

The classifier is fitted on at most ``max_examples`` labelled rows, half of
them toxic if there are enough; votes are weighted back to the shares that the
labels have. Document frequencies are those of the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ..sources.warehouse import materialize
from .batches import text_slices
from .text import ROW_KEY, column, read_table, remainder_of_id, with_row_key

# Parts of words are the fewest whole characters with this many bytes: four Latin letters, two Chinese characters.
PART_BYTES = 4
PIECE_BYTES = 1 << 20
# Terms that at least this share of the examples has are compared block by block.
COMMON = 0.05
BLOCK = 256
# Cosines are told apart by so many digits, which single precision gives.
DIGITS = 6
EVIDENCE = 3

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    up, down = (np.full(size, base, np.uint64) for base in (BASE, pow(BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _piece_terms(piece: bytes) -> np.ndarray:
    data = np.frombuffer(piece.lower(), np.uint8)
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    inside = np.zeros(len(data) + PART_BYTES + 3, bool)
    np.equal(data & 0xC0, 0x80, out=inside[: len(data)])
    first = np.flatnonzero(~space[1:-1])
    word = np.repeat(np.arange(len(starts)), ends - starts)
    last = first + PART_BYTES
    if inside.any():
        whole = ~inside[first]
        first, word, last = first[whole], word[whole], last[whole]
        for _ in range(3):  # on to the end of a character of up to four bytes
            last += inside[last]
    end = ends[word]
    part = (last <= end) & (last - first < end - starts[word])
    starts, ends = np.concatenate([starts, first[part]]), np.concatenate([ends, last[part]])
    return (sums[ends] - sums[starts]) * down[starts]


def term_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of a text's terms, ascending, and how often each occurs.

    Terms are the folded words, and the parts of a few characters at every place
    in them: inflected forms share parts, and so do texts written without spaces.
    """
    found, at = [], 0
    while text and at < len(text):
        # Long texts are read in pieces that end between words.
        space = re.compile(rb"\s").search(text, at + PIECE_BYTES)
        end = space.end() if space else len(text)
        found.append(np.unique(_piece_terms(text[at:end]), return_counts=True))
        at = end
    if len(found) == 1:
        return found[0]
    hashes, places = np.unique(np.concatenate([h for h, _ in found] or [np.zeros(0, np.uint64)]), return_inverse=True)
    return hashes, np.bincount(places, np.concatenate([n for _, n in found] or [np.zeros(0)]), len(hashes)).astype(np.int64)


def _known(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted vocabulary of the hashes that it holds, and which those are."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(len(hashes), bool)
    places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    held = vocabulary[places] == hashes
    return places[held], held


# The places of a text's known terms in the vocabulary, and how often each occurs.
Counts = tuple[np.ndarray, np.ndarray]


class NearestExamples:
    """A block-max inverted index of labelled examples; ``importance`` is each term's weight at one occurrence.

    ``terms`` holds one entry per example and term: (example, place of the term, times).
    """

    def __init__(
        self, vocabulary: np.ndarray, importance: np.ndarray, ids: np.ndarray, labels: np.ndarray,
        terms: tuple[np.ndarray, np.ndarray, np.ndarray], shares: tuple[float, float], neighbours: int = 15,
    ):
        self.vocabulary, self.importance, self.neighbours = vocabulary, importance, neighbours
        example, term, times = terms
        weight = (1 + np.log(times, dtype=np.float32)) * importance.astype(np.float32)[term]
        length = np.sqrt(np.bincount(example, weight**2, len(ids)))
        weight /= length.astype(np.float32)[example]
        drawn = np.maximum(np.bincount(labels, minlength=2), 1)
        vote = np.array([shares[0] / drawn[0], shares[1] / drawn[1]])[labels] if len(labels) else np.zeros(0)
        # Texts without any term are all alike: their score is the toxic share of such examples.
        known = length > 0
        rest = vote[~known]
        self.without_terms = float((rest * labels[~known]).sum() / rest.sum()) if rest.sum() else 0.0
        self.prior = float(shares[1] / max(sum(shares), 1e-12))
        # Examples with the same strongest common term stand together, so that the bounds of a block are tight.
        often = np.bincount(term, minlength=len(vocabulary)) > COMMON * max(known.sum(), 1)
        strongest = np.full(len(ids), -1, np.int64)
        common = np.flatnonzero(often[term])
        common = common[np.lexsort((weight[common], example[common]))]
        strongest[example[common]] = term[common]
        kept = np.lexsort((ids, strongest))
        kept = kept[known[kept]]
        place = np.zeros(len(ids), np.int32)
        place[kept] = np.arange(len(kept))
        self.ids, self.labels = ids[kept], labels[kept]
        self.votes = vote[kept] / (vote[kept].mean() if len(kept) else 1)
        # Rare terms have lists of examples, from the term's start to that of the next; common ones a row of weights.
        rare = np.flatnonzero(~often[term])
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.places, self.weights = place[example[rare]], weight[rare]
        self.starts = np.r_[0, np.cumsum(np.bincount(term[rare], minlength=len(vocabulary)))]
        self.rows = np.where(often, np.cumsum(often) - 1, -1)
        self.matrix = np.zeros((int(often.sum()), len(kept)), np.float32)
        self.matrix[self.rows[term[common]], place[example[common]]] = weight[common]
        self.blocks = np.arange(0, len(kept), BLOCK)
        self.most = np.maximum.reduceat(self.matrix, self.blocks, 1) if self.matrix.size else np.zeros((len(self.matrix), len(self.blocks)))

    def count(self, text: bytes | None) -> Counts:
        """How often each term of the vocabulary occurs."""
        hashes, times = term_counts(text)
        places, held = _known(self.vocabulary, hashes)
        return places, times[held]

    def _listed(self, texts: list[Counts]) -> tuple[np.ndarray, np.ndarray]:
        """What rare terms add to each cosine, and the weights of common terms."""
        scores, common = (np.zeros((len(texts), n), np.float32) for n in (len(self.ids), len(self.matrix)))
        for text, (found, times) in enumerate(texts):
            weights = (1 + np.log(times)) * self.importance[found]
            weights /= max(np.linalg.norm(weights), 1e-300)
            row = self.rows[found]
            common[text, row[row >= 0]] = weights[row >= 0]
            found, weights = found[row < 0], weights[row < 0]
            sizes = self.starts[found + 1] - self.starts[found]
            at = np.arange(sizes.sum())
            at += np.repeat(self.starts[found] - np.cumsum(sizes) + sizes, sizes)
            added = np.repeat(weights, sizes)
            added *= self.weights.take(at)
            scores[text] = np.bincount(self.places.take(at), added, len(self.ids))
        return scores, common

    def nearest(self, texts: list[Counts]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and exact cosines of each text's nearest examples, nearest first; of equal ones the smaller ids.

        Common terms are added block by block, and only for texts whose bound for
        the block reaches the nearest examples found so far.
        """
        if not len(self.ids):
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(texts)
        scores, common = self._listed(texts)
        bounds = np.maximum.reduceat(scores, self.blocks, 1) + common @ self.most
        last = max(len(self.ids) - self.neighbours, 0)
        for turn, block in enumerate(np.argsort(-bounds.max(0))):
            if turn % 8 == 0:
                needed = np.partition(scores, last, 1)[:, last] - 1e-5
            part = slice(self.blocks[block], self.blocks[block] + BLOCK)
            open_texts = bounds[:, block] >= needed
            scores[open_texts, part] += common[open_texts] @ self.matrix[:, part]
            scores[~open_texts, part] = 0
        scores = scores.astype(np.float64).round(DIGITS)
        result = []
        for cosines, least in zip(scores, np.partition(scores, last, 1)[:, last]):
            places = np.flatnonzero(cosines >= max(least, 0.1**DIGITS))
            places = places[np.lexsort((self.ids[places], -cosines[places]))][: self.neighbours]
            result.append((places, cosines[places]))
        return result

    def scores(self, texts: list[Counts]) -> list[tuple[float, list[int]]]:
        """For each text the chance that it is toxic, and the ids of the nearest examples."""
        result = []
        for (found, _), (places, near) in zip(texts, self.nearest(texts)):
            if not len(found):
                result.append((self.without_terms, []))
                continue
            votes = near**2 * self.votes[places]
            chance = ((votes * self.labels[places]).sum() + 0.1 * self.prior) / (votes.sum() + 0.1)
            result.append((float(chance), self.ids[places[:EVIDENCE]].tolist()))
        return result


def document_frequencies(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of rows of the binary column ``text``, and how many of them have each term."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, rows = shared.value, 0
        having = np.zeros(len(terms), np.int64)
        for part in text_slices(batches):
            rows += part.num_rows
            for text in part.column(0).to_pylist():
                having[_known(terms, term_counts(text)[0])[0]] += 1
        seen = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, seen]), pa.array(np.r_[rows, having[seen]])], ["term", "n"])

    found = texts.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = (found.column(c).to_numpy() for c in ("term", "n"))
    having = np.zeros(len(vocabulary), np.int64)
    having[terms[terms >= 0]] = n[terms >= 0]
    return int(n[terms < 0].sum()), having


def fit_examples(docs: DataFrame, labelled: DataFrame, max_examples: int = 4_000, id_column: str = "doc_id", text_column: str = "text") -> NearestExamples:
    """Fit on rows of ``docs`` whose id is in ``labelled`` (id, label 0 or 1); unlabelled ids and null labels are ignored.

    The examples are those of least hash, so a rerun takes the same ones; of
    equal texts only one is an example.
    """
    marked = materialize(labelled.toDF("id", "label").where("label in (0, 1)").groupBy("id").agg(F.max("label").cast("long").alias("label")))
    amounts = {r["label"]: r["n"] for r in marked.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic = min(amounts.get(1, 0), max_examples // 2)
    by_hash = [F.xxhash64("id"), F.col("id")]
    drawn = marked.where("label = 1").orderBy(*by_hash).limit(toxic).unionByName(
        marked.where("label = 0").orderBy(*by_hash).limit(max_examples - toxic)
    )
    texts = docs.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"))
    examples = texts.join(F.broadcast(drawn), "id").dropDuplicates(["text"]).select("id", "label", "text")

    def example_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [term_counts(text) for text in part.column(2).to_pylist()]
            lists = [pa.array([hashes.view(np.int64) for hashes, _ in found], pa.list_(pa.int64()))]
            lists += [pa.array([times.astype(np.int32) for _, times in found], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists], ["id", "label", "terms", "times"])

    schema = StructType([examples.schema["id"], *StructType.fromDDL("label long, terms array<long>, times array<int>")])
    rows = examples.mapInArrow(example_terms, schema).toArrow().combine_chunks()
    # The driver's memory counts here: arrays are small numbers, and each goes as soon as it has served.
    ids, labels = (rows[c].to_numpy().copy() for c in ("id", "label"))
    example = np.repeat(np.arange(len(ids), dtype=np.int32), rows["terms"].combine_chunks().value_lengths().to_numpy())
    times = rows["times"].combine_chunks().flatten().to_numpy().astype(np.float32)
    hashes = rows["terms"].combine_chunks().flatten().to_numpy().view(np.uint64)
    vocabulary = np.unique(hashes)
    term = np.empty(len(hashes), np.int32)
    for start in range(0, len(hashes), PIECE_BYTES):
        term[start : start + PIECE_BYTES] = np.searchsorted(vocabulary, hashes[start : start + PIECE_BYTES])
    del rows, hashes
    pa.default_memory_pool().release_unused()
    having = np.stack([np.bincount(term[labels[example] == label], minlength=len(vocabulary)) for label in (0, 1)])
    n, frequency = document_frequencies(texts, vocabulary)
    idf = np.log((n + 1) / (frequency + 1)) + 1
    relevance = np.log2(2 + having[1] / np.maximum(having[0], 1) * (labels == 0).sum() / max((labels == 1).sum(), 1))
    shares = (float(amounts.get(0, 0)), float(amounts.get(1, 0)))
    return NearestExamples(vocabulary, idf * relevance, ids, labels, (example, term, times), shares)


def score_toxicity(docs: DataFrame, examples: NearestExamples, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, predicted, evidence): the chance to be toxic, 1 if it is at least a half, and the nearest examples' ids.

    Null, empty and other texts without a term of the examples get the toxic
    share of examples without any, and no evidence.
    """
    rows = docs.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"))
    index = docs.sparkSession.sparkContext.broadcast(examples)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = index.value
        for part in text_slices(batches):
            found = nearest.scores([nearest.count(text) for text in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.list_(pa.int64()))],
                ["id", "score", "evidence"],
            )

    schema = StructType([rows.schema["id"], StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))])
    return rows.mapInArrow(scored, schema).select(
        F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def _fitted(spark: SparkSession, docs: DataFrame, folder: str) -> NearestExamples:
    learned = read_table(spark, folder, "labels").where(remainder_of_id(F.col("doc_id"), 5) != 0)
    return fit_examples(docs, learned.select("doc_id", "toxic"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole documents table; a fifth of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(docs, _fitted(spark, docs, folder))
    return scores.withColumn("held_out", remainder_of_id(F.col("doc_id"), 5) == 0).select(
        "doc_id", "held_out", "score", "predicted", "evidence"
    )


def drop_toxic(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the rows predicted toxic, null and repeated ids included, all columns unchanged; learns from the folder's labels."""
    keyed = with_row_key(docs)
    toxic = score_toxicity(keyed, _fitted(docs.sparkSession, docs, folder), ROW_KEY).where("predicted = 1")
    return keyed.join(toxic.select(ROW_KEY), ROW_KEY, "left_anti").select(*[column(c) for c in docs.columns])
