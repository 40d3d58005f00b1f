"""Embedding near-duplicates with spherical-cap filters.

A filter is a direction; a vector passes it when their inner product is large,
that is when the vector lies in the cap around the direction. Similar vectors
pass the same filters far more often than others. The directions are all
combinations of one code word per block of (rotated) dimensions, so the
filters that a vector passes are found from the scores of a few code words,
without looking at every direction. Vectors are joined on filters, and only
pairs that share one are compared, exactly and in double precision.

The number of filters grows with the number of vectors, and the height of the
caps with it. The height is set so that all but one in a hundred pairs at the
wanted cosine share a filter, whatever the number of vectors; several
independent codes keep a pair that one code serves badly from being missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.graph import link_components
from ..sources.joins import join_groups
from ..sources.warehouse import materialize
from .batches import text_slices, whole_groups
from .text import column, read_table

BLOCKS = 2
CODES = 8
VECTORS_PER_DIRECTION = 10
# The share of pairs with exactly the wanted cosine that meet in a filter; nearer pairs meet more often.
RECALL = 0.99
SAMPLED_PAIRS = 1_000
COMPARED_AT_ONCE = 1024


def random_pairs(dimensions: int, similarity: float, pairs: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and, for each, another at exactly this cosine."""
    one, other = random.standard_normal((2, pairs, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    return one, similarity * one + math.sqrt(max(0.0, 1 - similarity**2)) * other


def _undominated(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points (a, b) that no other point reaches in both."""
    order = np.lexsort((-b, -a))
    b = b[order]
    kept = np.r_[True, b[1:] > np.maximum.accumulate(b)[:-1]]
    return a[order[kept]], b[kept]


class CapFilters:
    """Random product codes, each with its own rotation, and their list decoder.

    The height of the caps is measured, not derived: it is the one that
    ``RECALL`` of random pairs reach together in some direction of these codes.
    As the rotations are random, that holds for any pair of vectors.
    """

    def __init__(self, dimensions: int, vectors: int, similarity: float, seed: int = 7):
        random = np.random.default_rng(seed)
        self.words = max(16, math.ceil((vectors / VECTORS_PER_DIRECTION) ** (1 / BLOCKS)))
        parts = np.array_split(np.arange(dimensions), BLOCKS)
        # One matrix per code and block, with the rotation worked in.
        self.codes = []
        for _ in range(CODES):
            rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
            blocks = []
            for part in parts:
                code = random.standard_normal((self.words, len(part)))
                code *= math.sqrt(len(part) / dimensions) / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12)
                blocks.append(rotation[:, part] @ code.T)
            self.codes.append(blocks)
        reached = np.full(SAMPLED_PAIRS, -np.inf)
        one, other = random_pairs(dimensions, similarity, SAMPLED_PAIRS, random)
        for blocks in self.codes:
            scores = [(one @ block, other @ block) for block in blocks]
            for pair in range(SAMPLED_PAIRS):
                (a, b), (c, d) = (_undominated(x[pair], y[pair]) for x, y in scores)
                reached[pair] = max(reached[pair], np.minimum(a[:, None] + c, b[:, None] + d).max())
        self.height = float(np.quantile(reached, 1 - RECALL, method="lower"))

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter that each unit vector passes.

        Code words of the second block are sorted by score, so for a word of the
        first block the ones that reach the height are a prefix of the list.
        """
        rows, filters = [], []
        for code, blocks in enumerate(self.codes):
            for row, (a, b) in enumerate(zip(*(units @ block for block in blocks))):
                order = np.argsort(-b)
                reach = np.searchsorted(-b[order], a - self.height, "right")
                hit = np.flatnonzero(reach)
                count = reach[hit]
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                filters.append((code * self.words + np.repeat(hit, count)) * self.words + order[place])
                rows.append(np.full(len(place), row))
        return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(filters or [np.zeros(0, int)])


def _vectors(values: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column as a matrix of unit vectors in double precision."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = flat.reshape(len(values), -1) if len(values) else flat.reshape(0, 1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def similar_vectors(classes: DataFrame, similarity: float, dimensions: int, vectors: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, of rows (member, vector) found with at least this cosine."""
    kind = classes.schema["member"]
    caps = CapFilters(dimensions, vectors, similarity)

    def filtered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 2048):
            row, passed = caps.passed(_vectors(part.column(1)))
            taken = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(passed)], ["member", "vector", "filter"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "filter", 20_000):
            member, units = table.column("member").combine_chunks(), _vectors(table.column("vector"))
            keys = table.column("filter").to_numpy()
            starts = np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)]
            for low, high in zip(starts, starts[1:]):
                for at in range(low, high, COMPARED_AT_ONCE):
                    a, b = np.nonzero(units[at : min(high, at + COMPARED_AT_ONCE)] @ units[low:high].T >= similarity)
                    a, b = a + at, b + low
                    if (pairs := b > a).any():
                        yield pa.RecordBatch.from_arrays(
                            [member.take(pa.array(a[pairs])), member.take(pa.array(b[pairs]))], ["a", "b"]
                        )

    rows = classes.select("member", "vector").mapInArrow(
        filtered, StructType([kind, classes.schema["vector"], StructField("filter", LongType())])
    )
    pairs = rows.repartition("filter").sortWithinPartitions("filter").mapInArrow(
        compared, StructType([StructField("a", kind.dataType), StructField("b", kind.dataType)])
    )
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", similarity: float = 0.9
) -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    ``n_links`` counts the other vectors with at least this cosine, and
    ``component_id`` is the smallest id reachable over such links. Identical
    vectors are searched once. Vectors that are null, zero, hold null or
    non-finite components link with nothing, and vectors of different lengths not
    with each other. Ids must be unique; an empty table gives an empty result.
    """
    vector = column(vector_column)
    usable = vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    ) & F.exists(vector, lambda x: x != 0)
    # Equal vectors share two independent hashes.
    rows = materialize(
        table.select(
            column(id_column).alias("id"),
            F.coalesce(usable, F.lit(False)).alias("usable"),
            F.size(vector).alias("dimensions"),
            F.when(usable, F.struct(F.xxhash64(vector), F.hash(vector), F.lit(None).cast("string")))
            .otherwise(F.struct(F.lit(0).cast("long"), F.lit(0), column(id_column).cast("string")))
            .alias("same"),
            vector.alias("vector"),
        )
    )
    if rows.where("usable").isEmpty():
        alone = F.col("id").alias("component_id")
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))
    same = F.to_json("same")
    classes = materialize(
        rows.where(F.col("usable"))
        .groupBy(same.alias("same"))
        .agg(F.min("id").alias("member"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    )
    # A table has one length of vectors, or a few.
    lengths = classes.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    found = [similar_vectors(classes.where(F.size("vector") == r["length"]), similarity, r["length"], r["n"]) for r in lengths]
    pairs = materialize(reduce(DataFrame.unionByName, found))
    ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = (
        ends.join(classes.select(F.col("member").alias("b"), "copies"), "b")
        .groupBy(F.col("a").alias("member"))
        .agg(F.sum("copies").alias("others"))
    )
    found = (
        classes.select("same", "member", "copies")
        .join(links, "member", "left")
        .join(link_components(pairs).withColumnRenamed("node", "member"), "member", "left")
    )
    result = join_groups(rows.select("id", same.alias("same")), found, "same", "left")
    component = F.coalesce("component", "member", "id")
    return result.select(
        F.col("id").alias(id_column),
        (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the whole embeddings table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
