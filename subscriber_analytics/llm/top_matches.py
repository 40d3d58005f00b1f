"""Exact top-k search by inner product with MaxScore.

A term is a dimension together with a sign, and its postings are the vectors
whose component has that sign. For each query the terms are ordered by the most
they can add to a score. Those that together stay below the score that a match
must reach are not essential: a vector found only there cannot be a match. The
postings of the essential terms are read, and the remaining components of a
vector are looked up only while it can still reach that score.

Vectors are dealt into shards of bounded size. A shard's vectors arrive first
and become its index; the queries then stream past it, so a task holds one
shard and one batch of queries, however many there are. The best matches of the
shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .batches import text_slices
from .text import column, read_table
from .vector_codes import whole_numbers

ROWS_PER_SHARD = 50_000
DIMENSIONS_AT_ONCE = 8


class Shard:
    """The postings of some vectors, and their components by dimension for look-ups."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.components = ids, np.ascontiguousarray(vectors.T)
        self.postings = [[np.flatnonzero(sign * x > 0) for sign in (1, -1)] for x in self.components]
        self.weights = [[x[rows] for rows in both] for x, both in zip(self.components, self.postings)]
        self.most = np.array([[np.abs(w).max(initial=0) for w in both] for both in self.weights]).reshape(-1, 2)

    def scores(self, query: np.ndarray, rows: np.ndarray, needed: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, exact score) of those rows that reach ``needed``, given up as soon as the rest cannot lift them there."""
        score = np.zeros(len(rows), np.int64)
        order = np.argsort(-bounds, kind="stable")
        rest = int(bounds.sum())
        for start in range(0, len(order), DIMENSIONS_AT_ONCE):
            some = order[start : start + DIMENSIONS_AT_ONCE]
            for dimension in some:
                score += query[dimension] * self.components[dimension, rows]
            rest -= int(bounds[some].sum())
            alive = score + rest >= needed
            if not alive.all():
                rows, score = rows[alive], score[alive]
        return rows, score

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but the query's own, by score and then by smaller id."""
        if len(query) < len(self.components):
            query = np.pad(query, (0, len(self.components) - len(query)))
        query = query[: len(self.components)]
        signs = (query < 0).astype(int)
        bounds = np.abs(query) * self.most[np.arange(len(query)), signs]
        order = np.argsort(bounds, kind="stable")
        lowest = np.iinfo(np.int64).min
        # The longest components in the strongest term set the score to beat.
        needed = lowest
        if len(order):
            top = order[-1]
            rows, weights = self.postings[top][signs[top]], np.abs(self.weights[top][signs[top]])
            if len(rows) > 8 * k:
                rows = rows[np.argpartition(-weights, 8 * k)[: 8 * k]]
            rows, score = self.scores(query, rows[self.ids[rows] != query_id], lowest, bounds)
            if len(score) >= k:
                needed = int(np.partition(score, len(score) - k)[len(score) - k])
        essential = order[np.cumsum(bounds[order]) >= needed] if needed > 0 else None
        if essential is None:
            rows = np.arange(len(self.ids))
        else:
            reached = np.zeros(len(self.ids), np.int64)
            for dimension in essential:
                sign = signs[dimension]
                reached[self.postings[dimension][sign]] += abs(query[dimension]) * np.abs(self.weights[dimension][sign])
            others = int(bounds.sum() - bounds[essential].sum())
            rows = np.flatnonzero((reached > 0) & (reached + others >= needed))
        rows, score = self.scores(query, rows[self.ids[rows] != query_id], needed, bounds)
        if len(rows) > k:  # all ties of the last place stay in the race
            close = score >= np.partition(score, len(score) - k)[len(score) - k]
            rows, score = rows[close], score[close]
        order = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[order]], score[order]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _searched(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Matches within each shard. Rows come by shard, vectors before queries."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    number, shard = None, None
    for batch in text_slices(batches, 4096):
        shards, queries = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(queries.astype(int)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == end:
                continue
            if shards[start] != number:
                number, held, shard = shards[start], [], None
            part = batch.slice(start, end - start)
            ids, vectors = part.column("id").to_numpy(), _matrix(part.column("vector"))
            if not queries[start]:
                held.append((ids, vectors))
                continue
            if shard is None and held:
                width = max(v.shape[1] for _, v in held)
                shard = Shard(
                    np.concatenate([i for i, _ in held]),
                    np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in held]),
                )
                held = []
            if shard is None:
                continue
            found = [shard.best(query_id, vector, k) for query_id, vector in zip(ids, vectors)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids, [len(matches) for matches, _ in found])),
                    pa.array(np.concatenate([matches for matches, _ in found])),
                    pa.array(np.concatenate([scores for _, scores in found])),
                ],
                ["query_id", "match_id", "score"],
            )


def top_matches(
    table: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, match id, score): the ``k`` rows of ``table`` with the largest inner product for each query.

    Vectors hold whole numbers; scores are exact while they fit 64 bits. Equal
    scores go to the smaller id. A row never matches a query with its own id.
    The shorter of two vectors counts as filled up with zeros. Rows with a null
    id, a null vector or a null component take no part, on either side. Repeated
    rows of ``table`` are matches each for itself, while a repeated query
    counts once. Queries without any other row, and empty tables, give no rows.
    """
    spark = table.sparkSession

    def fit(rows: DataFrame) -> DataFrame:
        vector = column(vector_column).cast("array<bigint>")
        return rows.select(column(id_column).cast("long").alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        )

    rows = fit(table)
    shards = max(spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_SHARD))
    members = rows.select(F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "*")
    asked = fit(queries).dropDuplicates(["id"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "*"
    )
    matches = (
        members.unionByName(asked)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(
            lambda batches: _searched(batches, k),
            StructType([StructField(name, LongType()) for name in ("query_id", "match_id", "score")]),
        )
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    return (
        matches.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("match_id").alias(id_column), "score")
    )


def top_matches_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth id."""
    table = read_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("embedding"))
    return top_matches(table, table.where(F.col("vec_id") % 100 == 0))
