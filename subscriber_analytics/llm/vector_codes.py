"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The codebooks come from Lloyd's rounds in which the parts stay where they are.
Parts live in partitions by owner, that is by (position, entry, salt); a round
assigns every part in place, sends on only those whose entry has changed, and
the owners then sum their members for the new entries. Salts split the members
of a busy entry over several owners. The driver holds nothing but the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.joins import join_groups
from ..sources.warehouse import materialize
from .batches import text_slices
from .text import column, read_table

MEMBERS_PER_OWNER = 20_000
COMPARED_AT_ONCE = 4096
ASSIGNED = "key long, place int, error long"

Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def home(partition: int) -> int:
    """Blocks are keyed by the number of the partition they belong to."""
    return partition


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of the nearest entry for each part; the lower index wins a tie.

    Floating point is used where it is exact, and 64-bit integers elsewhere.
    """
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = np.float64 if 4 * parts.shape[1] * largest**2 < 2**53 else np.int64
    book = book.astype(kind)
    entries, distances = [], []
    for start in range(0, len(parts), COMPARED_AT_ONCE):
        some = parts[start : start + COMPARED_AT_ONCE].astype(kind)
        apart = (book**2).sum(1) - 2 * (some @ book.T)
        entry = apart.argmin(1)
        entries.append(entry)
        distances.append(apart[np.arange(len(some)), entry] + (some**2).sum(1))
    return np.concatenate(entries), np.concatenate(distances).astype(np.int64)


class Owners:
    """Which partition holds the parts of a (position, entry, salt)."""

    def __init__(self, partitions: int, salts: int, entries: int):
        self.partitions, self.salts, self.entries = partitions, salts, entries

    def assign(self, keys: np.ndarray, positions: np.ndarray, parts: np.ndarray, books: list[np.ndarray]) -> Iterator[tuple[int, Block]]:
        """The parts in blocks by their owner's partition, named by the nearest entries of ``books``."""
        places, errors = np.empty((2, len(keys)), np.int64)
        for position, book in enumerate(books):
            at = np.flatnonzero(positions == position)
            if len(at):
                entry, errors[at] = nearest(parts[at], book)
                places[at] = position * self.entries + entry
        targets = (places * self.salts + keys % self.salts) % self.partitions
        order = np.argsort(targets, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(targets[order])) + 1):
            if len(rows):
                yield int(targets[rows[0]]), (keys[rows], places[rows], errors[rows], parts[rows])


def _together(blocks: Iterable[tuple[int, Block]]) -> Block | None:
    found = [block for _, block in blocks]
    return tuple(np.concatenate(columns) for columns in zip(*found)) if found else None


def _first_blocks(rows: DataFrame, owners: Owners, books: list[np.ndarray]) -> RDD:
    """Every part at the owner of its first entry."""
    width = books[0].shape[1]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COMPARED_AT_ONCE):
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            vectors = np.pad(vectors, ((0, 0), (0, width * len(books) - vectors.shape[1])))
            keys = np.repeat(batch.column("key").to_numpy(), len(books))
            positions = np.tile(np.arange(len(books)), batch.num_rows)
            for target, block in owners.assign(keys, positions, vectors.reshape(-1, width), books):
                data = [x.astype(np.int64).tobytes() for x in block]
                yield pa.RecordBatch.from_pydict({"target": pa.array([target], pa.int32()), "data": [data]})

    def block(row) -> tuple[int, Block]:
        keys, places, errors, parts = (np.frombuffer(x, np.int64) for x in row["data"])
        return row["target"], (keys, places, errors, parts.reshape(-1, width))

    return rows.mapInArrow(cut, "target int, data array<binary>").rdd.map(block).partitionBy(owners.partitions, home)


def _moved(assigned: RDD, partitions: int) -> RDD:
    """Blocks at their owners: those already there stay, only the others are shuffled."""
    stay = assigned.mapPartitionsWithIndex(lambda own, blocks: (b for b in blocks if b[0] == own), True)
    move = assigned.mapPartitionsWithIndex(lambda own, blocks: (b for b in blocks if b[0] != own))
    return stay.union(move.partitionBy(partitions, home))


def _member_sums(blocks: Iterable[tuple[int, Block]]) -> Iterator[tuple[int, np.ndarray]]:
    """(place, [count, sum of each component]) over the members that live here."""
    if members := _together(blocks):
        _, places, _, parts = members
        order = np.argsort(places, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(places[order]) != 0])
        sums = np.add.reduceat(np.c_[np.ones(len(parts), np.int64), parts][order], starts)
        yield from zip(places[order[starts]].tolist(), sums)


def _updated(books: list[np.ndarray], state: RDD, entries: int) -> list[np.ndarray]:
    """New codebooks: the rounded-down mean of each entry's members; an entry without members stays."""
    sums = state.mapPartitions(_member_sums).reduceByKey(np.add, min(state.getNumPartitions(), 32)).collect()
    books = [book.copy() for book in books]
    for place, (count, *total) in sums:
        books[place // entries][place % entries] = np.array(total) // count
    return books


def _as_table(spark: SparkSession, assigned: RDD) -> DataFrame:
    """The columns of ``ASSIGNED`` from blocks."""

    def packed(numbered: tuple[int, Block]) -> tuple[list[bytearray]]:
        return ([bytearray(x.astype(np.int64).tobytes()) for x in numbered[1][:3]],)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                keys, places, errors = (np.frombuffer(x, np.int64) for x in data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(places.astype(np.int32)), pa.array(errors)], ["key", "place", "error"]
                )

    return spark.createDataFrame(assigned.map(packed), "data array<binary>").mapInArrow(rows, ASSIGNED)


def compress_vectors(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
) -> tuple[DataFrame, list[np.ndarray]]:
    """(one row per vector, codebooks) for vectors of whole numbers.

    The rows hold the id, the columns named in ``keep``, ``codes`` (the entry
    of each part, in order) and ``error`` (the squared distance to the vector
    that the codes stand for). The codebooks start as the parts of the vectors
    with the smallest ids. Vectors that are null, empty, hold nulls or differ in
    length from the one with the smallest id get null codes. A length that
    does not divide evenly is filled up with zeros. Rows with a null or
    repeated id are coded each for itself; an empty table gives no rows and no
    codebooks.
    """
    spark = table.sparkSession
    vector = column(vector_column).cast("array<bigint>")
    usable = F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()), F.lit(False))
    kept = [column(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    rows = materialize(
        table.select(
            F.monotonically_increasing_id().alias("key"), column(id_column).alias("id"), *kept, F.when(usable, vector).alias("vector")
        )
    )
    coded = rows.where(F.col("vector").isNotNull())
    starts = [r["vector"] for r in coded.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(entries).collect()]
    names = [F.col("id").alias(id_column), *(F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep))]
    if not starts:
        return rows.select(*names, F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("long").alias("error")), []
    length = len(starts[0])
    width = -(-length // parts)
    first = np.array([x for x in starts if len(x) == length], np.int64)
    first = np.pad(first, ((0, 0), (0, width * parts - length))).reshape(len(first), parts, width)
    books = [first[:, position].copy() for position in range(parts)]
    coded = coded.where(F.size("vector") == length)
    owners = Owners(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + coded.count() // MEMBERS_PER_OWNER, entries
    )
    assigned = _first_blocks(coded.select("key", "vector"), owners, books).persist(StorageLevel.MEMORY_AND_DISK)

    def reassign(state: RDD, books: list[np.ndarray]) -> RDD:
        def here(blocks: Iterable[tuple[int, Block]]) -> Iterator[tuple[int, Block]]:
            if members := _together(blocks):
                keys, places, _, cut = members
                yield from owners.assign(keys, places // entries, cut, books)

        return state.mapPartitions(here, True).persist(StorageLevel.MEMORY_AND_DISK)

    for _ in range(rounds):
        state = _moved(assigned, owners.partitions)
        books = _updated(books, state, entries)
        before, assigned = assigned, reassign(state, books)
        assigned.count()
        before.unpersist()
    codes = materialize(
        _as_table(spark, assigned)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("place")).alias("places"), F.sum("error").alias("error"))
        .select("key", F.transform("places", lambda place: place % entries).alias("codes"), "error")
    )
    assigned.unpersist()
    return rows.join(codes, "key", "left").select(*names, "codes", "error"), books


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null where one is null or not finite."""
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unfit, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the whole embeddings table, with the error by label and a digest of the codebooks."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "label", whole_numbers(F.col("embedding")).alias("embedding"))
    rows, books = compress_vectors(table.where(F.col("embedding").isNotNull()), keep=("label",))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    rows = rows.withColumn("same_label", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    by_label = rows.groupBy("same_label").agg(F.sum("error").alias("label_error"))
    hex_digits = F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    return join_groups(rows, by_label, "same_label").select(
        "vec_id", F.array_join(hex_digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
