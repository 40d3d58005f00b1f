"""SimHash near-duplicates with a Gray-order hierarchical index.

Documents whose 64-bit fingerprints differ in at most ``max_bits`` bits agree
in at least one of ``max_bits + 1`` blocks of bits, so fingerprints are
shuffled by (block, value) and compared only within such a group; no pair is
lost. In a group they are sorted by Gray rank, which puts similar ones side
by side. Runs of neighbours share most bits: every node of the index holds the
bits that all fingerprints below it share. A search adds up the differences
from node to node and drops a whole node once they exceed ``max_bits``, or
once everything below it is already linked with the searched fingerprint.

Each group gives at most one link per fingerprint, to the first of its
cluster, so the links never outgrow the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.graph import link_components
from ..sources.joins import join_groups
from ..sources.warehouse import materialize
from .batches import text_slices, whole_groups
from .text import ROW_KEY, column, one_row_each, read_table, with_row_key, words

BITS = 64
FANOUT = 8
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SEARCHED_AT_ONCE = 2048
PLACE = "__place__"


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no words.

    A bit is set when it is set in over half the hashes (XXH64, seed 42) of the
    text's word shingles, repeats included.
    """
    tokens = words(text)
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(min(shingle_words, len(tokens))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, ones = 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64)):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row. A null text has fingerprint 0, like an empty one."""
    rows = docs.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = [fingerprint(t, shingle_words) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, StructType([rows.schema["id"], StructField("fingerprint", LongType())]))


def gray_rank(value: Column) -> Column:
    """The position of a 64-bit pattern in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _merge(cluster: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the clusters of a[i] and b[i]; each entry of ``cluster`` names the first member."""
    while (differ := cluster[a] != cluster[b]).any():
        a, b = a[differ], b[differ]
        first, second = np.minimum(cluster[a], cluster[b]), np.maximum(cluster[a], cluster[b])
        np.minimum.at(cluster, second, first)
        while (up := cluster[cluster]).tobytes() != cluster.tobytes():
            cluster[:] = up


def clusters(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each entry the position of the first entry of its cluster.

    Entries are sorted by (group, Gray rank); clusters are linked by pairs of
    the same group with at most ``max_bits`` differing bits.
    """
    n = len(prints)
    cluster = np.arange(n)
    if n < 2:
        return cluster
    new = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[new, n])
    begin, end = np.repeat(new, sizes), np.repeat(new + sizes, sizes)
    near = np.flatnonzero((group[1:] == group[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits))
    _merge(cluster, near, near + 1)

    # The index: per level, the bits that all entries below a node share, and their values.
    same, ones = [np.full(n, ~np.uint64(0))], [prints]
    both, either = prints, prints
    while len(both) > 1:
        runs = np.arange(0, len(both), FANOUT)
        both, either = np.bitwise_and.reduceat(both, runs), np.bitwise_or.reduceat(either, runs)
        same.append(~(both ^ either))
        ones.append(both)
    # A search begins where a few nodes hold the whole group.
    top = np.minimum(np.ceil(np.log2(np.maximum(end - begin, 2)) / np.log2(FANOUT)).astype(int), len(same) - 1)
    searched = np.flatnonzero(end - begin > 1)
    for at in range(0, len(searched), SEARCHED_AT_ONCE):
        query = searched[at : at + SEARCHED_AT_ONCE]
        lowest, highest = [cluster], [cluster]
        for _ in range(int(top[query].max())):
            runs = np.arange(0, len(lowest[-1]), FANOUT)
            lowest.append(np.minimum.reduceat(lowest[-1], runs))
            highest.append(np.maximum.reduceat(highest[-1], runs))
        q = node = differences = np.zeros(0, np.int64)
        known = np.zeros(0, np.uint64)
        for level in range(int(top[query].max()), -1, -1):
            width = FANOUT**level
            starting = query[top[query] == level]
            first, last = begin[starting] // width, (end[starting] - 1) // width
            count = last - first + 1
            fresh = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            q, node = np.r_[q, np.repeat(starting, count)], np.r_[node, fresh]
            differences = np.r_[differences, np.zeros(len(fresh), np.int64)]
            known = np.r_[known, np.zeros(len(fresh), np.uint64)]
            inside = (node < len(same[level])) & (node * width < end[q]) & ((node + 1) * width > begin[q])
            linked = np.zeros(len(q), bool)
            linked[inside] = (lowest[level][node[inside]] == cluster[q[inside]]) & (
                highest[level][node[inside]] == cluster[q[inside]]
            )
            keep = np.flatnonzero(inside & ~linked)
            q, node, differences, known = q[keep], node[keep], differences[keep], known[keep]
            shared = same[level][node]
            differences = differences + np.bitwise_count((prints[q] ^ ones[level][node]) & shared & ~known)
            keep = np.flatnonzero(differences <= max_bits)
            q, node, differences, known = q[keep], node[keep], differences[keep], shared[keep]
            if level:
                q, differences, known = (np.repeat(x, FANOUT) for x in (q, differences, known))
                node = np.repeat(node * FANOUT, FANOUT) + np.tile(np.arange(FANOUT), len(node))
        _merge(cluster, q, node)
    return cluster


def similar_fingerprints(classes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between rows of (member, fingerprint), distinct fingerprints, that join all within ``max_bits`` bits."""
    blocks, value = max_bits + 1, F.col("fingerprint")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = [
        F.xxhash64(F.lit(i), F.shiftrightunsigned(F.shiftleft(value, BITS - high), BITS - high + low))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    rows = classes.select("member", "fingerprint", gray_rank(value).alias("rank"), F.explode(F.array(*keys)).alias("block"))

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            first = clusters(table.column("block").to_numpy(), prints, max_bits)
            member = table.column("member").combine_chunks()
            others = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([member.take(pa.array(others)), member.take(pa.array(first[others]))], ["a", "b"])

    kind = classes.schema["member"].dataType
    by_block = rows.repartition("block").sortWithinPartitions("block", "rank").select("member", "fingerprint", "block")
    return by_block.mapInArrow(linked, StructType([StructField("a", kind), StructField("b", kind)]))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id): the smallest id reachable over fingerprints within ``max_bits`` bits.

    Equal fingerprints are searched once. Texts without words share
    fingerprint 0 and so one component. Rows that repeat an id come back each
    time; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_column, text_column, shingle_words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("member")))
    found = link_components(similar_fingerprints(classes, max_bits))
    components = classes.join(found.withColumnRenamed("node", "member"), "member", "left").select(
        "fingerprint", F.coalesce("component", "member").alias("component_id")
    )
    return join_groups(prints, components, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest id, all columns unchanged.

    Rows with a null id take part like others and stay only if their component has no other id.
    """
    place = F.struct(column(id_column).isNull(), column(id_column), ROW_KEY)
    found = near_duplicates(with_row_key(docs).withColumn(PLACE, place), PLACE, text_column, shingle_words, max_bits)
    return one_row_each(docs, found.where(F.col(PLACE) == F.col("component_id")).select(f"{PLACE}.{ROW_KEY}"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole documents table; fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
