"""Pack tokenised documents into sequences of fixed length with few tokens wasted.

How documents fit together depends only on their lengths, so the search runs
on the count of pieces per length: at most ``capacity`` numbers, however many
documents there are. It fills sequences around the longest piece left (bin
completion) and gives patterns, each with the number of sequences that follow
it. Where this wastes a whole sequence or more, the sequences filled last are
packed anew by a search through all undominated fillings. Spark then numbers the pieces of each length and puts every piece into the
place that the patterns have for its number.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..sources.warehouse import materialize
from .batches import text_slices
from .text import column, read_table

END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.json"
PIECES_PER_SALT = 100_000
# Bytes of words and ids that a worker keeps at hand. Frequent words come early, so the first ones stay.
CACHED_BYTES = 400_000_000
ENTRY_BYTES = 150
# Fillings that the search for a better packing looks at before it leaves things as they are.
MAX_FILLINGS = 200_000

# A space beside other white space, or at either end of the text.
_ODD_SPACE = regex.compile(r" (?:(?=\s)|(?<=\s )|$|(?<=^ ))")
_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


class _WordIds(dict):
    """Token ids (32-bit little-endian) by word. The vocabulary never joins a word with what follows the next lone space."""

    def __init__(self, tokenizer, before: str):
        super().__init__()
        self.tokenizer, self.before, self.held = tokenizer, before, 0

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tokenizer.encode(self.before + word, add_special_tokens=False).ids).tobytes()
        # Without spaces, a word may be a whole text.
        size = 4 * len(word) + len(ids) + ENTRY_BYTES
        if self.held + size <= CACHED_BYTES // 2:
            self.held += size
            self[word] = ids
        return ids


class Encoder:
    """Ids of whole texts by a byte-level BPE file, looking up each distinct word once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.first, self.later = _WordIds(tokenizer, ""), _WordIds(tokenizer, " ")

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        parts = _LONE_SPACE.split(text) if _ODD_SPACE.search(text) else text.split(" ")
        return self.first[parts[0]] + b"".join(map(self.later.__getitem__, parts[1:]))


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder per worker, so that later tasks find the words of earlier ones."""
    return Encoder(path)


def cut_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids_crc32): each document's ids and a closing id 0, in pieces of ``capacity``.

    Only documents longer than ``capacity`` are cut, and only their first piece
    may be shorter. A null text is empty and has just the closing id.
    """
    rows = docs.select(column(id_column).alias("id"), column(text_column).alias("text"))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for part in text_slices(batches):
            owner, piece, start, length, crc = (array("q") for _ in range(5))
            for row, text in enumerate(part.column(1).to_pylist()):
                ids = encode(text) + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(row)
                    piece.append(number)
                    start.append(low)
                    length.append(high - low)
                    crc.append(zlib.crc32(ids[4 * low : 4 * high]))
            columns = [part.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(x, pa.int64()) for x in (start, length, crc)], [f.name for f in schema]
            )

    numbers = [StructField(n, LongType()) for n in ("start", "length", "ids_crc32")]
    schema = StructType([rows.schema["id"], StructField("piece", IntegerType()), *numbers])
    return rows.mapInArrow(pieces, schema)


def _fillings(gap: int, lengths: list[int], counts: dict[int, int], wanted: int, tries: int = 400) -> list[tuple[int, ...]]:
    """Up to ``wanted`` undominated ways to fill ``gap``, least waste first.

    A filling with a longer first piece dominates one that splits the same
    room, so longer first pieces are tried first; after each, the rest is
    filled best-fit. The search ends when no filling can waste less.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    at = bisect_right(lengths, gap)
    for first in reversed(lengths[max(0, at - tries) : at]):
        rest, chosen, used = gap - first, [first], {first: 1}
        while rest:
            exact = counts.get(rest, 0) > used.get(rest, 0)
            place = bisect_right(lengths, rest) - 1
            while not exact and place >= 0 and counts[lengths[place]] <= used.get(lengths[place], 0):
                place -= 1
            if not exact and place < 0:
                break
            item = rest if exact else lengths[place]
            chosen.append(item)
            used[item] = used.get(item, 0) + 1
            rest -= item
        found.append((rest, tuple(chosen)))
        if sum(not waste for waste, _ in found) >= wanted:
            break
    found.sort(key=lambda x: (x[0], len(x[1])))
    return [items for _, items in found[:wanted]] or [()]


def pack_lengths(histogram: dict[int, int], capacity: int, descents: int = 12) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths, times) that hold every piece of ``histogram`` in few sequences.

    Branch and bound: each descent fills sequences around the longest piece
    left. The first takes the best filling every time and is the incumbent;
    later ones take the second best at one more place, and end as soon as their
    waste reaches the incumbent's. It stops when no packing could use fewer.
    """
    total = sum(length * n for length, n in histogram.items())
    fewest = -(-total // capacity)
    best: list[tuple[tuple[int, ...], int]] = []
    fewest_found = None
    for descent in range(descents):
        counts = {length: n for length, n in histogram.items() if n}
        lengths = sorted(counts)
        patterns: list[tuple[tuple[int, ...], int]] = []
        sequences = waste = 0
        while lengths:
            longest = lengths[-1]
            counts[longest] -= 1
            ways = _fillings(capacity - longest, lengths if counts[longest] else lengths[:-1], counts, 1 + bool(descent))
            counts[longest] += 1
            items = (longest, *ways[-1 if len(patterns) == descent - 1 else 0])
            times = min(counts[i] // items.count(i) for i in set(items))
            for item in set(items):
                counts[item] -= times * items.count(item)
                if not counts[item]:
                    lengths.remove(item)
            patterns.append((items, times))
            sequences += times
            waste += times * (capacity - sum(items))
            if fewest_found is not None and total + waste > (fewest_found - 1) * capacity:
                break
        else:
            best, fewest_found = patterns, sequences
        if fewest_found == fewest:
            break
    while sum(times for _, times in best) > fewest and (better := _repack_last(best, capacity)):
        best = better
    return best


class _SearchEnded(Exception):
    """The search has looked at as many fillings as it may."""


def _fit_into(items: tuple[int, ...], rooms: tuple[int, ...]) -> bool:
    """Whether the items can be dealt into the rooms."""
    if not items:
        return True
    return any(
        room >= items[0] and _fit_into(items[1:], (*rooms[:i], room - items[0], *rooms[i + 1 :]))
        for i, room in enumerate(rooms) if room not in rooms[:i]
    )


def pack_exactly(pieces: dict[int, int], capacity: int, sequences: int, max_fillings: int = MAX_FILLINGS) -> list[tuple[int, ...]] | None:
    """The pieces (length -> number) in at most ``sequences`` sequences, or None if that cannot be done.

    Bin completion: each sequence is filled around the longest piece left, by
    every filling that no other dominates, that is whose pieces would not all fit
    into the room of another's. A branch ends when its waste leaves too little
    room, or when the same pieces were left before. Also None after ``max_fillings``.
    """
    spare = sequences * capacity - sum(length * n for length, n in pieces.items())
    looked_at = 0
    failed: set[tuple[tuple[int, int], ...]] = set()

    def fillings(gap: int, left: dict[int, int], most_waste: int) -> list[tuple[int, ...]]:
        lengths = sorted((length for length, n in left.items() if n and length <= gap), reverse=True)
        found: list[tuple[int, ...]] = []

        def extend(room: int, at: int, chosen: tuple[int, ...]) -> None:
            nonlocal looked_at
            looked_at += 1
            if looked_at > max_fillings:
                raise _SearchEnded
            for i in range(at, len(lengths)):
                if lengths[i] <= room and chosen.count(lengths[i]) < left[lengths[i]]:
                    extend(room - lengths[i], i, (*chosen, lengths[i]))
            if room <= most_waste and not any(x <= room and chosen.count(x) < left[x] for x in lengths):
                found.append(chosen)

        extend(gap, 0, ())
        found.sort(key=lambda items: (-sum(items), len(items)))
        undominated: list[tuple[int, ...]] = []
        for items in found:
            if not any(_fit_into(items, other) for other in undominated):
                undominated.append(items)
        return undominated

    def fill(left: dict[int, int], waste: int) -> list[tuple[int, ...]] | None:
        state = tuple(sorted((length, n) for length, n in left.items() if n))
        if not state:
            return []
        if state in failed:
            return None
        longest = state[-1][0]
        rest = left | {longest: left[longest] - 1}
        for items in fillings(capacity - longest, rest, spare - waste):
            after = dict(rest)
            for item in items:
                after[item] -= 1
            if (packed := fill(after, waste + capacity - longest - sum(items))) is not None:
                return [(longest, *items), *packed]
        failed.add(state)
        return None

    try:
        return fill(dict(pieces), 0) if spare >= 0 else None
    except _SearchEnded:
        return None


def _repack_last(patterns: list[tuple[tuple[int, ...], int]], capacity: int, more: int = 8) -> list[tuple[tuple[int, ...], int]] | None:
    """The patterns with one sequence fewer, by packing the last ones anew; None if no way is found.

    The last sequences are taken until their waste adds up to a whole one, and
    ``more`` after that.
    """
    kept, opened, waste = list(patterns), [], 0
    while kept and (waste < capacity or more > 0) and len(opened) < 60:
        items, times = kept.pop()
        if times > 1:
            kept.append((items, times - 1))
        more -= waste >= capacity
        waste += capacity - sum(items)
        opened.append(items)
    if waste < capacity:
        return None
    pieces = Counter(length for items in opened for length in items)
    found = pack_exactly(pieces, capacity, len(opened) - 1)
    return None if found is None else kept + list(Counter(found).items())


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first number, times, first sequence, offset), sorted: where the pieces of a length go."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for items, times in patterns:
        offset = 0
        for length in sorted(set(items), reverse=True):
            copies = items.count(length)
            rows.append((length, taken.get(length, 0), times, sequence, offset))
            taken[length] = taken.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (id, piece, length, ...) with ``sequence_id`` and ``offset``; offsets leave no gap."""
    salts = 64 + pieces.count() // PIECES_PER_SALT
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts)))
    counts = materialize(salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(pack_lengths(histogram, capacity))
    before = counts.select(
        "length", "salt", (F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece")) - 1
    numbered = salted.withColumn("within", within).join(before, ["length", "salt"])
    rows = numbered.select(*pieces.columns, (F.col("before") + F.col("within")).alias("number"))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            place = places[np.searchsorted(starts, length << 48 | number, "right") - 1]
            copy, sequence = np.divmod(number - place[:, 1], place[:, 2])
            added = [pa.array(place[:, 3] + sequence), pa.array(place[:, 4] + copy * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], schema.names)

    return rows.mapInArrow(placed, schema)


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): every document's place in the packed sequences.

    Rows that repeat an id are packed each time; an empty table gives an empty
    result. ``vocabulary`` is the path of a tokenizer file that tasks can read.
    """
    pieces = materialize(cut_documents(docs, vocabulary, capacity, id_column, text_column))
    return pack_pieces(pieces, capacity).withColumnRenamed("id", id_column)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_vocabulary())
