"""Token counts by a unigram vocabulary, with forward scores shared in a trie.

A word's tokens are its likeliest split into vocabulary pieces, found from left
to right: the best score of a prefix follows from the best scores of shorter
ones. Words that begin alike share these scores, so the distinct words of many
texts are walked as a trie, each prefix is scored once, and the node where a
word ends stores its number of tokens. A text's count is the sum over its words.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from .batches import text_slices
from .text import column, read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# Bytes of words whose counts a task keeps at hand, counting a fixed amount per word besides.
CACHED_BYTES = 100_000_000
ENTRY_BYTES = 100


def read_pieces(path: str) -> dict[bytes, float]:
    """Log-probability by piece, from a file of base64 pieces and their frequency ranks: p falls as 1 / (rank + 1)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    whole = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - whole for piece, rank in ranks.items()}


class PrefixTrie:
    """Number of tokens of words. Bytes that are no piece count as a token of the least likely kind."""

    def __init__(self, pieces: dict[bytes, float]):
        self.pieces = pieces
        self.unknown = min(pieces.values(), default=0.0) - 10
        # Piece lengths by last two bytes, so that few pieces are looked up per prefix.
        lengths: dict[bytes, set[int]] = {}
        for piece in pieces:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {end: sorted(found) for end, found in lengths.items()}
        self.terminal: dict[bytes, int] = {b"": 0}
        self.held = 0

    def insert(self, words: Iterable[bytes]) -> None:
        """Store the token counts of words. In sorted order, the walk's path holds the scores of all shared prefixes."""
        scores, counts, before = array("d", [0.0]), array("q", [0]), b""
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del scores[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                single = self.pieces.get(word[end - 1 : end], self.unknown)
                best, tokens = scores[end - 1] + single, counts[end - 1] + 1
                for length in self.lengths.get(word[end - 2 : end], ()) if end > 1 else ():
                    if length > end:
                        break
                    if (own := self.pieces.get(word[end - length : end])) is not None:
                        score = scores[end - length] + own
                        if score > best or score == best and counts[end - length] + 1 < tokens:
                            best, tokens = score, counts[end - length] + 1
                scores.append(best)
                counts.append(tokens)
            self.terminal[word] = counts[-1]
            self.held += len(word) + ENTRY_BYTES
            before = word

    def count(self, texts: list[list[bytes]]) -> list[int]:
        """The token count of each text, given as its words."""
        self.insert(set().union(*texts) - self.terminal.keys())
        found = [sum(map(self.terminal.__getitem__, words)) for words in texts]
        # Without spaces, a word may be a whole text.
        if self.held > CACHED_BYTES:
            self.terminal, self.held = {b"": 0}, 0
        return found


def text_words(text: bytes | None) -> list[bytes]:
    """The parts of a text between single spaces; every part but the first begins with its space."""
    if not text:
        return []
    first, *rest = text.split(b" ")
    return [first, *[b" " + word for word in rest]]


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_tokens) of every row; null and empty texts have none."""
    rows = docs.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(read_pieces(vocabulary))
        for part in text_slices(batches, 1024):
            texts = [text_words(t) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(trie.count(texts), pa.int64())],
                ["id", "n_words", "n_tokens"],
            )

    schema = StructType([rows.schema["id"], StructField("n_words", LongType()), StructField("n_tokens", LongType())])
    return rows.mapInArrow(counted, schema).withColumnRenamed("id", id_column)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table, by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
