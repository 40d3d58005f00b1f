"""Language identification with a bidirectional gated recurrent network over bytes.

Two recurrent layers read a text's bytes forwards and backwards and give every
position a probability per language; a document has the mean over its
positions. Texts are read whole, in windows of ``WINDOW`` bytes that start
afresh, so thousands of windows go through the network side by side.

The network is trained here by backpropagation through time on a bounded
sample: at most ``documents_per_language`` texts of each language, and
``windows_per_document`` windows from all over each text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .batches import text_slices
from .text import column, read_table, remainder_of_id

WINDOW = 64
HIDDEN = 8
WINDOWS_AT_ONCE = 4096
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
SALTS = 16


class ByteGru:
    """Per direction: input weights by byte, recurrent weights and biases for the update, reset and candidate gates."""

    def __init__(self, languages: list[str], seed: int = 3):
        random = np.random.default_rng(seed)
        self.languages = languages

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {}
        for side in "fb":
            self.weights["x" + side] = draw(256, 3 * HIDDEN, scale=0.3)
            self.weights["h" + side] = draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5)
        self.weights["out"] = draw(2 * HIDDEN, len(languages), scale=0.3)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _read(self, data: np.ndarray, side: str, kept: list | None = None) -> np.ndarray:
        """States after each byte; data is (step, window). ``kept`` gets what the way back needs."""
        by_byte, recurrent = self.weights["x" + side], self.weights["h" + side]
        state = np.zeros((data.shape[1], HIDDEN), np.float32)
        states = np.empty((*data.shape, HIDDEN), np.float32)
        for step in range(len(data)) if side == "f" else range(len(data) - 1, -1, -1):
            given, own = by_byte[data[step]], state @ recurrent
            gates = np.tanh((given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN]) * np.float32(0.5))
            gates *= np.float32(0.5)
            gates += np.float32(0.5)
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            if kept is not None:
                kept.append((step, state, update, reset, candidate, own[:, 2 * HIDDEN :]))
            state = candidate + update * (state - candidate)
            states[step] = state
        return states

    def positions(self, data: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Probability of each language at each (step, window)."""
        sides = [self._read(data, side, None if kept is None else kept.setdefault(side, [])) for side in "fb"]
        states = np.concatenate(sides, axis=2)
        if kept is not None:
            kept["states"] = states
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        kept: dict = {}
        error = self.positions(data, kept)
        error[:, np.arange(len(labels)), labels] -= 1
        error /= error.shape[0] * error.shape[1]
        states = kept["states"]
        found = {
            "out": states.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, error.shape[2]),
            "bias": error.sum((0, 1)),
        }
        back = error @ self.weights["out"].T
        for side, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            recurrent = self.weights["h" + side]
            by_byte, own_weights = np.zeros_like(self.weights["x" + side]), np.zeros_like(recurrent)
            flow = np.zeros((data.shape[1], HIDDEN), np.float32)
            for step, before, update, reset, candidate, own in reversed(kept[side]):
                flow = flow + back[step][:, part]
                inner = flow * (1 - update) * (1 - candidate**2)
                gates = np.concatenate(
                    [flow * (before - candidate) * update * (1 - update), inner * own * reset * (1 - reset)], axis=1
                )
                given = np.concatenate([gates, inner], axis=1)
                passed = np.concatenate([gates, inner * reset], axis=1)
                np.add.at(by_byte, data[step], given)
                own_weights += before.T @ passed
                flow = flow * update + passed @ recurrent.T
            found["x" + side], found["h" + side] = by_byte, own_weights
        return found

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 240, batch: int = 128, rate: float = 0.02, seed: int = 5) -> None:
        """Adam on random batches of (window, byte) rows."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(windows), batch)
            for name, slope in self.gradients(np.ascontiguousarray(windows[rows].T), labels[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                change = pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= change.astype(np.float32)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities per text over all its bytes; texts must not be empty."""
        sizes = np.array([len(t) for t in texts])
        count = -(-sizes // WINDOW)
        data = np.frombuffer(b"".join(t.ljust(c * WINDOW, b"\0") for t, c in zip(texts, count)), np.uint8).reshape(-1, WINDOW)
        sums = np.empty((len(data), len(self.languages)))
        last = np.cumsum(count) - 1
        length = np.full(len(data), WINDOW)
        length[last] = sizes - (count - 1) * WINDOW
        for at in range(0, len(data), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            chances = self.positions(np.ascontiguousarray(data[part].T))
            chances *= (np.arange(WINDOW)[:, None] < length[part])[:, :, None]
            sums[part] = chances.sum(0)
        return np.add.reduceat(sums, last - count + 1) / sizes[:, None]


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 400,
    windows_per_document: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> ByteGru | None:
    """Train on the texts of least hash per language. None if no row has both a text and a language."""
    rows = docs.select(column(id_column).alias("id"), column(text_column).alias("text"), column(language_column).alias("language"))
    known = rows.where("language is not null and length(text) > 0")
    order = F.xxhash64("id")
    # The best of each salt first, so that a common language is not sorted in one task.
    salted = known.select("id", "language", F.pmod(order, F.lit(SALTS)).alias("salt"))
    per_salt = F.row_number().over(Window.partitionBy("language", "salt").orderBy(order, "id"))
    per_language = F.row_number().over(Window.partitionBy("language").orderBy(order, "id"))
    drawn = salted.withColumn("place", per_salt).where(F.col("place") <= documents_per_language)
    drawn = drawn.withColumn("place", per_language).where(F.col("place") <= documents_per_language).select("id")
    size, gaps = F.octet_length("text"), max(windows_per_document - 1, 1)
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(windows_per_document - 1)),
        lambda i: F.floor(i * F.greatest(size - WINDOW, F.lit(0)) / gaps).cast("int"),
    )
    data = F.col("text").cast("binary")
    windows = known.join(F.broadcast(drawn.distinct()), "id", "left_semi").select(
        "id", "language", F.explode(starts).alias("start"), data.alias("data")
    ).select("id", "language", "start", F.substring("data", F.col("start") + 1, F.lit(WINDOW)).alias("window"))
    found = sorted(windows.collect(), key=lambda r: (r["language"], r["id"], r["start"]))
    if not found:
        return None
    languages = sorted({r["language"] for r in found})
    # Short texts repeat, so that a window holds no padding.
    full = [(bytes(r["window"]) * WINDOW)[:WINDOW] for r in found]
    model = ByteGru(languages)
    model.train(np.frombuffer(b"".join(full), np.uint8).reshape(-1, WINDOW), np.array([languages.index(r["language"]) for r in found]))
    return model


def identify_languages(docs: DataFrame, model: ByteGru | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score): the likeliest language and its mean probability.

    Null texts and texts without a letter, and all texts if there is no model,
    are ``und`` with score 0.
    """
    rows = docs.select(column(id_column).alias("id"), column(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for part in text_slices(batches):
            texts = part.column(1).to_pylist()
            lettered = [i for i, t in enumerate(texts) if network and t and _LETTER.search(t)]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if lettered:
                chances = network.pooled([texts[i].encode() for i in lettered])
                for i, chance in zip(lettered, chances):
                    names[i], scores[i] = network.languages[int(chance.argmax())], min(1.0, float(chance.max()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(scores)], ["id", "lang_pred", "score"])

    schema = StructType([rows.schema["id"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(predicted, schema).withColumnRenamed("id", id_column)


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole documents table; a quarter of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder_of_id(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
