"""Quality of texts from random-indexing word vectors and a small neural network.

Every word owns a sparse random pattern; a word's vector is the sum of the patterns of the words
around it, over all texts.  A text is described by the mean of its words' vectors and the mean
product of neighbouring ones, which is large where words repeat.  Two layers turn that into a
probability, calibrated with a temperature on labelled texts that the network did not see.
"""

from __future__ import annotations

import re
from typing import Iterator, NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_by_value

ship_by_value(__name__)

TOKEN = re.compile(r"\w+|[^\w\s]+|\n")
# Word vectors are kept for this many values of a word's checksum, so that their table has a fixed size.
WORDS, SIZE, MARKS, WINDOW = 1 << 14, 64, 2, 2
# Words of a text handled at a time, checksums remembered in a task, and words per row of a shared table.
PIECE, REMEMBERED, ROW_WORDS = 1 << 15, 1 << 20, 1024
# Most labelled texts used to fit the network; every fifth of them calibrates it.
SAMPLE = 20_000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 40, 128, 3e-3, 1e-3


class Network(NamedTuple):
    """Two layers after standardised inputs, and the temperature that divides their result."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = np.clip((inputs - self.mean) / self.spread, -10, 10)
        return ((np.maximum(x @ w1 + b1, 0) @ w2 + b2)[:, 0]) / self.temperature


class Numbers(dict):
    """Table places of words, worked out once each."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = place = crc32(word.encode("utf-8", "replace")) % WORDS
        return place


def pieces(text: str, numbers: Numbers, overlap: int) -> Iterator[np.ndarray]:
    """Table places of a text's words, in runs that share ``overlap`` words with the one before."""
    words = TOKEN.findall(text)
    for start in range(0, len(words), PIECE):
        yield np.fromiter(map(numbers.__getitem__, words[max(0, start - overlap) : start + PIECE]), np.int64)


def patterns() -> tuple[np.ndarray, np.ndarray]:
    """The few places and signs of each word's random pattern."""
    random = np.random.default_rng(1)
    return random.integers(0, SIZE, (WORDS, MARKS)), random.choice([-1.0, 1.0], (WORDS, MARKS))


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all words, from their neighbours in all texts; null texts count as empty."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (places, signs), numbers, total = patterns(), Numbers(), np.zeros(WORDS * SIZE)

        def add(runs: list[np.ndarray]) -> None:
            words = np.concatenate(runs)
            for apart in range(1, WINDOW + 1):
                for a, b in ((words[apart:], words[:-apart]), (words[:-apart], words[apart:])):
                    both = (a >= 0) & (b >= 0)
                    a, b = a[both] * SIZE, b[both]
                    for k in range(MARKS):
                        np.add(total, np.bincount(a + places[b, k], signs[b, k], WORDS * SIZE), out=total)

        runs, held = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for value in batch["text"]:
                for run in pieces(value or "", numbers, 0):
                    runs += [run, np.full(WINDOW, -1)]
                    held += len(run)
                if held > 40 * PIECE:
                    add(runs)
                    runs, held = runs[:1], 0
        add(runs)
        yield rows(total.reshape(-1, ROW_WORDS * SIZE))

    def rows(table: np.ndarray | dict[int, np.ndarray]) -> pd.DataFrame:
        own = table if isinstance(table, dict) else dict(enumerate(table))
        return pd.DataFrame({"place": own.keys(), "salt": np.random.default_rng().integers(0, 64, len(own)), "sums": [v.tobytes() for v in own.values()]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, sums in zip(batch["place"], batch["sums"]):
                total[place] = total.get(place, 0) + np.frombuffer(sums)
        yield rows(total)

    schema = "place int, salt int, sums binary"
    parts = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInPandas(count, schema)
    # first among up to 64 groups of tasks, then all: no task adds up more than a share of the tables
    parts = parts.repartition("place", "salt").mapInPandas(add_up, schema).repartition("place").mapInPandas(add_up, schema)
    table = np.zeros((WORDS // ROW_WORDS, ROW_WORDS * SIZE))
    for r in parts.collect():
        table[r["place"]] += np.frombuffer(r["sums"])
    table = table.reshape(WORDS, SIZE)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def describe(text: str | None, vectors: np.ndarray, numbers: Numbers) -> np.ndarray:
    """Mean word vector and mean product of neighbouring ones; zeros without words."""
    sums, seen = np.zeros((2, SIZE)), 0
    for run in pieces(text or "", numbers, 1):
        found = vectors[run]
        sums[1] += np.einsum("ij,ij->j", found[1:], found[:-1])
        sums[0] += found[1 if seen else 0 :].sum(axis=0)
        seen += len(run) - (seen > 0)
    return (sums / max(seen, 1)).ravel()


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the layers on four fifths of the rows and the temperature on the rest."""
    random = np.random.default_rng(0)
    held = np.arange(len(inputs)) % 5 == 4
    x, y = inputs[~held], labels[~held]
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    layers = [
        random.standard_normal((x.shape[1], HIDDEN)) * np.sqrt(2 / x.shape[1]),
        np.zeros(HIDDEN),
        random.standard_normal((HIDDEN, 1)) * np.sqrt(1 / HIDDEN),
        np.full(1, np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))),
    ]
    network, x = Network(mean, spread, layers, 1.0), np.clip((x - mean) / spread, -10, 10)
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(x))
        for at in range(0, len(x), BATCH):
            rows, step = order[at : at + BATCH], step + 1
            w1, b1, w2, b2 = layers
            hidden = np.maximum(x[rows] @ w1 + b1, 0)
            error = ((1 / (1 + np.exp(-(hidden @ w2 + b2)[:, 0])) - y[rows]) / len(rows))[:, None]
            back = error @ w2.T * (hidden > 0)
            slopes = (x[rows].T @ back + DECAY * w1, back.sum(axis=0), hidden.T @ error + DECAY * w2, error.sum(axis=0))
            for p, m, v, slope in zip(layers, first, second, slopes):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if not held.any():
        return network
    logits, y = network.logits(inputs[held]), labels[held]
    temperatures = np.geomspace(0.25, 8, 101)
    loss = [np.logaddexp(0, np.where(y > 0, -logits, logits) / t).mean() for t in temperatures]
    return network._replace(temperature=float(temperatures[np.argmin(loss)]))


def learn_quality(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, key: str = "doc_id", label: str = "quality", text: str = "text", sample: int = SAMPLE
) -> Network | float:
    """Fit a network to the labels 0 and 1 of documents, matched by key.

    At most ``sample`` labelled keys are used, those with the smallest hashes.  Null keys and labels
    teach nothing; of several labels of one key the smallest counts.  Where all labels agree, or
    there are none, the result is that share of label 1 (0.5 without any) instead of a network.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna().groupBy("key").agg(F.min("label").alias("label"))
    known = known.orderBy(F.xxhash64("key"), "key").limit(sample)

    @F.pandas_udf("array<double>")
    def inputs(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = Numbers()
        for batch in texts:
            yield pd.Series([describe(t, vectors, numbers) for t in batch])

    taught = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).join(F.broadcast(known), "key")
    found = taught.select(F.xxhash64("key", "text").alias("at"), "label", inputs("text").alias("inputs")).toPandas().sort_values("at", kind="stable")
    if found["label"].nunique() < 2:
        return float(found["label"].mean()) if len(found) else 0.5
    return fit_network(np.stack(found["inputs"].to_list()), found["label"].to_numpy(float))


def with_quality(docs: DataFrame, vectors: np.ndarray, network: Network | float, text: str = "text", score: str = "score") -> DataFrame:
    """Add each text's probability of label 1, replacing a column of that name; null counts as empty."""
    if isinstance(network, float):
        return docs.withColumn(score, F.lit(network))

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = Numbers()
        for batch in texts:
            inputs = np.array([describe(t, vectors, numbers) for t in batch]).reshape(-1, 2 * SIZE)
            yield pd.Series(1 / (1 + np.exp(-network.logits(inputs))))

    return docs.withColumn(score, probability(F.col(f"`{text}`").cast("string")))
