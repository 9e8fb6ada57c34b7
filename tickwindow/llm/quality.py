"""Text quality: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

The features of a text are its words, pairs of words, and runs of up to three word shapes, where a shape
keeps punctuation and turns runs of letters into one letter. A word that repeats the one before it counts
as a repetition, whatever the word. Each feature is hashed to a weight, and a score is the sparse dot
product of the weights with the feature counts, divided by the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwindow.llm.words import BASE, EXACT, hash_spans, mix, small_parts, text_bytes, word_spans

WEIGHT_BITS = 20
SCALE = 10.0
#: Most labelled texts the model is fitted on; they are chosen by a hash of their id.
TRAINING_ROWS = 8_000
EPOCHS = 3

LETTER_CLASS = np.arange(256, dtype=np.uint8)
LETTER_CLASS[97:123] = LETTER_CLASS[128:] = ord("a")
LETTER_CLASS[65:91] = ord("A")
LETTER_CLASS[48:58] = ord("0")


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's shape: ``Word,`` is ``Aa,`` and ``WORD!!`` is ``A!!``."""
    kinds = LETTER_CLASS[data]
    changed = np.ones(len(kinds), bool)
    changed[1:] = (kinds[1:] != kinds[:-1]) | ~np.isin(kinds[1:], np.frombuffer(b"aA0", np.uint8))
    changed[starts] = True
    place = np.concatenate([[0], np.cumsum(changed)])
    return hash_spans(kinds[changed], place[starts], place[ends], EXACT)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight indexes of all n-grams, five per word, and the index of each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets)
    if not len(starts):
        return np.zeros((0, 5), np.int32), firsts
    words, shapes = hash_spans(data, starts, ends), word_shapes(data, starts, ends)
    opening = firsts[:-1][np.diff(firsts) > 0]

    def before(values: np.ndarray) -> np.ndarray:
        """The value of the word before each word; 0 for the first of a text."""
        shifted = np.concatenate([np.zeros(1, np.uint64), values[:-1]])
        shifted[opening] = 0
        return shifted

    previous, shape_before = before(words), before(shapes)
    pairs = np.where(previous == words, np.uint64(1), mix(previous * np.uint64(BASE) + words))
    shape_pairs = mix(shape_before * np.uint64(BASE) + shapes)
    families = [words, pairs, shapes, shape_pairs, mix(before(shape_pairs) * np.uint64(BASE) + shapes)]
    indexes = [mix(family + np.uint64(i)) >> np.uint64(64 - WEIGHT_BITS) for i, family in enumerate(families)]
    return np.stack(indexes, axis=1).astype(np.int32), firsts


def sparse_counts(indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct weight indexes of one text with their scaled shares of its words."""
    at, counts = np.unique(indexes.reshape(-1), return_counts=True)
    return at, (SCALE * counts / max(1, len(indexes))).astype(np.float32)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], rate: float = 0.5, l1: float = 0.02, l2: float = 1.0) -> np.ndarray:
    """Weights after ``EPOCHS`` passes of follow-the-regularised-leader updates; the last one is the constant.

    An example has indexes, values and a label. Each coordinate has its own learning rate; weights whose
    evidence stays below ``l1`` are exactly 0.
    """
    size = (1 << WEIGHT_BITS) + 1
    pull, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(EPOCHS):
        for at, values, label in examples:
            at, values = np.append(at, size - 1), np.append(values, 1.0)
            now = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
            step = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / rate
            pull[at] += gradient - step * now
            squares[at] += gradient**2
    return weights(np.arange(size)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the weights on at most ``training_rows`` texts of ``docs`` with a 0 or 1 in ``labels`` (``doc_id, label``).

    The number of weights is fixed by ``WEIGHT_BITS``, whatever the data. Without labels every score is 0.5.
    """
    chosen = (labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in small_parts(batch, 2)):
            indexes, firsts = features(batch.column(2))
            rows = [sparse_counts(indexes[i:j]) for i, j in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([at for at, _ in rows], pa.list_(pa.int32())),
                                              pa.array([values for _, values in rows], pa.list_(pa.float32()))],
                                             ["doc_id", "label", "at", "values"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for doc_id, label, at, values in zip(*(batch.column(i) for i in range(4))):
                order = doc_id.as_py() * BASE % (1 << 64), len(at), label.as_py()  # scrambled ids: the same order each time
                examples.append((order, at.values.to_numpy().copy(), values.values.to_numpy().copy()))
        examples.sort(key=lambda example: example[0])
        weights = fit([(at, values, order[2]) for order, at, values in examples])
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["at", "weight"])

    hashed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "label", "text").mapInArrow(extract, "doc_id long, label int, at array<int>, values array<float>"))
    found = hashed.repartition(1).mapInArrow(learn, "at long, weight float").toPandas()
    weights = np.zeros((1 << WEIGHT_BITS) + 1, np.float32)
    weights[found["at"]] = found["weight"]
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row; only the whole text is looked at.

    Null, empty and blank texts get the score of a text without features. Repeated rows are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in (part for batch in batches for part in small_parts(batch, 1)):
            indexes, firsts = features(batch.column(1))
            sums = np.concatenate([[0.0], np.cumsum(weights[indexes].sum(axis=1, dtype=np.float64))])[firsts]
            value = SCALE * np.diff(sums) / np.maximum(1, np.diff(firsts)) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-value)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
