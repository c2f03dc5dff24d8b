"""Text quality as judged by a logistic regression on hashed word n-grams.

The model is trained online with follow-the-regularised-leader updates, whose
penalty leaves most weights at exactly zero. A document's score is the sparse dot product
of its n-gram frequencies with the weights. Words enter twice: as they are, and by their
form (case, digits, closing punctuation, repetition), which also covers unseen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.tables import fold, labelled_sample, score_rows
from logrollup.llm.words import Words, byte_set, mix, word_pieces
from logrollup.session import read_table

BITS = 18
#: Labelled documents that the model learns from.
TRAINING_DOCUMENTS = 10_000
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
#: Learning rate, its smoothing, and the weights of the absolute and the squared penalty.
ALPHA, BETA, L1, L2 = 0.5, 0.01, 0.0005, 0.0001

_UPPER, _DIGIT = byte_set((0x41, 0x5A)), byte_set((0x30, 0x39))
_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _ngrams(parts: list[np.ndarray], first: np.ndarray, kind: int) -> np.ndarray:
    """Bucket of the n-gram that ends at each word; those that would begin in an earlier document get a bucket of their own."""
    h = np.full(len(parts[0]), kind, np.uint64)
    for back, values in enumerate(parts):
        moved = np.zeros_like(values)
        moved[back:] = values[: len(values) - back]
        moved[first < back] = 0
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + moved)
    return (h >> np.uint64(64 - BITS)).astype(np.int64)


def features(words: Words) -> np.ndarray:
    """Weight buckets of every word's n-grams: one row for each kind of n-gram."""
    def inside(table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum(table[words.data], out=sums[1:])
        return sums[words.ends] - sums[words.starts]

    first = np.arange(len(words.hashes)) - np.repeat(words.splits[:-1], words.counts)
    upper, letters = inside(_UPPER), inside(_LETTER)
    last = words.data[words.ends - 1]
    repeated = np.zeros(len(first), bool)
    repeated[1:] = words.hashes[1:] == words.hashes[:-1]
    repeated[first == 0] = False
    form = np.where(_LETTER[last], 0, last).astype(np.uint64) << np.uint64(8)
    for bit, is_so in enumerate((upper > 0, upper > 1, letters == 0, inside(_DIGIT) > 0, repeated, words.ends - words.starts > 15)):
        form |= is_so.astype(np.uint64) << np.uint64(bit)
    form = mix(form + np.uint64(1))
    return np.stack([
        _ngrams([words.hashes], first, 1), _ngrams([words.hashes] * 2, first, 2),
        _ngrams([form], first, 3), _ngrams([form] * 2, first, 4), _ngrams([form] * 3, first, 5),
    ])


def train(texts: Iterator[tuple[pa.Array, np.ndarray]], alpha: float = ALPHA, beta: float = BETA, l1: float = L1,
          l2: float = L2) -> np.ndarray:
    """One pass of updates over labelled texts; returns the weights, the last one being the constant term."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    for column, labels in texts:
        for start, end, words in word_pieces(column):
            buckets = features(words)
            for i in range(end - start):
                own = buckets[:, words.splits[i] : words.splits[i + 1]].ravel()
                at, count = np.unique(own, return_counts=True)
                at, x = np.append(at, 2**BITS), np.append(count / max(1, len(own)), 1.0)
                w = _weights(z[at], n[at], alpha, beta, l1, l2)
                g = (_sigmoid(w @ x) - labels[start + i]) * x
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                n[at] += g * g
    return _weights(z, n, alpha, beta, l1, l2).astype(np.float32)


def _weights(z, n, alpha, beta, l1, l2):
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(sample: DataFrame) -> np.ndarray:
    """Train on a bounded sample with columns ``text`` and ``label``, in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = train((b.column(0), b.column(1).to_numpy(zero_copy_only=False)) for b in batches)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    trained = sample.mapInArrow(run, "weights binary").first()  # an empty sample may have no task
    return np.frombuffer(trained[0], np.float32) if trained else np.zeros(2**BITS + 1, np.float32)


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text; an empty or null text gets that of the constant term."""
    out = np.zeros(len(texts))
    for start, end, words in word_pieces(texts):
        sums = np.zeros(len(words.hashes) + 1)
        if len(words.hashes):
            np.cumsum(weights[features(words)].sum(axis=0, dtype=np.float64), out=sums[1:])
        out[start:end] = np.diff(sums[words.splits]) / np.maximum(1, 5 * words.counts)
    return _sigmoid(out + weights[-1])


def classify_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                     training_documents: int = TRAINING_DOCUMENTS, threshold: float = THRESHOLD) -> DataFrame:
    """Score every row's whole text from 0 to 1 for quality.

    Learns from at most ``training_documents`` labelled rows outside the held-out fold (see ``labelled_sample``).
    Returns one row per input row: ``id_col``, ``held_out``, ``score`` and ``predicted`` (1
    from ``threshold`` on). Without any label every score is one half. Null, empty and wordless texts all get
    the same score, that of the model's constant term; repeated rows get the same score each.
    """
    weights = fit(labelled_sample(docs, labels, label, training_documents, FOLDS, HELD_OUT, id_col, text_col))
    scored = score_rows(docs, lambda texts: {"score": score(texts, weights)}, "score double", id_col, text_col)
    return scored.select(id_col, (fold(F.col(id_col), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels."""
    return classify_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
