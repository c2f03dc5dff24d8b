"""Log-probabilities of whole texts under a log-bilinear language model.

The model predicts each word's class from the classes of the words before it: position weights
and class vectors give a context vector, whose products with all output vectors are normalised.
It is trained in numpy with noise-contrastive estimation, on every partition of the
documents at once, and the partitions' parameters are averaged between passes. The most frequent
words and the end of text are classes of their own; the others fall into classes by their ending, within
which their counts over all training documents decide.

Counts of the most frequent words travel to the tasks; those of all others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.tables import batch_rows, fold, written
from logrollup.llm.words import Words, mix, word_pieces
from logrollup.session import read_table

FOLDS, HELD_OUT = 7, 2
#: Classes of single words (the end of text is the first) and of word endings.
OWN_CLASSES, ENDINGS = 192, 64
CLASSES = OWN_CLASSES + ENDINGS
END = 0
#: Words before a word that predict it, and length of the vectors.
CONTEXT, WIDTH = 4, 24
#: Words whose counts each task holds.
FREQUENT = 200_000
#: Passes over the training documents, and documents' words in one step.
PASSES, STEP = 2, 256
NOISE, RATE = 32, 0.15


def endings(words: Words) -> np.ndarray:
    """Class of each word by its last two bytes."""
    last = words.data[words.ends - 1] | np.uint8(0x20)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2] | np.uint8(0x20), 0)
    return (mix(last.astype(np.uint64) << np.uint64(8) | before.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their endings and counts, summed within each batch."""
    for batch in batches:
        seen, kinds = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
        for _, _, words in word_pieces(batch.column(0), lower=True):
            seen.append(words.hashes)
            kinds.append(endings(words))
        word, first, n = np.unique(np.concatenate(seen), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "ending": np.concatenate(kinds)[first], "n": n})


@dataclass
class Vocabulary:
    """Counts of the most frequent words, sorted by hash, and totals over all of them.

    ``rest`` holds for each ending the sum of count plus one over words without a class of their own, plus one for unseen ones.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    documents: int
    tokens: int
    size: int
    rest: np.ndarray
    share: np.ndarray

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's class, and its count or -1 if it isn't among the frequent ones."""
        kinds = OWN_CLASSES + endings(words)
        if not len(self.words):
            return kinds, np.full(len(kinds), -1)
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        known = self.words[at] == words.hashes
        own = known & (self.classes[at] >= 0)
        return np.where(own, self.classes[at], kinds), np.where(known, self.counts[at], -1)


def count_words(training: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Count the words of all training texts; returns the table of counts and what tasks need of it."""
    counts = written(training.select("text").mapInArrow(_count, "word long, ending int, n long").groupBy("word")
                     .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    documents = training.count()
    # How many words have each count tells from which count on FREQUENT words remain.
    histogram = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.col("n").desc()).toArrow()
    number, words = histogram["n"].to_numpy(), histogram["words"].to_numpy()
    within = number[np.cumsum(words) <= FREQUENT]
    frequent = counts.filter(F.col("n") >= int(within.min() if len(within) else 2**62)).toArrow()
    word, n, ending = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy(), frequent["ending"].to_numpy()
    order = np.argsort(word)
    word, n, ending = word[order], n[order], ending[order]
    top = np.lexsort((word, -n))[: OWN_CLASSES - 1]
    classes = np.full(len(word), -1)
    classes[top] = 1 + np.arange(len(top))
    rest = np.ones(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        rest[row.ending] += row.n
    np.subtract.at(rest, ending[top], n[top] + 1)
    share = np.concatenate([[documents + 1], n[top] + 1, np.ones(OWN_CLASSES - 1 - len(top)), rest])
    return counts, Vocabulary(word, n, classes, documents, int((number * words).sum()) + documents, int(words.sum()) + (documents > 0),
                              rest, share / share.sum())


@dataclass
class Network:
    """Vectors of context classes, weights of their positions, output vectors and biases."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    SIZES = ((CLASSES, WIDTH), (CONTEXT, WIDTH), (CLASSES, WIDTH), (CLASSES,))

    @classmethod
    def fresh(cls, share: np.ndarray) -> Network:
        rng = np.random.default_rng(1)
        inputs, outputs = (rng.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for _ in range(2))
        return cls(inputs, np.ones((CONTEXT, WIDTH), np.float32), outputs, np.log(share).astype(np.float32))

    @classmethod
    def unpack(cls, values: np.ndarray) -> Network:
        parts = np.split(values.astype(np.float32), np.cumsum([math.prod(s) for s in cls.SIZES])[:-1])
        return cls(*(p.reshape(s) for p, s in zip(parts, cls.SIZES, strict=True)))

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.positions, self.outputs, self.biases]

    def log_probabilities(self, context: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Normalised natural log-probability of each target class after its context."""
        tables = self.inputs[None] * self.positions[:, None]
        out = np.empty(len(targets), np.float32)
        for at in range(0, len(targets), 4096):
            part, target = context[at : at + 4096], targets[at : at + 4096]
            vectors = tables[0][part[:, 0]]
            for k in range(1, CONTEXT):
                vectors += tables[k][part[:, k]]
            logits = vectors @ self.outputs.T
            logits += self.biases
            logits -= logits.max(axis=1, keepdims=True)
            chosen = logits[np.arange(len(target)), target]
            out[at : at + 4096] = chosen - np.log(np.exp(logits, out=logits).sum(axis=1))
        return out


def class_sums(classes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each class."""
    cells = (classes[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(cells, vectors.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH).astype(np.float32)


def train(network: Network, share: np.ndarray, context: np.ndarray, targets: np.ndarray, sums: list[np.ndarray],
          rng: np.random.Generator) -> None:
    """Improve the network in place by telling each target from random classes; ``sums`` are squared gradients so far."""
    noise_log, steps = np.log(NOISE * share).astype(np.float32), np.cumsum(share)
    for at in range(0, len(targets), STEP):
        before, target = context[at : at + STEP], targets[at : at + STEP]
        noise = (steps / steps[-1]).searchsorted(rng.random(NOISE), "right")
        known, wanted, other = network.inputs.take(before, 0), network.outputs.take(target, 0), network.outputs.take(noise, 0)
        offsets = network.biases - noise_log
        vectors = np.einsum("nkw,kw->nw", known, network.positions)
        real = np.einsum("nw,nw->n", vectors, wanted) + offsets[target]
        false = vectors @ other.T + offsets[noise]
        pull = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        push = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        back = pull[:, None] * wanted + push @ other
        gradients = [
            class_sums(before.ravel(), np.einsum("nw,kw->nkw", back, network.positions).reshape(-1, WIDTH)),
            np.einsum("nw,nkw->kw", back, known),
            class_sums(np.concatenate([target, noise]), np.concatenate([pull[:, None] * vectors, push.T @ vectors])),
            np.bincount(target, pull, CLASSES) + np.bincount(noise, push.sum(axis=0), CLASSES),
        ]
        for values, total, gradient in zip(network.parts(), sums, gradients, strict=True):
            gradient /= len(target)
            total += gradient * gradient
            values += RATE * gradient / np.sqrt(total + 1e-8)


def sequences(classes: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and target classes of every word and of the end of each document, before which only ends count."""
    targets = np.insert(classes, splits[1:], END)
    starts = splits[:-1] + np.arange(len(splits) - 1)
    place = np.arange(len(targets)) - np.repeat(starts, np.diff(splits) + 1)
    context = np.full((len(targets), CONTEXT), END)
    for k in range(CONTEXT):
        context[k + 1 :, k] = np.where(place[k + 1 :] > k, targets[: max(0, len(targets) - k - 1)], END)
    return context, targets


def fit(training: DataFrame, vocabulary: Vocabulary) -> Network:
    """Train on all training documents, wherever they lie."""
    texts = training.select("text")
    network = Network.fresh(vocabulary.share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*(p.copy() for p in network.parts()))
        sums, rng, seen = [np.zeros_like(p) for p in own.parts()], np.random.default_rng(2), 0
        for batch in batches:
            for _, _, words in word_pieces(batch.column(0), lower=True):
                context, targets = sequences(vocabulary.look_up(words)[0], words.splits)
                train(own, vocabulary.share, context, targets, sums, rng)
                seen += len(targets)
        if seen:
            values = np.concatenate([p.ravel() for p in own.parts()]).astype(np.float64)
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(values)), "value": values * seen, "seen": np.full(len(values), float(seen))})

    for _ in range(PASSES):
        means = (texts.mapInArrow(run, "at long, value double, seen double").groupBy("at")
                 .agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow())
        if not len(means):
            break
        network = Network.unpack(means["value"].to_numpy()[np.argsort(means["at"].to_numpy())])
    return network


def _score(vocabulary: Vocabulary, network: Network):
    """What is known of each text without the counts of rare words, and those words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in word_pieces(batch.column(1), lower=True):
                classes, counts = vocabulary.look_up(words)
                context, targets = sequences(classes, words.splits)
                ends = words.splits + np.arange(len(words.splits))
                total = lambda values, at: np.diff(np.append(0.0, np.cumsum(values, dtype=np.float64))[at])
                known, own = counts >= 0, classes < OWN_CLASSES
                logs = np.log10(np.where(known, counts, 0) + 1.0)
                within = np.where(own, 0.0, logs - np.log10(vocabulary.rest)[np.maximum(classes - OWN_CLASSES, 0)])
                rare = np.append(0, np.cumsum(~known))[words.splits].astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).slice(start, end - start), "n_tokens": words.counts + 1,
                    "n_known": total(known, words.splits).astype(np.int64), "logs": total(logs, words.splits),
                    "model": total(network.log_probabilities(context, targets), ends) / math.log(10) + total(within, words.splits),
                    "rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(words.hashes[~known].view(np.int64)))})

    return run


def score_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row's whole text by its log-probability, learning from documents outside the held-out fold.

    Tokens are the words between ASCII white space, compared without ASCII case, and the end of the text, so
    that a null or empty text has one token. Returns one row per input row: ``id_col``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``, ``base_score`` (log10 of the
    text's probability by smoothed word counts) and ``score`` (the same by the model).
    """
    batch_rows(docs.sparkSession, 10_000)  # words are counted within each batch first, so larger ones send less
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    training = source.filter(fold(F.col("id"), FOLDS) != HELD_OUT)
    counts, vocabulary = count_words(training)
    network = fit(training, vocabulary)

    kind = source.schema["id"].dataType.simpleString()
    scored = written(source.mapInArrow(
        _score(vocabulary, network), f"id {kind}, n_tokens long, n_known long, logs double, model double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + math.log10(vocabulary.documents + 1)
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), (fold(F.col("id"), FOLDS) == HELD_OUT).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(vocabulary.documents > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.size + 1)).alias("base_score"),
        (F.col("model") + F.coalesce("rare_logs", F.lit(0.0))).alias("score"))


def score_document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document."""
    return score_likelihood(read_table(spark, sf_dir, "documents"))
