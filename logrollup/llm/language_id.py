"""Language identification with character models of each language.

For every language an interpolated Kneser-Ney model of character n-grams is trained;
its probabilities lie in arrays sorted by the hash of their n-gram. A text gets the language whose
model needs the fewest bits a character. Texts that even the best model predicts worse than
nearly all texts of its own language are marked as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.tables import fold, score_rows
from logrollup.llm.words import pieces
from logrollup.session import read_table

#: Labelled documents a language that its model learns from, and one in how many of them calibrates the rejection.
TRAINING_DOCUMENTS = 1_000
TRAINING_BYTES = 16 << 20
CALIBRATION = 5
FOLDS, HELD_OUT = 4, 2
ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
#: Share of a language's own texts that count as unsure, and characters decoded at a time.
REJECTED = 0.01

_SPACE, _BITS = 32, 16


#: The letter that stands for each code point, filled in as they occur; 0 is unset.
_LETTERS = np.zeros(0x110000, np.uint32)


def _lower(points: np.ndarray) -> np.ndarray:
    """Lower-case letters; anything else as a space."""
    letters = _LETTERS[points]
    if not letters.all():
        for p in np.unique(points[letters == 0]).tolist():
            _LETTERS[p] = ord(c.lower()[0]) if (c := chr(p)).isalpha() else _SPACE
        letters = _LETTERS[points]
    return letters


def characters(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of documents as lower-case letters, each document after a space: first, end, letters, offsets."""
    for first, end, data, offsets in pieces(texts):
        begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
        splits = begins[offsets]
        letters = np.insert(_lower(points), splits[:-1], _SPACE)
        splits = splits + np.arange(len(splits))
        # Runs of spaces count as one.
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
        keep[splits[:-1]] = True
        yield first, end, letters[keep], np.append(0, np.cumsum(keep))[splits]


def ngrams(letters: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The n-gram that ends at each letter as one number; a document is preceded by spaces."""
    codes = np.minimum(letters, (1 << _BITS) - 1).astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = codes.copy()
    for back in range(1, n):
        before = np.zeros_like(codes)
        before[back:] = codes[:-back]
        before[place < back] = _SPACE
        out |= before << np.uint64(_BITS * back)
    return out


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Models:
    """Kneser-Ney models of several languages over common n-grams.

    For each order, ``keys`` are the n-grams, sorted, and ``probabilities`` has a row for each and a
    column for each language. ``contexts`` and ``backoffs`` do the same for the weight of the next
    lower order after a context. ``limits`` are the bits a character beyond which a text is unsure.
    """

    languages: list[str]
    keys: list[np.ndarray]
    probabilities: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    limits: np.ndarray

    def probability(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Probability in every language of each n-gram's last letter after the others."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), 1.0 / (1 << _BITS), np.float32)
        at, known = _lookup(self.keys[order - 1], grams)
        out = self.probabilities[order - 1][at]
        rest = np.flatnonzero(~known)
        if len(rest):
            at, known = _lookup(self.contexts[order - 1], grams[rest] >> np.uint64(_BITS))
            weight = np.where(known[:, None], self.backoffs[order - 1][at], np.float32(1))
            shorter = grams[rest] & np.uint64((1 << _BITS * (order - 1)) - 1)
            out[rest] = weight * self.probability(shorter, order - 1)
        return out

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean bits a letter of each text in each language, and the texts' numbers of letters."""
        bits, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for first, end, letters, offsets in characters(texts):
            logs = np.log2(self.probability(ngrams(letters, offsets, ORDER), ORDER))
            for k in range(len(self.languages)):
                sums = np.append(0.0, np.cumsum(logs[:, k], dtype=np.float64))
                bits[first:end, k] = -np.diff(sums[offsets]) / np.maximum(1, np.diff(offsets))
            n[first:end] = np.diff(np.append(0, np.cumsum(letters != _SPACE))[offsets])
        return bits, n


def train(samples: dict[str, pa.Array]) -> Models:
    """Train a model on each language's texts."""
    languages = sorted(samples)
    counts: list[dict[int, tuple[np.ndarray, np.ndarray]]] = []
    for language in languages:
        grams = [ngrams(letters, offsets, ORDER) for _, _, letters, offsets in characters(samples[language])]
        own = {ORDER: np.unique(np.concatenate(grams or [np.zeros(1, np.uint64)]), return_counts=True)}
        for n in range(ORDER - 1, 0, -1):  # lower orders count the different letters that precede
            own[n] = np.unique(own[n + 1][0] & np.uint64((1 << _BITS * n) - 1), return_counts=True)
        counts.append(own)
    models = Models(languages, [], [], [], [], np.full(len(languages), np.inf))
    for n in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([own[n][0] for own in counts]))
        contexts = np.unique(keys >> np.uint64(_BITS))
        of_key = np.searchsorted(contexts, keys >> np.uint64(_BITS))
        discounted = np.zeros((len(keys), len(languages)), np.float32)
        backoffs = np.ones((len(contexts), len(languages)), np.float32)
        for k, own in enumerate(counts):
            grams, count = own[n]
            at = np.searchsorted(keys, grams)
            total = np.bincount(of_key[at], count, len(contexts))
            kinds = np.bincount(of_key[at], minlength=len(contexts))
            discounted[at, k] = (count - DISCOUNT) / total[of_key[at]]
            backoffs[:, k] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = models.probability(keys & np.uint64((1 << _BITS * (n - 1)) - 1), n - 1)
        models.keys.append(keys)
        models.probabilities.append((discounted + backoffs[of_key] * lower).astype(np.float32))
        models.contexts.append(contexts)
        models.backoffs.append(backoffs)
    return models


def fit(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
        training_documents: int = TRAINING_DOCUMENTS) -> Models | None:
    """Train on about ``training_documents`` rows and TRAINING_BYTES of each language at most, outside the held-out fold; None without any."""
    known = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{id_col}`").alias("_id"),
                        F.col(f"`{text_col}`").alias("text")).filter(fold(F.col("_id"), FOLDS) != HELD_OUT).dropna()
    # Rows are drawn, not ids or texts, so that copies don't come along; long texts lower the rate.
    number = F.xxhash64(F.monotonically_increasing_id(), F.lit("language"))
    known = known.withColumn("_number", number)
    number = F.col("_number")
    share = known.groupBy("lang").agg(F.count("*").alias("_n"), F.sum(F.octet_length("text")).alias("_bytes"))
    rate = F.least(F.lit(1.0), F.lit(float(training_documents)) / F.col("_n"), F.lit(float(TRAINING_BYTES)) / F.greatest(F.col("_bytes"), F.lit(1)))
    drawn = known.join(F.broadcast(share), "lang").filter(F.pmod(number, F.lit(1_000_003)) < rate * 1_000_003)
    rows = drawn.select("lang", "text").toArrow()
    if not len(rows):
        return None
    samples, checks = {}, {}
    for language in rows["lang"].unique().to_pylist():
        texts = rows["text"].filter(pa.compute.equal(rows["lang"], language)).combine_chunks()
        number = np.arange(len(texts))
        checks[language] = texts.take(pa.array(number[number % CALIBRATION == CALIBRATION - 1]))
        samples[language] = texts.take(pa.array(number[(number % CALIBRATION != CALIBRATION - 1)]))
    models = train(samples)
    for k, language in enumerate(models.languages):
        if len(checks[language]):
            models.limits[k] = np.quantile(models.bits(checks[language])[0][:, k], 1 - REJECTED)
    return models


def identifier(models: Models | None):
    """A function from a text column to languages, scores and whether they are sure."""
    def identify(texts: pa.Array) -> dict[str, list]:
        if models is None:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": [0.0] * len(texts), "sure": [False] * len(texts)}
        bits, n = models.bits(texts)
        best = bits.argmin(axis=1)
        # How far the best is ahead, as a probability; a few letters suffice to be certain.
        ahead = np.exp2(-np.minimum(50, (bits - bits.min(axis=1)[:, None]) * np.minimum(n, 20)[:, None]))
        names = np.array([*models.languages, UNKNOWN], dtype=object)[np.where(n > 0, best, len(models.languages))]
        return {"lang_pred": names.tolist(), "score": np.where(n > 0, 1 / ahead.sum(axis=1), 0.0).tolist(),
                "sure": ((n > 0) & (bits.min(axis=1) <= models.limits[best])).tolist()}

    return identify


def identify_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                       training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Predict the language of every row's whole text.

    Returns one row per input row: ``id_col``, ``held_out``, ``lang_pred`` (a language seen in
    ``lang_col``, or "und" for a text that is null or has no letter), ``score`` from 0 to 1, and
    ``sure``, which is false where the text resembles no known language. ``lang_col`` is
    only read to train, never for the row that is judged. Of languages that fit equally well the first by name is taken.
    """
    models = fit(docs, lang_col, id_col, text_col, training_documents)
    result = "lang_pred string, score double, sure boolean"
    return score_rows(docs, identifier(models), result, id_col, text_col).select(
        id_col, (fold(F.col(id_col), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "sure")


def identify_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, sf_dir, "documents"))
