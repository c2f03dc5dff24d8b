"""Removal of passages that occur more than once in a corpus, by factoring documents against an index of all of them.

Every document is parsed into factors: stretches of its windows that hang on one anchor, the
k-gram with the least hash among those of a window. Equal windows always hang on equal anchors, so
the index of anchors, spread over the cluster by hash, tells each document in which blocks
of the corpus its factors can occur at all. Where all occurrences of an anchor have the same
surroundings, the whole factor is repeated. Where they differ, as at the ends of a repeated
passage, its windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.tables import batch_rows, written
from logrollup.llm.words import Words, mix, range_hashes, word_pieces
from logrollup.session import read_table

WINDOW = 35
#: Words of an anchor: fewer give fewer factors, more give fewer chance matches.
ANCHOR = 12
_PLACE_BITS = np.uint64(28)


def factors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The factors of some documents: first window, last window, hash of the anchor and of all the factor's words."""
    at, _ = words.windows(window)
    if not len(at):
        return (at,) * 4
    here = np.arange(len(words.hashes))
    grams = range_hashes(words.hashes, here, np.minimum(here + anchor, len(here)))
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | here.astype(np.uint64)
    width, span = 1, window - anchor + 1
    while width < span:  # the least of twice as many k-grams each time
        step = min(width, span - width)
        least = np.minimum(least, np.append(least[step:], np.full(step, 2**64 - 1, np.uint64)))
        width += step
    owner = (least[at] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)
    first = at[new]
    last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
    place = (owner[new] - first).astype(np.uint64)
    return first, last, grams[owner[new]], mix(range_hashes(words.hashes, first, last + window) + place)


def _documents_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.splits, at, side="right") - 1


def _batch(keys: pa.RecordBatch, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    row = pa.array(row)
    return pa.RecordBatch.from_pydict({"k1": keys.column(0).take(row), "k2": keys.column(1).take(row), **columns})


def _find_factors(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, words in word_pieces(batch.column(2)):
                first, last, gram, around = factors(words, window, anchor)
                document = _documents_of(words, first)
                begin = words.splits[document]
                yield _batch(batch, start + document, first=(first - begin).astype(np.int32), last=(last - begin).astype(np.int32),
                             anchor=gram.view(np.int64), around=around.view(np.int64))

    return run


def _expand(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first to its last."""
    n = last - first + 1
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)


def _lists(column: pa.Array, start: int, end: int, splits: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Values of the lists in some rows, and for each value the first word of its document."""
    part = column.slice(start, end - start)
    n = np.nan_to_num(pa.compute.list_value_length(part).to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.repeat(splits[:-1], n), part.flatten()


def _find_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in word_pieces(batch.column(3)):
                begin, spans = _lists(batch.column(4), start, end, words.splits)
                at = _expand(*(begin + spans.field(k).to_numpy() for k in (0, 1)))
                document = _documents_of(words, at)
                yield _batch(batch, start + document, at=(at - words.splits[document]).astype(np.int32),
                             window=range_hashes(words.hashes, at, at + window).view(np.int64))

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept_text = [], [], []
            for start, end, words in word_pieces(batch.column(1)):
                begin, spans = _lists(batch.column(2), start, end, words.splits)
                single, at = _lists(batch.column(3), start, end, words.splits)
                at = at.to_numpy() + single
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(cover, np.append(begin + spans.field(0).to_numpy(), at), 1)
                np.add.at(cover, np.append(begin + spans.field(1).to_numpy(), at) + window, -1)
                kept = np.cumsum(cover[:-1]) == 0
                n_words.append(words.counts)
                n_removed.append(words.counts - np.diff(np.append(0, np.cumsum(kept))[words.splits]))
                kept_text += joined(words, kept)
            numbers = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n_words, n_removed)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers), pa.array(kept_text, pa.binary()).cast(pa.string())],
                                             ["id", "n_words", "n_removed", "kept_text"])

    return run


def joined(words: Words, kept: np.ndarray) -> list[bytes]:
    """Each document's kept words, with one space between them."""
    # A word takes the byte behind it along, if the document has one, as the space; the last one's is cut off.
    spaced = words.ends < np.repeat(words.offsets[1:], words.counts)
    data = words.data.copy()
    data[words.ends[spaced]] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    change[words.starts[kept]] += 1
    change[(words.ends + spaced)[kept]] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8) > 0
    offsets = np.append(0, np.cumsum(taken))[words.offsets]
    out = data[taken].tobytes()
    return [out[a:b].rstrip(b" ") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   anchor: int = ANCHOR) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words occurring elsewhere in the corpus too.

    All occurrences go, the first included; "elsewhere" may be the same document or a repeated row. Words are
    separated by ASCII white space. Returns one row per input row: ``id_col``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the remaining words, one space apart). A null or empty text has no words.
    """
    if anchor > window:
        raise ValueError("an anchor must fit in a window")
    batch_rows(docs.sparkSession)
    ident, text = F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # Rows are told apart by 128 bits of hash; rows with the same id and text get the same result.
    source = docs.select(F.xxhash64(ident, text).alias("k1"), F.xxhash64(text, F.lit(1), ident).alias("k2"),
                         ident.alias("id"), text.alias("text"))
    key = "k1 long, k2 long"
    found = written(source.select("k1", "k2", "text").mapInArrow(
        _find_factors(window, anchor), f"{key}, first int, last int, anchor long, around long"), "factors")
    repeated = written(found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
                       .filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchors")
    span = F.struct("first", "last")
    marks = written(found.join(repeated, "anchor").groupBy("k1", "k2").agg(
        F.collect_set(F.when(~F.col("mixed"), span)).alias("whole"), F.collect_set(F.when(F.col("mixed"), span)).alias("mixed")), "marks")

    tested = written(source.join(marks.filter(F.size("mixed") > 0).select("k1", "k2", "mixed"), ["k1", "k2"]).mapInArrow(
        _find_windows(window), f"{key}, at int, window long"), "windows")
    twice = written(tested.groupBy("window").count().filter("count > 1").select("window"), "repeated-windows")
    single = tested.join(twice, "window").groupBy("k1", "k2").agg(F.collect_set("at").alias("single"))

    spans = marks.select("k1", "k2", "whole").join(single, ["k1", "k2"], "full")
    kind = source.schema["id"].dataType.simpleString()
    return (source.join(spans, ["k1", "k2"], "left").select("id", "text", "whole", "single")
            .mapInArrow(_remove(window), f"id {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the others."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
