"""Removal of documents that contain benchmark text, found with suffix arrays over the documents.

Each task indexes its documents shard by shard: a suffix array orders the word
positions by the words that follow. Every suffix of the benchmark's items is then looked
up by binary search, which gives all places where it occurs word for word.
Positions that can't begin a match, because a word within a window's length occurs nowhere
in the benchmark, are left out of the array.

The benchmark travels to the tasks in blocks of bounded size. A single block leaves the
documents where they are. With more, the matches of each block are written before the next one is
read, so that memory follows a block, and are joined to the documents by their text at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logrollup.llm.tables import batch_rows, source_row, written
from logrollup.llm.words import ALPHANUMERIC, Words, word_pieces
from logrollup.session import read_table

WINDOW = 13
#: A document is contaminated when one word in so many lies in a benchmark window.
HIT_SHARE = 20
#: Bytes of benchmark text that are looked up at a time, and of document text in one suffix array.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 2 << 20
#: Occurrences that are looked at together.
PART = 1 << 19


@dataclass
class Windows:
    """The windows of a block of benchmark items, as ranks of words in the block's vocabulary (from 1)."""

    vocabulary: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]


def _keys(ranks: np.ndarray, at: np.ndarray, length: np.ndarray, width: int, fill: int) -> np.ndarray:
    """``length`` ranks from each position, filled up to ``width``, as byte strings that sort like the ranks."""
    rows = np.full((len(at), width), fill, ">u4")
    for k in range(width):
        inside = np.flatnonzero(length > k)
        rows[inside, k] = ranks[at[inside] + k]
    return rows.view(f"S{4 * width}").ravel()


def index_items(names: list[str], texts: list[str | None], width: int) -> Windows | None:
    """All windows of the items; an item with fewer words is one window. None if there are no words."""
    pieces = [w for _, _, w in word_pieces(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True, size=1 << 62)]
    if not pieces or not len(pieces[0].hashes):
        return None
    vocabulary, ranks = np.unique(pieces[0].hashes, return_inverse=True)
    n, splits = pieces[0].counts, pieces[0].splits
    item = np.repeat(np.arange(len(n)), np.where(n > 0, np.maximum(1, n - width + 1), 0))
    at = np.arange(len(item)) - np.searchsorted(item, item) + splits[item]
    length = np.minimum(width, n[item])
    keys = [_keys(ranks + 1, at, length, width, fill) for fill in (0, 2**32 - 1)]
    return Windows(vocabulary, *keys, at, length, item, names)


def find(words: Words, windows: Windows, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every occurrence of a window in some documents: its first word there, and the window's number.

    They come in parts of whole items. Where many items share text, all their occurrences would not fit in memory.
    """
    here = np.arange(len(words.hashes))
    ranks = np.minimum(np.searchsorted(windows.vocabulary, words.hashes), len(windows.vocabulary) - 1)
    ranks = np.where(windows.vocabulary[ranks] == words.hashes, ranks + 1, 0)
    # Words from each position on that the benchmark knows, within the document.
    unknown = np.append(np.flatnonzero(ranks == 0), len(ranks))
    known = np.minimum(unknown[np.searchsorted(unknown, here)], np.repeat(words.splits[1:], words.counts)) - here
    at = np.flatnonzero(known >= windows.length.min())
    if not len(at):
        return
    suffixes = _keys(ranks, at, known[at], width, 0)
    order = np.argsort(suffixes, kind="stable")
    suffixes, at = suffixes[order], at[order]
    low, high = np.searchsorted(suffixes, windows.first, "left"), np.searchsorted(suffixes, windows.last, "right")
    n = high - low
    ends = np.append(np.flatnonzero(np.diff(windows.item)) + 1, len(n))  # of the items' windows
    found = np.append(0, np.cumsum(n))
    start = 0
    while start < len(n):
        later = ends[ends > start]
        end = int(later[max(0, int(np.searchsorted(found[later], found[start] + PART, side="right")) - 1)])
        part = n[start:end]
        window = np.repeat(np.arange(start, end), part)
        if len(window):
            yield at[np.arange(len(window)) - np.repeat(np.cumsum(part) - part, part) + low[window]], window
        start = end


def match_lengths(at: np.ndarray, window: np.ndarray, windows: Windows) -> np.ndarray:
    """For each occurrence the length of the whole verbatim match of its item that it belongs to."""
    diagonal = at - windows.at[window]
    order = np.lexsort((at, diagonal, windows.item[window]))
    a, d, i = at[order], diagonal[order], windows.item[window][order]
    new = np.ones(len(a), bool)
    new[1:] = (i[1:] != i[:-1]) | (d[1:] != d[:-1]) | (a[1:] != a[:-1] + 1)
    run = np.cumsum(new) - 1
    lengths = np.empty(len(a), np.int64)
    lengths[order] = (np.bincount(run) - 1)[run] + windows.length[window][order]
    return lengths


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps that cover the same words."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.LongType()),
])
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string())), ("longest", pa.int64())])


def _search(windows: Windows | None, width: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x or {"n_words": 0, "spans": [], "items": [], "longest": 0} for x in batch.column(1).to_pylist()]
            for x in found:
                x["spans"] = [{"start": s, "end": e} for s, e in union([(y["start"], y["end"]) for y in x["spans"]])]
            for first, _, words in word_pieces(batch.column(0), ALPHANUMERIC, lower=True, size=SHARD_BYTES):
                for i, n in enumerate(words.counts.tolist()):
                    found[first + i]["n_words"] = n
                if windows is None or not len(words.hashes):
                    continue
                for at, window in find(words, windows, width):
                    longest = match_lengths(at, window, windows)
                    document = np.searchsorted(words.splits, at, side="right") - 1
                    order = np.argsort(document, kind="stable")
                    cuts = np.flatnonzero(np.diff(document[order])) + 1
                    for group in np.split(order, cuts) if len(order) else ():
                        i = int(document[group[0]])
                        x, start = found[first + i], np.unique(at[group] - words.splits[i] + (windows.length[window[group]] << 40))
                        spans = [(int(s & (1 << 40) - 1), int((s & (1 << 40) - 1) + (s >> 40))) for s in start]
                        x["spans"] = [{"start": s, "end": e} for s, e in union(spans + [(y["start"], y["end"]) for y in x["spans"]])]
                        x["items"] = sorted({*x["items"], *(windows.names[j] for j in np.unique(windows.item[window[group]]))})
                        x["longest"] = max(x["longest"], int(longest[group].max()))
            columns = [pa.array(found, _FOUND) if k == 1 else batch.column(k) for k in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW,
                      hit_share: int = HIT_SHARE, rows: bool = False) -> DataFrame:
    """Find every run of ``width`` words that a document shares with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without ASCII case. An item with fewer words must occur whole; one without
    words, or with a null text, never does. Returns one row per input row:
    ``id_col``, ``n_words``, ``n_hit`` (words inside an occurrence), ``spans``
    (their places, in words), ``items`` (ids as sorted strings, a null id as
    "null"), ``longest`` (words of the longest match) and ``contaminated``
    (at least one word in ``hit_share`` is hit); with ``rows`` also the input row as the
    struct ``document``. Repeated rows and items count once each.
    """
    batch_rows(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col(f"`{item_col}`").cast("string"), F.lit("null")).alias("item"),
                             F.col(f"`{item_text_col}`").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    text = F.col(f"`{text_col}`").alias("_text")
    found = docs.select(text, F.lit(None).cast(FOUND).alias("_found"), F.col(f"`{id_col}`").alias(id_col),
                        *([source_row(docs)] if rows else []))

    def index(block: int) -> Windows | None:
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        return index_items([r.item for r in part], [r.text for r in part], width)

    if blocks > 1:
        bare, digest = found.select("_text", "_found"), F.sha2(F.col("_text").cast("binary"), 256)
        earlier = [written(bare.mapInArrow(_search(index(block), width), bare.schema).filter(F.size("_found.spans") > 0)
                           .groupBy(digest.alias("_digest")).agg(F.first("_found").alias("_found")), "benchmark-matches")
                   for block in range(blocks - 1)]
        merged = reduce(DataFrame.unionAll, earlier).groupBy("_digest").agg(F.struct(
            F.max("_found.n_words").alias("n_words"), F.flatten(F.collect_list("_found.spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_found.items")))).alias("items"),
            F.max("_found.longest").alias("longest")).cast(FOUND).alias("_found"))
        found = found.drop("_found").withColumn("_digest", digest).join(merged, "_digest", "left").select(*found.columns)
    found = found.mapInArrow(_search(index(blocks - 1), width), found.schema)
    n_hit = F.aggregate("_found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).select(
        id_col, "_found.n_words", "n_hit", "_found.spans", "_found.items", "_found.longest",
        ((F.col("n_hit") > 0) & (hit_share * F.col("n_hit") >= F.col("_found.n_words"))).alias("contaminated"),
        *(["document"] if rows else []))


def match_digests(matches: DataFrame) -> DataFrame:
    """Replace the lists of spans and items by the number of items and a digest of their ids."""
    ids = F.array_join("items", ",")
    return matches.select(*[c for c in matches.columns if c not in ("spans", "items", "longest", "contaminated")],
                          F.size("items").cast("long").alias("n_items"),
                          F.sha2(ids.cast("binary"), 256).alias("items_sha256"), "contaminated", "longest")


def find_benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and whether that contaminates it."""
    return match_digests(benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")))
