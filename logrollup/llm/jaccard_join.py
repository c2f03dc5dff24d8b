"""Near duplicates: documents whose word n-grams have a Jaccard similarity of at least a threshold.

Documents are dealt into tiles by the least hashes of their n-grams, several tiles for each, so
that two similar ones meet in one almost surely (see ``TILES``). Within a tile only
sizes that can reach the threshold are compared. A bitmap of hashed n-grams then bounds the
overlap from above: bits set in one and not in the other are n-grams not shared.
What passes is decided by intersecting the sorted n-grams themselves.

No tile is expanded into all its pairs. First, every member is compared with the tile's least
one. Only where the links found leave a tile in several components are members of
different components compared, in blocks, the likeliest pairs first, until none is left open.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.components import connected_components, join_components
from logrollup.llm.tables import batch_rows, source_row, written
from logrollup.llm.words import Words, mix, word_pieces
from logrollup.session import read_table

SHINGLE = 5
#: Percent of common n-grams from which documents are linked.
SIMILARITY = 80
#: Tiles of a document, and least hashes that name one. Two documents with a similarity of 0.8 miss
#: each other in all of 24 tiles with a probability of (1 - 0.8^3)^24 = 3e-8.
TILES, MINIMA = 24, 3
BITMAP_BITS = 2048
#: Members of a tile that are compared at a time, and rows with two sets that a task holds at a time.
BLOCK, PAIR_ROWS = 2048, 256
#: Partners in other components that a member is compared with at first.
FIRST_PAIRS = 2

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(1, 2**32, (TILES, MINIMA), dtype=np.uint32) | np.uint32(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's different n-grams, sorted, and their offsets; a shorter text is one n-gram."""
    at, grams = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    document = np.append(np.searchsorted(words.splits, at, side="right") - 1, short)
    whole = [words.hashes[words.splits[i] : words.splits[i + 1]] for i in short]
    grams = np.append(grams, np.array([_sequence(w) for w in whole], np.uint64))
    order = np.lexsort((grams, document))
    grams, document = grams[order], document[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    return grams[new], np.searchsorted(document[new], np.arange(len(words.counts) + 1))


def _sequence(hashes: np.ndarray) -> int:
    value = np.full(1, len(hashes), np.uint64)
    for h in hashes:
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + h)
    return int(value[0])


def tiles(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Names of the tiles of each non-empty set, one row for each."""
    small = (grams >> np.uint64(32)).astype(np.uint32)
    names = np.empty((len(offsets) - 1, TILES), np.uint64)
    for k in range(TILES):
        name = np.full(len(names), k, np.uint64)
        for factor in _FACTORS[k]:
            name = mix(name * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(small * factor, offsets[:-1]))
        names[:, k] = name
    return names


def _describe(size: int):
    """Number of n-grams, a digest of the set, and tiles of each text; a text without words has no digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in word_pieces(batch.column(3), lower=True):
                grams, offsets = shingle_sets(words, size)
                n = np.diff(offsets)
                filled = np.flatnonzero(n)
                node, named = np.zeros(len(n), np.int64), np.zeros((len(n), TILES), np.int64)
                if len(filled):
                    own = np.append(offsets[:-1][filled], len(grams))
                    node[filled] = mix(np.add.reduceat(mix(grams), own[:-1])).view(np.int64)
                    named[filled] = tiles(grams, own).view(np.int64)
                names = pa.FixedSizeListArray.from_arrays(pa.array(named.ravel()), TILES).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(start, end - start) for k in range(3)), pa.array(n.astype(np.int64)),
                     pa.array(node, mask=n == 0), names], ["k1", "k2", "id", "n", "node", "tiles"])

    return run


def bitmap(grams: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_BITS, np.uint8)
    bits[(grams % np.uint64(BITMAP_BITS)).astype(np.int64)] = 1
    return np.packbits(bits)


def _collect_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in word_pieces(batch.column(1), lower=True):
                grams, offsets = shingle_sets(words, size)
                sets = [grams[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([bitmap(s).tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "n", "bits", "grams"])

    return run


def _enough(common, n_a, n_b, percent: int):
    """Whether so many common n-grams reach the similarity."""
    return 100 * common >= percent * (n_a + n_b - common)


def most_common(bits: np.ndarray, n: int, others: np.ndarray, n_others: np.ndarray) -> np.ndarray:
    """Upper bounds of the n-grams that one set has in common with others, from their bitmaps."""
    alone = np.bitwise_count(bits & ~others).sum(axis=-1, dtype=np.int64)
    theirs = np.bitwise_count(others & ~bits).sum(axis=-1, dtype=np.int64)
    return np.minimum(n - alone, n_others - theirs)


def _intersect(percent: int):
    """Keep pairs that are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a_bits, b_bits, a, b in zip(*(batch.column(k) for k in range(2, 6)), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                bound = most_common(*(x for bits, s in ((a_bits, a), (b_bits, b)) for x in (np.frombuffer(bits.as_buffer(), np.uint64), len(s))))
                similar = _enough(bound, len(a), len(b), percent)
                if similar:
                    small, large = (a, b) if len(a) <= len(b) else (b, a)
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    similar = _enough(int((large[at] == small).sum()), len(a), len(b), percent)
                keep.append(bool(similar))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


@contextmanager
def _rows_a_batch(spark: SparkSession, rows: int):
    """Hand tasks fewer rows at a time while a step runs whose rows are large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of some candidate pairs ``a``, ``b`` that are links."""
    side = [sets.select(F.col("node").alias(x), F.col("bits").alias(f"{x}_bits"), F.col("grams").alias(f"{x}_grams")) for x in "ab"]
    both = pairs.join(side[1], "b").join(side[0], "a").select("a", "b", "a_bits", "b_bits", "a_grams", "b_grams")
    with _rows_a_batch(pairs.sparkSession, PAIR_ROWS):
        return written(both.mapInArrow(_intersect(percent), "a long, b long"), "similar")


def _across(percent: int, most: int):
    """The likeliest candidate pairs between components of one block of a tile, by size and bitmap.

    Each member names ``most`` at a time; ``more`` tells whether it has others.
    """
    def run(table: pa.Table) -> pa.Table:
        node, component, n = (table[c].to_numpy() for c in ("node", "component", "n"))
        left = table["left"].to_numpy()
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(node), -1)
        right = np.flatnonzero(~left)
        a, b, more = [], [], []
        for i in np.flatnonzero(left):
            others = right[(component[right] != component[i]) & _enough(np.minimum(n[right], n[i]), n[right], n[i], percent)]
            common = most_common(bits[i], n[i], bits[others], n[others])
            chosen = np.flatnonzero(_enough(common, n[i], n[others], percent))
            more.append(np.full(min(most, len(chosen)), len(chosen) > most))
            if len(chosen) > most:
                chosen = chosen[np.argpartition(-common[chosen] / (n[i] + n[others[chosen]]), most)[:most]]
            a.append(np.maximum(node[i], node[others[chosen]]))
            b.append(np.minimum(node[i], node[others[chosen]]))
        empty = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or empty), "b": np.concatenate(b or empty), "more": np.concatenate(more or [np.zeros(0, bool)])})

    return run


def _open_pairs(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Candidate pairs of tiles whose members aren't all in one component yet.

    Members outside a tile's largest component are compared with all others, in blocks of bounded size.
    """
    known = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = written(known.groupBy("tile", "component").agg(F.count("*").alias("size")), "tile-components")
    open_tiles = (sizes.groupBy("tile").agg(F.count("*").alias("parts"), F.sum("size").alias("all"), F.max(F.struct("size", "component")).alias("main"))
                  .filter("parts > 1").select("tile", F.col("main.component").alias("main"),
                                              F.ceil((F.col("all") - F.col("main.size")) / BLOCK).cast("int").alias("lefts"),
                                              F.ceil(F.col("all") / BLOCK).cast("int").alias("rights")))
    rows = known.join(open_tiles, "tile")
    def blocks(own: str, other: str, left: bool) -> DataFrame:
        of_own = F.pmod(F.xxhash64("node"), F.col(own)).cast("int")
        of_other = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.filter(F.col("component") != F.col("main") if left else F.lit(True)).withColumn("_other", of_other).select(
            "tile", "node", "component", F.lit(left).alias("left"), (of_own if left else F.col("_other")).alias("i"),
            (F.col("_other") if left else of_own).alias("j"))
    dealt = blocks("lefts", "rights", True).unionByName(blocks("rights", "lefts", False))
    return (dealt.join(sets.select("node", "n", "bits"), "node").groupBy("tile", "i", "j")
            .applyInArrow(_across(percent, most), "a long, b long, more boolean").groupBy("a", "b").agg(F.max("more").alias("more")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    percent: int = SIMILARITY, rows: bool = False) -> DataFrame:
    """Link documents with at least ``percent`` percent of their word n-grams in common.

    Words are separated by ASCII white space and compared without ASCII case. A text with fewer
    than ``shingle`` words is one n-gram; one without words, or null, is linked with nothing. Returns one
    row per input row: ``id_col``, ``n_shingles``, ``component_id``, the least id among all
    documents that links lead to, itself included, and ``kept``, true for one document of each
    component; with ``rows`` also the input row as the struct ``document``. Repeated rows share
    their component and are kept or dropped together.
    """
    batch_rows(docs.sparkSession)
    ident, text = F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    source = docs.select(F.xxhash64(ident, text).alias("k1"), F.xxhash64(text, F.lit(1), ident).alias("k2"),
                         ident.alias("id"), text.alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = written(source.mapInArrow(
        _describe(shingle), f"k1 long, k2 long, id {kind}, n long, node long, tiles array<long>"), "shingles")

    # Documents with the same n-grams are one node from here on, and their least row stands for them.
    first_row = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "k1", "k2", "n", "tiles")).alias("row")
    nodes = written(described.filter("node is not null").groupBy("node").agg(first_row), "nodes")
    placed = nodes.select("node", F.explode("row.tiles").alias("tile"))
    shared = placed.groupBy("tile").agg(F.count("*").alias("_n"), F.min("node").alias("least")).filter("_n > 1").select("tile", "least")
    members = written(placed.join(shared, "tile"), "tiles")

    wanted = members.select("node").distinct().join(nodes, "node").select("node", "row.k1", "row.k2")
    texts = source.join(wanted, ["k1", "k2"]).groupBy("node").agg(F.first("text").alias("text"))
    sets = written(texts.mapInArrow(_collect_sets(shingle), "node long, n long, bits binary, grams binary"), "sets")

    to_least = members.filter("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()
    components = connected_components(_similar(to_least, sets, percent))
    # A few links for each member join most components; only pairs that are still open then are looked at further.
    most, more = FIRST_PAIRS, True
    while more:
        pairs = written(_open_pairs(members.select("tile", "node"), components, sets, percent, most), "open-pairs")
        components = join_components(components, _similar(pairs.select("a", "b"), sets, percent))
        most, more = 64 * most, not pairs.filter("more").isEmpty()

    placed = (nodes.select("node", F.struct("row.no_id", "row.id", "row.k1", "row.k2").alias("row"))
              .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    groups = placed.groupBy("component").agg(F.min("row").alias("first"))
    of_node = placed.join(groups, "component").select("node", "first")
    found = described.drop("tiles").join(of_node, "node", "left").select(
        "k1", "k2", F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (F.col("node").isNull() | ((F.col("k1") == F.col("first.k1")) & (F.col("k2") == F.col("first.k2")))).alias("kept"))
    if not rows:
        return found.drop("k1", "k2")
    whole = docs.select(F.xxhash64(ident, text).alias("k1"), F.xxhash64(text, F.lit(1), ident).alias("k2"), source_row(docs))
    return whole.join(found.distinct(), ["k1", "k2"]).drop("k1", "k2")


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
