"""Near duplicates of embeddings: vectors of one label whose cosine reaches a threshold.

Spherical k-means deals the distinct vectors into cells. Vectors near a cell's centre, within half the
linking angle, are its core: any two of them are linked, so a core needs no comparisons, and a large group of near copies costs no
more than its size. Everything else is compared by blocked matrix products within cells. A
vector also visits every other cell that can hold a partner by the triangle inequality, so no link is lost at cell borders.

Blocks report how many partners each vector has and one link towards the least vector that links there lead to,
never all pairs. Components are then put together from those links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.components import connected_components
from logrollup.llm.tables import batch_rows, shuffle_partitions, written
from logrollup.llm.vectors import hash_pair, lists, matrix, with_usable_vectors
from logrollup.session import read_table

COSINE = 0.93
#: Distinct vectors for each cell, most cells, and vectors for each cell in the sample that the cells are fitted on.
CELL_ROWS, MAX_CELLS, SAMPLE_ROWS = 4096, 1024, 32
ROUNDS = 8
#: Rows on either side of a block, as a share of what the cluster's tasks would get each, within bounds.
MIN_BLOCK, MAX_BLOCK = 256, 4096
#: Slack for rounding: bounds are widened by so much, and cores narrowed.
SLACK = 1e-9


def unit(rows: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; first by their largest entry, so that squares neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(sample: np.ndarray, cells: int, apart: float, rounds: int = ROUNDS) -> np.ndarray:
    """Unit centres of ``sample``, the heaviest first, none closer to a heavier one than the angle ``apart``."""
    rng = np.random.default_rng(11)
    centres = sample[np.sort(rng.permutation(len(sample))[:cells])]
    for last in range(rounds, 0, -1):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        weights = np.bincount(nearest, minlength=len(centres))
        length = np.linalg.norm(sums, axis=1)
        used = length > SLACK
        centres, weights = sums[used] / length[used, None], weights[used]
        if last <= 2:  # a tight group that drew several centres keeps one, so that it falls into one core
            kept: list[int] = []
            for i in np.argsort(-weights, kind="stable"):
                if not kept or (centres[kept] @ centres[i]).max() < math.cos(apart):
                    kept.append(i)
            centres = centres[kept]
    return centres


def _fit(vectors: DataFrame, cells: int, apart: float) -> np.ndarray:
    """Fit the centres on a sample of at most SAMPLE_ROWS vectors a cell, drawn by hash, in one task."""
    sample = vectors.select("k1", "vector").orderBy("k1").limit(SAMPLE_ROWS * cells).repartition(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = [matrix(b.column(1)) for b in batches if b.num_rows]
        if drawn:
            yield pa.RecordBatch.from_arrays([lists(spherical_kmeans(unit(np.concatenate(drawn)), cells, apart))], ["centre"])

    return np.array([r.centre for r in sample.mapInArrow(run, "centre array<double>").collect()])


def _place(centres: np.ndarray, angle: float):
    """Each vector's home and the other parts of cells that may hold partners.

    Part 2c is the core of cell c and 2c + 1 its rim. Two parts are compared once: rims visit
    cores, and parts of one kind visit those of lower cells.
    """
    core, near_core = math.cos(angle / 2) + SLACK, math.cos(min(math.pi, 1.5 * angle)) - SLACK
    # Seen from the border between two cells, partners are no farther apart than the linking chord.
    reach = 2 * math.sin(angle / 2) * np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit(matrix(batch.column(batch.schema.get_field_index("vector")))) @ centres.T
            home = near.argmax(axis=1)
            own = near[np.arange(len(home)), home]
            in_core = own >= core
            cell = np.arange(len(centres))
            lower = cell < home[:, None]
            cores = (near >= near_core) & (lower | ~in_core[:, None])
            rims = ~in_core[:, None] & lower & (own[:, None] - near <= reach[home])
            parts = np.stack([cores, rims], axis=2).reshape(len(home), -1)
            row, part = np.nonzero(parts)
            offsets = np.searchsorted(row, np.arange(len(home) + 1)).astype(np.int32)
            visits = pa.ListArray.from_arrays(pa.array(offsets), pa.array(part.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((2 * home + ~in_core).astype(np.int32)), visits], [*batch.schema.names, "home", "visits"])

    return run


def least_reached(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For nodes ``left`` and ``right``, joined where ``linked``, the least node that each one's links lead to."""
    least_left, least_right = left.copy(), right.copy()
    open_left = linked.any(axis=1)
    open_right = np.ones(len(right), bool)
    while open_left.any():
        ours = np.zeros(len(left), bool)
        ours[open_left.argmax()] = True
        front, theirs = ours.copy(), np.zeros(len(right), bool)
        while front.any():  # each row and each column is looked at once
            new = linked[front].any(axis=0) & open_right
            open_left &= ~front
            open_right &= ~new
            theirs |= new
            front = linked[:, new].any(axis=1) & open_left
            ours |= front
        least = min(left[ours].min(), right[theirs].min())
        least_left[ours], least_right[theirs] = least, least
    return least_left, least_right


def _compare(cosine: float):
    """Partners of each vector within one block, weighted by copies, and the least vector that they lead to."""
    def run(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        is_left, at_home = (table[c].to_numpy(zero_copy_only=False) for c in ("is_left", "at_home"))
        rows = unit(matrix(table["vector"]))
        left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        linked = rows[left] @ rows[right].T >= cosine
        linked &= node[left][:, None] != node[right]
        found = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        left, right, linked = left[found[0]], right[found[1]], linked[np.ix_(*found)]
        least = least_reached(linked, node[left], node[right])
        # Pairs of two members of the cell come up twice, once from either side; a visitor's pairs come up once.
        visitor = ~at_home[left]
        return pa.table({"node": np.append(node[left], node[right]),
                         "links": np.append(linked @ copies[right], copies[left][visitor] @ linked[visitor]).astype(np.int64),
                         "least": np.append(*least)})

    return run


def _blocks(placed: DataFrame) -> DataFrame:
    """Deal the members and visitors of each label's cells into blocks: each left row meets each right row in one of them."""
    base = ["label", "node", "copies", "vector"]
    members = placed.select(*base, F.col("home").alias("part"), F.lit(True).alias("at_home"))
    visitors = placed.select(*base, F.explode("visits").alias("part"), F.lit(False).alias("at_home"))
    rows = members.unionByName(visitors)
    is_rim = F.col("part") % 2 == 1
    sizes = rows.groupBy("label", "part").agg(
        F.count_if("at_home").alias("rights"), F.count_if(~F.col("at_home") | is_rim).alias("lefts"))
    sizes = written(sizes.filter("lefts > 0 and rights > 0"), "cell-sizes")
    dealt = sizes.agg(F.sum(F.col("lefts") + F.col("rights"))).first()[0] or 0
    block = min(MAX_BLOCK, max(MIN_BLOCK, dealt // (4 * shuffle_partitions(placed.sparkSession))))
    count = lambda c: F.ceil(F.col(c) / block).cast("int").alias(c)
    rows = rows.join(sizes.select("label", "part", count("lefts"), count("rights")), ["label", "part"])

    def side(chosen, own: str, other: str, is_left: bool) -> DataFrame:
        slot = F.pmod(F.xxhash64("node"), F.col(own)).cast("int")
        return (rows.filter(chosen).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select(*base, "part", "at_home", F.lit(is_left).alias("is_left"),
                        (slot if is_left else F.col("_other")).alias("i"), (F.col("_other") if is_left else slot).alias("j")))

    return side(~F.col("at_home") | is_rim, "lefts", "rights", True).unionByName(side(F.col("at_home"), "rights", "lefts", False))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           cosine: float = COSINE) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``cosine`` (above 0).

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked directly), ``component_id`` (least id that
    links lead to, itself included) and ``kept`` (whether that id is its own, so one row of each group stays). Rows
    with a null label, a zero vector or one that isn't usable (see ``with_usable_vectors``) are linked with nothing. Equal vectors
    are linked like others. Null ids are never the least unless alone; rows with the same id are kept or dropped together.
    """
    if not 0 < cosine < 1:
        raise ValueError("cosine must lie between 0 and 1")
    spark = vectors.sparkSession
    batch_rows(spark, 4096)
    source = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").alias("embedding"))
    compared = F.col("label").isNotNull() & F.exists("_vector", lambda x: x != 0)
    rows = with_usable_vectors(source, "embedding").select("id", "label", F.when(compared, F.col("_vector")).alias("vector"))
    alone = rows.filter("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    keyed = rows.filter("vector is not null").select("*", *hash_pair("vector"))
    distinct = keyed.groupBy("label", "vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("id"), F.first("k1").alias("k1"), F.first("k2").alias("k2"))
    nodes = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    angle = math.acos(cosine)
    cells = min(MAX_CELLS, max(16, math.ceil(nodes.count() / CELL_ROWS)))
    centres = _fit(nodes, cells, angle / 2)
    found = nodes.select("node", F.col("copies").alias("links"), F.lit(None).cast("long").alias("least"))
    if len(centres):
        kept = nodes.select("label", "node", "copies", "vector")
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
        placed = written(kept.mapInArrow(_place(centres, angle), f"{types}, home int, visits array<int>"), "cells")
        cores = placed.filter("home % 2 = 0")
        whole = cores.groupBy("label", "home").agg(F.sum("copies").alias("links"), F.min("node").alias("least"))
        in_core = cores.select("label", "home", "node", "copies").join(whole, ["label", "home"]).select(
            "node", (F.col("links") - F.col("copies")).alias("links"), "least")
        compared = _blocks(placed).groupBy("label", "part", "i", "j").applyInArrow(_compare(cosine), "node long, links long, least long")
        partners = written(in_core.unionByName(compared), "partners")
        found = found.unionByName(partners)
        components = connected_components(partners.select(F.col("node").alias("a"), F.col("least").alias("b")))
    else:
        components = spark.createDataFrame([], "node long, component long")

    links = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    placed = nodes.select("node", "label", "k1", "k2", "id").join(links, "node").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least_ids = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    of_vector = written(placed.join(least_ids, "component").select("label", "k1", "k2", "n_links", "component_id"), "vector-groups")

    linked = keyed.drop("vector").join(of_vector, ["label", "k1", "k2"]).select("id", "n_links", "component_id")
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def link_near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every embedding belongs to, and how many it is linked with."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
