"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Every group of rows (a source) is a tree over its rows' digests, and the groups' roots are the leaves of one more tree. Trees are
reduced in superblocks of 3^6 consecutive nodes, each in one task, until one node is left; so no
task sees a whole group. On the way back, the nodes of each superblock are cogrouped with the outer nodes that
lead from it to the root: one pass finishes the local levels, joins the proofs and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrollup.llm.tables import written
from logrollup.session import read_table

FANOUT, BLOCK_LEVELS = 3, 6
#: Nodes of one level of some trees: the tree, the place in it, the nodes there are, and the digest.
NODES = "tree string, place long, size long, digest string"
#: Digests before and after each node on the way to the root, level by level, as "before,after,before,after ...",
#: and the root of the node's own group, if it has one.
PATHS = "tree string, place long, path string, subroot string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values: "-" for a null, else the number of UTF-8 bytes, ":" and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def local_levels(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """The levels of a superblock, from its nodes to the one on top, ``most`` above the first; ``size`` is the number of nodes in the whole tree."""
    levels = [nodes]
    while size > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """Digests before and after a node and those above it, within their superblock."""
    path = []
    for level in levels[:-1]:
        first = place - place % FANOUT
        path += ["".join(level[first:place]), "".join(level[place + 1 : first + FANOUT])]
        place //= FANOUT
    return path


def fold(node: str, path: list[str]) -> str:
    """The digest on top of a path, from a node and its siblings."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        node = digest(before + node + after)
    return node


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place`` within each ``tree``, from 0 in the given order, and ``size``, without sorting a tree in one task."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The id counts the rows of a partition in their order.
    ordered = written(ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "merkle-order")
    parts = ordered.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")  # a row for each partition, not for each node
    starts = parts.withColumns({"_before": F.sum("_n").over(tree.orderBy("_part")) - F.col("_n"), "size": F.sum("_n").over(tree)})
    return (ordered.join(starts, ["tree", "_part"]).withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
            .select(*rows.columns, "place", "size"))


def _superblock(levels: int) -> Column:
    return F.floor(F.col("place") / FANOUT**levels)


def _reduced(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their superblocks, the tops of those, and so on up to one node for each tree."""
    def top(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        size, block = int(nodes["size"].iloc[0]), FANOUT**levels
        digests = local_levels(nodes["digest"].tolist(), size, levels)[-1]
        return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": nodes["place"].iloc[:1] // block, "size": -(-size // block), "digest": digests})

    steps = [nodes.select("tree", "place", "size", "digest")]
    while not steps[-1].filter("size > 1").isEmpty():
        steps.append(written(steps[-1].groupBy("tree", _superblock(levels)).applyInPandas(top, NODES), "merkle-level"))
    return steps


def _with_paths(nodes: DataFrame, above: DataFrame, levels: int, run, schema: str) -> DataFrame:
    """Bring each superblock together with the path of its top."""
    return nodes.groupBy("tree", _superblock(levels)).cogroup(above.groupBy("tree", "place")).applyInPandas(run, schema)


def _paths(steps: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Paths to the root of the nodes of the lowest step, from those of the trees' tops."""
    def run(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        local = local_levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), levels)
        outer = [above["path"].iloc[0]] if above["path"].iloc[0] else []
        return nodes[["tree", "place"]].assign(path=[",".join(siblings(local, i) + outer) for i in range(len(nodes))],
                                               subroot=above["subroot"].iloc[0])

    for step in reversed(steps):
        above = written(_with_paths(step, above, levels, run, PATHS), "merkle-paths")
    return above


def _prove(levels: int, proofs: bool):
    """Proofs of all rows of one superblock, and the root that each one's claimed digest leads to."""
    def run(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place").reset_index(drop=True)
        local = local_levels(rows["leaf"].tolist(), int(rows["size"].iloc[0]), levels)
        outer = above["path"].iloc[0].split(",") if above["path"].iloc[0] else []
        outer_text, tops, hashes, roots, paths = "".join(outer), {}, [], [], []
        for i, claimed in enumerate(rows["claimed"]):
            inner = siblings(local, i)
            top = fold(claimed, inner)
            if top not in tops:  # above here, all intact rows of the superblock share their way
                tops[top] = fold(top, outer)
            hashes.append(digest("".join(inner) + outer_text))
            roots.append(tops[top])
            paths.append(inner + outer if proofs else None)
        return rows[["id", "leaf"]].assign(subroot=above["subroot"].iloc[0], proof_sha256=hashes, folded_root=roots, proof=paths)

    return run


def merkle_manifest(rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "source",
                    claimed: Column | None = None, proofs: bool = True, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digest all rows into one root and verify each row against it.

    ``leaf`` is a row's digest (see ``row_digest``) and ``claimed`` that of the copy to verify, by default the same. Within
    its group, a row's place follows from its id. FANOUT consecutive nodes at a time are digested into one, until one is left;
    the groups' roots, in the order of their names, go on likewise.
    Returns one row per input row: ``id_col``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256``
    (digest of the proof), ``folded_root`` (from the claimed digest and the proof), ``verified`` (whether that is
    the root) and ``proof``: the digests before and after the row's node at each level in turn, or null without ``proofs``.
    Null groups are one group, the first. Null ids come first; rows with the same id follow their digests.
    """
    claimed = leaf if claimed is None else claimed
    group = F.col(f"`{group_col}`").cast("string")
    # "=" keeps the order of names and tells an empty name from none.
    leaves = rows.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
                         leaf.alias("leaf"), claimed.alias("claimed"))
    kind = leaves.schema["id"].dataType
    # As text, ids keep their value in pandas beside nulls.
    leaves = written(_placed(leaves, "id", "leaf", "claimed").withColumn("id", F.col("id").cast("string")), "merkle-leaves")
    steps = _reduced(leaves.withColumn("digest", F.col("leaf")), block_levels)

    # The tree over the groups; each of its nodes is the root of a group.
    groups = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = written(_placed(groups, "group"), "merkle-groups")
    top = _reduced(groups, block_levels)
    root = top[-1].first()
    paths = _paths(top[:-1], top[-1].select("tree", "place", F.lit("").alias("path"), F.lit("").alias("subroot")), block_levels)
    paths = groups.join(paths.select("place", "path"), "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    paths = _paths(steps[1:-1], paths, block_levels)

    proven = _with_paths(leaves, paths, block_levels, _prove(block_levels, proofs), (
        "id string, leaf string, subroot string, proof_sha256 string, folded_root string, proof array<string>"))
    root = F.lit(root.digest if root else None).cast("string")
    return proven.select(F.col("id").cast(kind).alias(id_col), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"), "proof")


def verify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it exposes copies of every other one that lost their line breaks."""
    docs = read_table(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest(docs, row_digest(*fields, F.col("text")), claimed=row_digest(*fields, copy), proofs=False).drop("proof")
