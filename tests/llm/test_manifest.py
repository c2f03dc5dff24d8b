"""The manifest against one that is built in memory, with small superblocks so that trees have several; all rows are made up."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logrollup.llm.merkle_manifest import fold, merkle_manifest, row_digest

H = lambda text: sha256(text.encode()).hexdigest()


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root, and for each node its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for path, i in zip(paths, at):
            run = runs[i // 3]
            path += ["".join(run[: i % 3]), "".join(run[i % 3 + 1 :])]
        nodes, at = [H("".join(run)) for run in runs], [i // 3 for i in at]
    return (nodes or [None])[0], paths


def expected(rows):
    groups = defaultdict(list)
    for i, source, text in rows:
        leaf = H(encoded(i) + encoded(source) + encoded(text))
        groups[source].append(((i is not None, i or 0), leaf, i))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf, _ in sorted(groups[g], key=lambda x: x[:2])]) for g in order}
    root, tops = tree([trees[g][0] for g in order])
    return root, sorted(((i, leaf, trees[g][0], path + top) for g, top in zip(order, tops)
                         for (_, leaf, i), path in zip(sorted(groups[g], key=lambda x: x[:2]), trees[g][1])), key=repr)


def manifest_rows(spark, rows, **kw):
    docs = spark.createDataFrame([(i, s, t, "x", 1) for i, s, t in rows], "doc_id long, source string, text string, leaf string, place int")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), text)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    return merkle_manifest(docs, digest(F.col("text")), claimed=digest(F.coalesce(changed, "text")), **kw).collect()


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_one_built_in_memory(spark, levels):
    rows = [(1000 - i, "hot", f"line {i}\nnext") for i in range(95)] + [(2**60 + i, None, "é\n" * i) for i in range(10)]
    rows += [(i, f"s{i}", None if i % 2 else "no break") for i in range(2000, 2014)] + [(5, "", ""), (None, "hot", "no id"), (None, None, None)]
    rows += [(2, "Ж", "long text " * 30_000), (7, "twice", "a"), (7, "twice", "a"), (7, "twice", "b")]
    got = manifest_rows(spark, rows, block_levels=levels)
    root, leaves = expected(rows)
    assert {r.root for r in got} == {root}
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.proof) for r in got), key=repr) == leaves
    texts = {i: t for i, _, t in rows}
    for r in got:
        assert r.proof_sha256 == H("".join(r.proof)) and fold(r.leaf, r.proof) == root
        tampered = r.doc_id is not None and r.doc_id % 2 == 0 and "\n" in (texts[r.doc_id] or "")
        assert r.verified == (r.folded_root == root) == (not tampered)


def test_manifest_of_few_rows(spark):
    assert manifest_rows(spark, []) == []
    one = manifest_rows(spark, [(1, "a", "x")])[0]
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof == [] and one.proof_sha256 == H("")
