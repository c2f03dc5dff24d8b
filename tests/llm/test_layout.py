"""Packing into sequences, sharding, and the corpus pipeline."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from logrollup.llm.packing import decompose, write_buckets
from logrollup.llm.sharding import shard, write_shards


def test_pieces_give_the_tokens_back(spark, table, texts, scratch):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [*dict(texts).items(), (900, "a <|endoftext|> b"), (901, "two  spaces\n\n and  more "), (902, " it's 12 o'clock　ok"),
             (903, "word \u00a0 \u00a0 word"), (904, "a\u00a0b \u00a0 \u00a0 \u00a0 \u00a0 \u00a0c\n \u00a0 \u00a0")]
    pieces = decompose(table(rows), folder, max_tokens=256)
    found = defaultdict(list)
    for r in pieces.collect():
        assert r.length <= 256 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length and r.offset == 0
        found[r.doc_id].append(r)
    for i, text in rows:
        ids = b"".join(r.ids for r in sorted(found[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    write_buckets(pieces, scratch)
    assert spark.read.parquet(scratch).filter("length = 64 and octet_length(ids) <> 256").count() == 0
    with pytest.raises(ValueError, match="power of two"):
        decompose(table(rows), folder, max_tokens=100)


def test_shards_keep_to_the_limit(spark, table, texts, scratch):
    docs, limit = table([*texts, *[(77, "repeated row " * 20)] * 60]), 3000
    sharded = shard(docs, max_bytes=limit, rows=True)
    rows = sharded.collect()
    sizes, members = Counter(), Counter(r.shard for r in rows)
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == docs.count()
    assert all(r.shard_bytes == sizes[r.shard] and r.shard_docs == members[r.shard] and r.depth == len(r.shard) for r in rows)
    assert all(sizes[s] <= limit or members[s] == 1 for s in sizes)
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    write_shards(sharded, scratch)
    assert spark.read.parquet(scratch).groupBy("shard").count().count() == len(sizes)
    assert shard(docs).select("shard").distinct().collect()[0][0] == "" and shard(docs.limit(0)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, left = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, odd), "test")
        assert docs.dtypes == columns and 0.8 * left < docs.count() <= left
        left = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
