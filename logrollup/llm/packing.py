"""Packing of tokenised documents by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of two,
largest first. A piece is a training sequence of its own, so no sequence crosses
documents and none needs padding; batches are drawn from pieces of equal length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.tables import batch_rows
from logrollup.session import read_table

MAX_TOKENS = 2048
END_ID = 1
#: Words whose ids are remembered in a task, and bytes of ids in one output batch.
CACHED_WORDS = 300_000
BATCH_BYTES = 8 << 20

#: Where byte-level BPE separates words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordIds(dict):
    """Token ids of text, as little-endian 32-bit integers, with the ids of recent words kept.

    A text is cut at its spaces and its parts are looked up, unless a token could reach over
    a cut: a text with runs of spaces, with a token that has a space after its first character
    (as runs of spaces and no-break spaces are), or with a special token's name is encoded in one go.
    """

    def __init__(self, folder: str, name: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, f"{name}.tiktoken")) as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
        self.words = tiktoken.Encoding(name, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        # A token may begin or end within a character; what is left of it then occurs wherever the token does.
        self.joined = {token.decode(errors="ignore") for token in ranks if b" " in token[1:]}
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = np.asarray(self.words.encode_ordinary(word), "<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.special):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if "  " in text or text[:1].isspace() or any(t in text for t in self.joined):
            return np.asarray(self.words.encode_ordinary(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two, ``longest`` as often as it fits, then each smaller one at most once."""
    return [longest] * (n // longest) + [1 << b for b in reversed(range(longest.bit_length() - 1)) if n >> b & 1]


def decompose(docs: DataFrame, tokenizer_dir: str, tokenizer: str = "byte_bpe_50k", id_col: str = "doc_id",
              text_col: str = "text", max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut every document's ids and a closing ``end_id`` into sequences of power-of-two length.

    Returns one row per piece: ``id_col``, ``start`` (ids before it in its document),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (always 0). ``max_tokens`` must be a power of two. A
    null or empty text has the closing id only; repeated rows are packed each.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    batch_rows(docs.sparkSession)
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    end = np.asarray([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(tokenizer_dir, tokenizer)
        for batch in batches:
            row, start, length, ids, total, size = [], [], [], [], [], 0

            def made() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(total, pa.int64())], ["id", "start", "length", "ids", "doc_tokens"])

            for i, text in enumerate(batch.column(1)):
                tokens = known.encode(text.as_py() or "") + end
                at, n = 0, len(tokens) // 4
                for k in binary_lengths(n, max_tokens):
                    row.append(i), start.append(at), length.append(k), total.append(n)
                    ids.append(tokens[4 * at : 4 * (at + k)])
                    at += k
                    size += 4 * k
                    if size >= BATCH_BYTES:
                        yield made()
                        row, start, length, ids, total, size = [], [], [], [], [], 0
            yield made()

    pieces = source.mapInArrow(cut, f"id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.select(F.col("id").alias(id_col), "start", "length", "ids", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write sequences into one folder ``length=<n>`` for each length, to draw batches of equal length from."""
    pieces.write.partitionBy("length").parquet(path)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their CRC-32."""
    names = ["ids_crc32" if c == "ids" else c for c in pieces.columns]
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(*names)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as sequences of at most 2048 tokens; TOKENIZER_DIR names the folder of the vocabulary."""
    return piece_digests(decompose(read_table(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"]))
