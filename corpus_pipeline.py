"""Preparation of a training corpus: from raw documents to token sequences.

Each stage takes the documents that its predecessor kept and returns those that it keeps, with the
same columns; the last one returns token sequences. Between stages the documents are written, so a stage
that fails is repeated from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logrollup.llm.decontamination import benchmark_matches
from logrollup.llm.exact_dedup import exact_duplicates
from logrollup.llm.jaccard_join import near_duplicates
from logrollup.llm.packing import decompose
from logrollup.llm.tables import written
from logrollup.llm.toxicity import score_toxicity
from logrollup.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon doesn't find toxic."""
    return score_toxicity(docs, read_table(spark, sf_dir, "labels"), rows=True).filter("predicted = 0").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates(docs, rows=True).filter("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates(docs, rows=True).filter("kept").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't contaminated by benchmark items."""
    return benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"), rows=True).filter("not contaminated").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as sequences of power-of-two length; TOKENIZER_DIR names the vocabulary's folder."""
    return decompose(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
