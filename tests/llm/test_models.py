"""Toxicity, quality, language and likelihood: held-out accuracy and exact counts on made-up texts."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logrollup.llm import toxicity
from logrollup.llm.language_id import identify_languages
from logrollup.llm.lm_scoring import CLASSES, Network, count_words, fit, score_likelihood
from logrollup.llm.quality_classifier import classify_quality
from logrollup.llm.tables import labelled_sample
from logrollup.llm.toxicity import score_toxicity
from tests.llm.conftest import SCHEMA, lower, space_words

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "sol"], "bb": ["schu", "wer", "gen", "ith", "öd"]}


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents in two invented languages; label 1 marks insults (invented and real) or shouting."""
    rng, docs, labels = random.Random(3), [], []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(20, 120))]
        toxic, poor = i % 5 == 0, i % 7 == 0
        for k in range(0, len(words), 12) if toxic else ():
            words[k] = "zarg" + words[k] if lang == "aa" else "idiot"
        if poor:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), lang, "x", None))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(1000, None, "aa", "x", None), (1001, "", None, "x", None), (None, "123 ...", None, "x", None), (0, docs[0][1], "aa", "x", None)]
    labels += [(None, 1, 1), (2000, None, 0)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, label", [(score_toxicity, "toxic"), (classify_quality, "quality")])
def test_held_out_labels_are_predicted(corpus, score, label):
    docs, labels = corpus
    scored = score(docs, labels)
    rows = scored.collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held_out = scored.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r[label] for r in held_out]) > 0.9


def test_scores_without_labels(corpus):
    docs, labels = corpus
    none = labels.limit(0)
    assert {r.predicted for r in score_toxicity(docs, none).filter("doc_id > 999").collect()} == {0}
    assert {r.score for r in classify_quality(docs, none).collect()} == {0.5}


def test_disguised_insults_count_and_excused_ones_do_not():
    machine = toxicity.base_lexicon().automaton()
    density = lambda text: toxicity.density(toxicity.folded(text), machine)
    assert density("you 1d10t") == density("you іdіоt") == density("You IDIOT!") > 0
    assert density("the trash can is full") == density("108.51.216.133") == density("") == 0
    assert density("idiot " + "word " * 500) < density("idiot word")


def test_languages(corpus):
    docs, _ = corpus
    rows = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows if r.held_out and r.lang and r.doc_id < 999]) > 0.95
    unknown = identify_languages(docs).filter("doc_id > 999 or doc_id is null").collect()
    assert {r.lang_pred for r in unknown} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", docs.kept.substr(9, 1)).filter("lang > 'x'")).collect()} == set()


def test_word_counts_behind_the_base_score(corpus):
    docs, _ = corpus
    tokens = [(r.doc_id, [*space_words(lower(r.text)), None]) for r in docs.collect()]
    counts = Counter(t for i, own in tokens if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for t in own)
    total, size = sum(counts.values()), len(counts)
    expected = sorted((repr(i), len(own), sum(counts[t] > 0 for t in own), total,
                       sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in own)) for i, own in tokens)
    rows = score_likelihood(docs).collect()
    got = sorted((repr(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert np.allclose([g[4] for g in got], [e[4] for e in expected])


def test_context_predicts_unseen_prose_better_than_counts(spark, sf01):
    """Needs more running text than the made-up documents have."""
    rows = score_likelihood(spark.read.parquet(f"{sf01}/documents.parquet")).filter("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_network_learns_from_every_document(corpus):
    docs = corpus[0].filter("doc_id between 1 and 5").selectExpr("doc_id as id", "text").coalesce(1)
    vocabulary = count_words(docs)[1]
    whole = fit(docs, vocabulary)
    for i in range(1, 6):
        assert not np.allclose(fit(docs.filter(f"id <> {i}"), vocabulary).outputs, whole.outputs, atol=1e-3)


def test_network_probabilities_are_normalised():
    network = Network.fresh(np.full(CLASSES, 1 / CLASSES))
    context = np.repeat(np.arange(8).reshape(2, 4), CLASSES, axis=0)
    logs = network.log_probabilities(context, np.tile(np.arange(CLASSES), 2))
    assert np.allclose(np.exp(logs).reshape(2, -1).sum(axis=1), 1, atol=1e-4)


def test_excused_terms_take_linear_time():
    """A term is excused when any exception phrase covers it, wherever that phrase starts."""
    lexicon = toxicity.Lexicon({" can ": 1.0, " tr": 2.0}, ["trash can", "big trash can full"])
    machine = lexicon.automaton()
    weight = lambda text: round(np.expm1(toxicity.density(f" {text} ", machine)) * (len(text.split()) + toxicity.EXTRA_WORDS) / 1000, 6)
    assert weight("trash can") == weight("a big trash can full trash can") == 0
    assert weight("can trash can can") == 2 and weight("big trash") == 2 and weight("trash tray can") == 5
    long = "trash can " * 100_000
    began = time.process_time()
    assert weight(long.strip()) == 0 and time.process_time() - began < 20


def test_samples_are_bounded_whatever_ids_repeat(spark):
    rows = [(7, f"text {i % 3000}") for i in range(5000)] + [(i, "x" * 100) for i in range(100, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in {i for i, _ in rows}] + [(7, 0)], "doc_id long, toxic int")
    sample = lambda **kw: labelled_sample(docs, labels, "toxic", folds=1, held_out=1, **kw).collect()
    assert len(sample(rows=10)) == 10
    whole = sample(rows=100_000)
    assert len(whole) == 3100 and {r.label for r in whole} == {1}
    assert 0 < sum(len(r.text) for r in sample(rows=100_000, most_bytes=5000)) <= 5000


def test_models_take_empty_tables_and_long_texts(corpus):
    docs, labels = corpus
    long = docs.limit(1).withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 10_000))
    for run in (lambda d: score_toxicity(d, labels), lambda d: classify_quality(d, labels), identify_languages, score_likelihood):
        assert run(docs.limit(0)).collect() == []
        assert len(run(docs.unionByName(long)).collect()) == docs.count() + 1
