"""Exact and near duplicates, repeated passages and benchmark text against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from logrollup.llm.components import connected_components, join_components
from logrollup.llm import decontamination
from logrollup.llm.decontamination import benchmark_matches, match_digests
from logrollup.llm.exact_dedup import exact_duplicates
from logrollup.llm.jaccard_join import near_duplicates
from logrollup.llm.substring_dedup import remove_repeats
from tests.llm.conftest import lower, space_words

order = lambda rows: sorted(rows, key=repr)


def test_exact_duplicates_keep_the_largest_id_of_each_text(table, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[text or ""].append(i)
    got = exact_duplicates(table(texts)).collect()
    expected = [(i, max((j for j in groups[t or ""] if j is not None), default=None), len(groups[t or ""]),
                 hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts]
    assert order((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == order(expected)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups})


def test_exact_duplicates_return_the_rows_unchanged(table, texts):
    docs = table(texts)
    got = exact_duplicates(docs, rows=True).select("document.*")
    assert got.schema.names == docs.schema.names
    assert order(map(tuple, got.collect())) == order(map(tuple, docs.collect()))


def shingles(text):
    words = space_words(lower(text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_form_components(table, texts):
    sets = [shingles(text) for _, text in texts]
    component = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = component[a], component[b]
                component = [new if c == old else c for c in component]
    least = {c: min((i for (i, _), k in zip(texts, component, strict=True) if k == c and i is not None), default=None) for c in component}
    got = near_duplicates(table(texts)).collect()
    assert order((r.doc_id, r.n_shingles, r.component_id) for r in got) == order(
        (i, len(s), least[c] if s else i) for (i, _), s, c in zip(texts, sets, component, strict=True))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, 100 + k) for k in range(1, 50)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert all(got.get(k, 0) == 0 for k in range(31)) and all(got.get(100 + k, 100) == 100 for k in range(50))


def test_components_take_in_more_links(spark):
    first = connected_components(spark.createDataFrame([(2, 1), (3, 2), (6, 5), (9, 8)], "a long, b long"))
    later = spark.createDataFrame([(3, 6), (5, 0), (11, 12), (2, 3)], "a long, b long")
    got = sorted(map(tuple, join_components(first, later).collect()))
    assert got == [(1, 0), (2, 0), (3, 0), (5, 0), (6, 0), (9, 8), (12, 11)]


@pytest.mark.parametrize("window, anchor", [(35, 12), (6, 3)])
def test_repeated_passages_go_wherever_they_occur(table, texts, window, anchor):
    words = [space_words(text) for _, text in texts]
    seen = Counter(tuple(w[k : k + window]) for w in words for k in range(len(w) - window + 1))
    expected = []
    for (i, _), w in zip(texts, words, strict=True):
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(k, k + window)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = remove_repeats(table(texts), window=window, anchor=anchor).collect()
    assert order(map(tuple, got)) == order(expected)


def test_benchmark_windows_are_found_word_for_word(spark, table, texts):
    long_item, short_item = " ".join(texts[12][1].split()[3:40]), "ONE"
    items = [(1, long_item.upper()), (2, short_item), (3, None), (4, "..."), (5, "absent words only"), (None, long_item), (1, long_item)]
    find = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    windows = defaultdict(set)
    for name, text in items:
        w = find(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add("null" if name is None else str(name))
    expected = []
    for i, text in texts:
        w, hit, names = find(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= found
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((i, len(w), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(w)))
    matches = benchmark_matches(table(texts), spark.createDataFrame(items, "item_id long, text string"))
    assert order(tuple(r)[:6] for r in match_digests(matches).collect()) == order(expected)


def test_benchmark_blocks_are_held_one_at_a_time(spark, table, texts, monkeypatch):
    items = [(k, " ".join((t or "").split()[k : k + 40])) for k, (_, t) in enumerate(texts[:60])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = benchmark_matches(table(texts), benchmark, rows=True).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2000)
    blocks = benchmark_matches(table(texts), benchmark, rows=True)
    assert order(map(tuple, blocks.collect())) == order(map(tuple, whole))
    assert blocks._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_occurrences_of_items_that_open_alike_come_in_parts():
    opening = " ".join(f"w{k}" for k in range(40))
    windows = decontamination.index_items([str(i) for i in range(1600)], [f"{opening} own{i}" for i in range(1600)], 13)
    text = pa.array([" ".join([opening] * 500)])
    [(_, _, words)] = decontamination.word_pieces(text, decontamination.ALPHANUMERIC, lower=True)
    sizes = [len(at) for at, _ in decontamination.find(words, windows, 13)]
    assert sum(sizes) == 1600 * 28 * 500 and max(sizes) <= decontamination.PART


def test_empty_tables(spark, table):
    empty = table([])
    for found in (exact_duplicates(empty), near_duplicates(empty), remove_repeats(empty),
                  benchmark_matches(empty, spark.createDataFrame([], "item_id long, text string"))):
        assert found.count() == 0
