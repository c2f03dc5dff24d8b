"""Toxicity by a weighted lexicon, matched in one pass with an Aho-Corasick automaton.

Before matching, look-alike letters and digits that stand for letters are folded, so
that "1d10t" is found as "idiot". Words inside an exception phrase ("trash can") don't count.
The weights found are divided by the text's length in words.

The lexicon starts with common English insults. Terms of the corpus's own
languages, as whole words or beginnings of words, are learned from labelled documents:
those that are much commoner in toxic documents than in others.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrollup.llm.tables import fold, labelled_sample, score_rows
from logrollup.session import read_table

#: Labelled documents that terms and the cut-off are learned from.
TRAINING_DOCUMENTS = 10_000
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5

#: Insults by weight: mild, strong.
INSULTS = {
    1.0: "clown dumb fool jerk lame loser pathetic stupid trash worthless",
    2.0: "bastard cretin degenerate disgusting dumbass idiot imbecile moron scum vermin",
}
#: Phrases in which such words are harmless.
EXCEPTIONS = "clown fish, class clown, trash can, trash bag, trash bin, dumb waiter, fool proof, fool s gold, jerk chicken, trash collection"

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = dict(zip("авеіјкмнорсѕтухԁԛԝαβεικνορτυχ", "abeijkmhopcstyxdqwabeikvoptux", strict=True))
STAND_INS = str.maketrans("013457@$", "oieastas")
_STAND_IN = re.compile(r"[013457@$]+(?=[^\W_])")

#: Letters of a word's beginning that may form a term; toxic documents and log-odds that a term must have; gain of a
#: further term as a share of the best one's.
STEM_LETTERS = range(3, 9)
LEAST_DOCUMENTS, LEAST_LOG_ODDS, SECOND_SHARE = 3, 2.0, 0.2
#: Words added to a text's length, so that one term in a few words isn't overrated.
EXTRA_WORDS = 50


class _Folding(dict):
    """Maps a character to its lower-case Latin look-alike, and anything but letters to a space."""

    def __missing__(self, code: int) -> str:
        plain = "".join(LOOK_ALIKES.get(c, c) for c in unicodedata.normalize("NFKC", chr(code)).lower())
        self[code] = plain = "".join(c if c.isalpha() else "" if unicodedata.combining(c) else " " for c in plain)
        return plain


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """The text's words in folded letters, with a space around each."""
    text = _STAND_IN.sub(lambda m: m[0].translate(STAND_INS), text or "")
    return f" {text.translate(_FOLDING)} "


@dataclass
class Lexicon:
    """Terms with weights (a space marks a word's start or end), phrases that excuse them, and the cut-off.

    ``cut`` is the logarithmic density of terms at which a text is as likely toxic as not.
    """

    terms: dict[str, float]
    exceptions: list[str]
    cut: float = math.log1p(1.0)
    steepness: float = 3.0

    def automaton(self):
        import ahocorasick

        machine = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            machine.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            machine.add_word(f" {phrase} ", (len(phrase) + 2, None))
        machine.make_automaton()
        return machine


def base_lexicon() -> Lexicon:
    terms = {f" {word} ": weight for weight, words in INSULTS.items() for word in words.split()}
    return Lexicon(terms, EXCEPTIONS.split(", "))


def density(text: str, machine) -> float:
    """Logarithm of one plus the weight of terms in a thousand words of folded text."""
    hits = [(end, *found) for end, found in machine.iter(text)]
    if not hits:
        return 0.0
    # Both lists end later and later. From the back, the earliest start of all exceptions that reach a hit's end decides.
    exceptions = [(end, end - size) for end, size, weight in hits if weight is None]
    total, start = 0.0, math.inf
    for end, size, weight in reversed(hits):
        while exceptions and exceptions[-1][0] >= end:
            start = min(start, exceptions.pop()[1])
        if weight is not None and start > end - size:
            total += weight
    return math.log1p(1000 * total / (len(text.split()) + EXTRA_WORDS))


def stems(text: str) -> set[str]:
    """The text's words and beginnings of words that may become terms."""
    words = set(text.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEM_LETTERS if n < len(w)}


def learn_terms(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Terms that set toxic texts apart, weighted by how much commoner they are there.

    Terms are taken one by one, by the number of texts they add and their log-odds. A second
    round looks for further terms in texts that already have one, and takes only those that
    are nearly as good as the best.
    """
    own = [stems(text) for text in toxic]
    usable = {stem for stem, n in Counter(s for found in own for s in found).items() if n >= LEAST_DOCUMENTS}
    elsewhere = Counter(stem for text in clean for stem in stems(text) & usable)
    own = [found & usable for found in own]
    terms, best_gain = {}, 0.0
    for least_gain in (0.0, SECOND_SHARE):
        open_texts = set(range(len(own)))
        while open_texts:
            seen = Counter(stem for i in open_texts for stem in own[i])
            odds = {s: math.log((n + 0.5) / (len(toxic) + 1) * (len(clean) + 1) / (elsewhere[s] + 0.5))
                    for s, n in seen.items() if n >= LEAST_DOCUMENTS}
            gains = {s: seen[s] * x for s, x in odds.items() if x >= LEAST_LOG_ODDS}
            best = max(gains, key=lambda s: (gains[s], len(s), s), default=None)
            if best is None or gains[best] < least_gain * best_gain:
                break
            best_gain = max(best_gain, gains[best])
            terms[best] = min(3.0, odds[best] / 2)
            open_texts -= {i for i in open_texts if best in own[i]}
            # What the term covers is explained, and so are shorter beginnings that are hardly commoner.
            covered = {s for s in seen if s.startswith(best) or best.startswith(s) and seen[s] <= 1.1 * seen[best]}
            own = [{s for s in found if s not in covered and not s.startswith(best)} for found in own]
    return terms


def best_cut(x: np.ndarray, toxic: np.ndarray) -> float:
    """The value between neighbours that misjudges fewest texts; of several, that in the widest gap."""
    order = np.argsort(x, kind="stable")
    x, toxic = x[order], toxic[order]
    wrong = np.cumsum(toxic) + (len(x) - toxic.sum()) - np.cumsum(1 - toxic)
    gap = np.append(np.diff(x), 0.0)
    usable = np.flatnonzero(gap > 0)
    if not len(usable):
        return Lexicon({}, []).cut
    at = min(usable, key=lambda i: (wrong[i], -gap[i]))
    return float(x[at] + gap[at] / 2)


def fit(sample: DataFrame) -> Lexicon:
    """Extend the lexicon by terms of a bounded sample with columns ``text`` and ``label``, in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(folded(t), y) for b in batches for t, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)]
        lexicon = base_lexicon()
        machine = lexicon.automaton()
        toxic = [text for text, label in rows if label and not density(text, machine)]
        lexicon.terms |= learn_terms(toxic, [text for text, label in rows if not label])
        machine = lexicon.automaton()
        if {label for _, label in rows} == {0, 1}:
            lexicon.cut = best_cut(np.array([density(text, machine) for text, _ in rows]), np.array([y for _, y in rows]))
        yield pa.RecordBatch.from_pydict({"term": [*lexicon.terms, None], "weight": [*lexicon.terms.values(), lexicon.cut]})

    learned = sample.mapInArrow(run, "term string, weight double").collect()
    lexicon = base_lexicon()
    lexicon.terms |= {r.term: r.weight for r in learned if r.term}
    lexicon.cut = next((r.weight for r in learned if r.term is None), lexicon.cut)
    return lexicon


def scorer(lexicon: Lexicon):
    """A function from a text column to toxicity from 0 to 1."""
    machines = []

    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        if not machines:  # automata are built in the task
            machines.append(lexicon.automaton())
        x = np.array([density(folded(text.as_py()), machines[0]) for text in texts], dtype=float)
        return {"score": 1 / (1 + np.exp(-lexicon.steepness * (x - lexicon.cut)))}

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                   training_documents: int = TRAINING_DOCUMENTS, threshold: float = THRESHOLD, rows: bool = False) -> DataFrame:
    """Score every row's whole text from 0 to 1 for toxicity.

    Learns from at most ``training_documents`` labelled rows outside the held-out fold (see ``labelled_sample``).
    Returns one row per input row: ``id_col``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on), and with ``rows`` the input row as the struct ``document``. A null, empty or wordless text has no terms and gets the lowest score.
    """
    lexicon = fit(labelled_sample(docs, labels, label, training_documents, FOLDS, HELD_OUT, id_col, text_col))
    return score_rows(docs, scorer(lexicon), "score double", id_col, text_col, rows).select(
        id_col, (fold(F.col(id_col), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), *(["document"] if rows else []))


def score_document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
