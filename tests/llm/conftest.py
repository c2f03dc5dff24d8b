from __future__ import annotations

import os
import re

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

SCHEMA = "doc_id long, text string, lang string, kept string, document string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def space_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (id, text) pairs, with columns whose names clash with results; all texts are made up."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "x", None) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents with nulls, empty and long texts, copies, near copies and shared passages."""
    import random

    rng = random.Random(5)
    words = [a + b for a in ("ba", "ko", "li", "mu", "né", "Ра") for b in ("ta", "ro", "si", "n.", "x y")] + ["the", "OF", "a"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(60), text(400)
    rows = [(1, None), (2, ""), (3, "  \n\t "), (4, "one"), (5, "One"), (None, "no id here"), (None, None), (6, text(20_000))]
    rows += [(10 + i, text(30 + 7 * i) + "\n" + passage + "  " + text(10)) for i in range(12)]
    rows += [(100 + i, base) for i in range(40)]
    edited = base.split()
    for i in range(15):
        edited[rng.randrange(400)] = f"edit{i}"
        rows.append((200 + i, " ".join(edited)))
    return rows + [(10, rows[8][1]), (10, rows[8][1]), (10, "same id, other text")]
