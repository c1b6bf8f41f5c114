"""Spelling variants against a search over all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cartrank.llm import spelling


def apart(a: str, b: str) -> bool:
    """Whether one replaced, added or missing letter tells two words apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("cell", [3, 2_048])
def test_near_words_match_all_pairs(spark, cell):
    r = random.Random(3)
    words = {"".join(r.choice("abÿ") for _ in range(r.randint(2, 7))) for _ in range(400)} | {"q" * 300, "q" * 301}
    rows = spark.createDataFrame([(w, i + 2) for i, w in enumerate(sorted(words))], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(rows, cell).collect()]
    assert Counter(found) == Counter((a, b) for a in words for b in words if apart(a, b))


def test_words_lead_to_their_most_common_form(spark):
    # Made-up words: a chain of ever rarer variants, a tie, capitals that only A to Z lose, and a long text.
    counts = {
        "carriage": 900, "carriagex": 60, "carriagexy": 5, "marriage": 2, "Évidence": 30, "évidence": 3,
        "lanternaa": 40, "lanternab": 40, "lanternac": 4, "seldomly": 2,
    }
    counts["carriage"] += 1
    text = " ".join(w for w, n in counts.items() for _ in range(n - (w == "carriage")))
    docs = spark.createDataFrame(
        [(1, text, 5), (2, "CARRIAGE, once-only short", 5), (3, None, 5), (4, "", 5)], "doc_id long, text string, n int"
    )
    found = {r.word: tuple(r)[1:] for r in spelling.group_spellings(docs).collect()}
    assert found == expected(counts)
    assert found["carriagexy"][:2] == ("carriagex", "carriage") and found["lanternac"][0] == "lanternaa"


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([(None,)], "text string")).count() == 0
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).count() == 0
