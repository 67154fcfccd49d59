"""Groups of spellings against a comparison of all words, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from skyway.llm import spellings

DOCS = "doc_id long, text string, word string, n long"


def edits(a, b):
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("block", [spellings.BLOCK, 7])
def test_spellings_match_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spellings, "BLOCK", block)
    rng = random.Random(block)
    words = ["".join(rng.choice("aeintsÉéx") for _ in range(rng.randrange(3, 9))) for _ in range(120)]
    for word in words[:60] * 4:
        at = rng.randrange(len(word))
        words.append(rng.choice([word[:at] + word[at + 1:], word[:at] + "e" + word[at:], word[:at] + "z" + word[at + 1:]]))
    words += ["long" * 40, "long" * 39 + "lonk", "Àbcde", "àbcde", "aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [None, "", "12 34", *[rng.choice([w, w.upper() if w.isascii() else w]) + rng.choice(" ,1×Ā") for w in words for _ in range(rng.choice([1, 3, 6, 14, 30]))]]
    rng.shuffle(texts)
    found = spellings.group_spellings(spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS).repartition(4)).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected(texts) and len(found) == len({r["word"] for r in found})


def test_no_words_give_no_rows(spark):
    assert spellings.group_spellings(spark.createDataFrame([], DOCS)).count() == 0
    assert spellings.group_spellings(spark.createDataFrame([(1, None, "x", 1), (2, "a b", None, None)], DOCS)).count() == 0
