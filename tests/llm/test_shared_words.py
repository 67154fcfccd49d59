"""Removal of earlier words against a dictionary of all stretches, on texts made up for the test."""

import random
import re

import numpy as np
import pytest

from skyway.llm import shared_words

DOCS = "doc_id long, text string, start string, seed string"


def expected(docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs}
    earliest, result = {}, {}
    for i in sorted(words):
        gone = set()
        for start in range(len(words[i]) - 19):
            stretch = tuple(words[i][start:start + 20])
            if earliest.setdefault(stretch, (i, start)) != (i, start):
                gone.update(range(start, start + 20))
        result[i] = (len(words[i]), len(gone), " ".join(w for n, w in enumerate(words[i]) if n not in gone).encode())
    return result


@pytest.mark.parametrize("slice_bytes", [shared_words.SLICE_BYTES, 300])
def test_words_match_all_stretches(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(shared_words, "SLICE_BYTES", slice_bytes)
    rng = random.Random(3)

    def prose(n):
        return [rng.choice(["a", "é", "b\x1cc", " ", "Word", "word."]) + str(rng.randrange(50)) for _ in range(n)]

    shared, line = prose(70), prose(21)
    texts = [None, "", " \t\n", "one", " ".join(prose(19)), "same " * 90, "same " * 25, "\x0b".join(shared)]
    for _ in range(60):
        low = rng.randrange(50)
        texts.append("  ".join(prose(rng.randrange(30)) + shared[low:low + rng.randrange(60)] + prose(rng.randrange(4)) + line[rng.randrange(2):] + prose(rng.randrange(30))))
    texts += [texts[20], texts[20], " ".join(prose(3000)), " ".join(line * 4)]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    rows = [(i, t, "x", None) for i, t in docs]
    found = shared_words.remove_earlier_words(spark.createDataFrame([*rows, rows[5]], DOCS).repartition(5)).collect()
    assert len(found) == len(docs) + 1
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in found} == expected(docs)


def test_null_ids_come_first_and_no_rows_give_none(spark):
    text = " ".join(map(str, range(20)))
    found = shared_words.remove_earlier_words(spark.createDataFrame([(1, text, "", ""), (None, text, "", "")], DOCS)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {None: 0, 1: 20}
    assert shared_words.remove_earlier_words(spark.createDataFrame([], DOCS)).count() == 0


def test_seeds_cover_every_stretch():
    texts = [" ".join(str(i * i % 17) for i in range(n)).encode() for n in (0, 19, 20, 90)]
    text, start, count, _, _ = shared_words.find_seeds(texts)
    assert [(t, s + k) for t, s, n in zip(text, start, count) for k in range(n)] == [(2, 0)] + [(3, i) for i in range(71)]
    assert np.all(count <= shared_words.LENGTH - shared_words.SEED + 1)
