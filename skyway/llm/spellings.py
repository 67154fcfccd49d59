"""Group the spellings of a word: rare words that are one edit away from a more frequent one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.stored import stored

#: Letters of which words are made.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Fewest letters and occurrences of a word.
LEAST_LETTERS, LEAST_TIMES = 5, 3
#: A word's form is at least so many times as frequent.
FREQUENT = 2
#: Words are put in cells by how often they hold letters of each group, and others.
GROUPS = ("e", "an", "ir", "ts", "ou")
#: Words of one cell compared at a time.
BLOCK = 256
#: Letters compared at a time.
SLICE = 2_000_000

PAIRS = "word string, n long, near string, near_n long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = re.compile(LETTERS)
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column("text"):
            counts.update(runs.findall(text.as_py() or ""))
        words: Counter = Counter()
        for word, n in counts.items():
            if len(word) >= LEAST_LETTERS:
                words[word.encode().lower()] += n  # bytes change only A to Z
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all runs of letters, in lower case as far as A to Z go, that are long and frequent enough."""
    counts = docs.select("text").mapInArrow(_counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)


def neighbour_steps(groups: int) -> list[list[int]]:
    """How one edit can change the letters of each group: not at all, one more, or one group for another (one way only)."""
    steps = [[0] * groups]
    for i in range(groups):
        steps.append([int(g == i) for g in range(groups)])
        steps += [[int(g == i) - int(g == j) for g in range(groups)] for j in range(i + 1, groups)]
    return steps


def one_edit_apart(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether words ``one`` and ``two``, which differ, differ by one letter inserted, deleted or replaced.

    They do if what they begin and end with in common leaves no more than one letter of the longer.
    """
    longer, shorter = np.maximum(lengths[one], lengths[two]), np.minimum(lengths[one], lengths[two])
    order, result, at = np.argsort(-longer, kind="stable"), np.zeros(len(one), dtype=bool), 0
    while at < len(order):
        width = int(longer[order[at]])
        part = order[at:at + max(1, SLICE // width)]
        a, b, least = one[part], two[part], shorter[part]
        place = np.arange(width)
        inside = place < least[:, None]
        common = np.zeros(len(part), dtype=np.int64)
        for first, step in ((0, 1), (-1, -1)):
            ends = [starts[w] + (lengths[w] - 1 if first else 0) for w in (a, b)]
            same = inside & np.equal(*[letters.take(e[:, None] + step * place, mode="clip") for e in ends])
            common += np.where(same.all(axis=1), width, same.argmin(axis=1))
        result[part] = common >= longer[part] - 1
        at += len(part)
    return result & (longer - shorter <= 1)


def near_words(words: list[str], ones: list[np.ndarray], twos: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``words`` one edit apart, of each block in ``ones`` with the one in ``twos``; a block may meet itself.

    The squared distance of two words' letter counts, from the product of the
    blocks' count matrices, is 1 after an insertion or deletion and 2 after a
    replacement; only such pairs are looked at.
    """
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    kinds, kind = np.unique(letters, return_inverse=True)
    exact = np.float32 if lengths.max() < 4096 else np.float64
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * len(kinds) + kind, minlength=len(words) * len(kinds))
    counts = counts.reshape(-1, len(kinds)).astype(exact)
    squares = (counts * counts).sum(axis=1)
    left, right = [], []
    for one, two in zip(ones, twos):
        apart = squares[one][:, None] + squares[two] - 2 * (counts[one] @ counts[two].T)
        a, b = np.nonzero((apart > 0) & (apart <= 2))
        left.append(one[a])
        right.append(two[b])
    a, b = np.concatenate(left), np.concatenate(right)
    near = one_edit_apart(letters, starts, lengths, a, b)
    return a[near], b[near]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 200):
            part = batch.slice(low, 200)
            blocks = [part.column(c) for c in ("one", "two")]
            flat = pa.concat_arrays([b.flatten() for b in blocks])
            sizes = np.concatenate([b.value_lengths().to_numpy() for b in blocks])
            ends = np.cumsum(sizes)
            ranges = [np.arange(e - s, e) for s, e in zip(sizes, ends)]
            a, b = near_words(flat.field("word").to_pylist(), ranges[:part.num_rows], ranges[part.num_rows:])
            yield pa.RecordBatch.from_arrays([flat.field(c).take(pa.array(i)) for i in (a, b) for c in ("word", "n")], ["word", "n", "near", "near_n"])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; words distinct) one edit apart, both ways.

    Words are kept in cells by length and by how often they hold letters of some
    groups.  One edit leads to the same cell or to one of few neighbours, so a
    cell, cut into blocks of about ``BLOCK`` words, meets only those.
    """
    held = [F.length("word") - F.length(F.translate("word", g, "")) for g in GROUPS]
    cells = words.withColumn("cell", F.array(*held, F.length(F.translate("word", "".join(GROUPS), ""))))
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    blocks = (cells.join(parts, "cell").groupBy("cell", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"))
              .agg(F.collect_list(F.struct("word", "n")).alias("words")).transform(stored))
    steps = F.array(*[F.array(*map(F.lit, s)) for s in neighbour_steps(len(GROUPS) + 1)])
    visits = (blocks.select(F.col("cell").alias("home"), F.col("part").alias("own"), F.col("words").alias("one"), F.explode(steps).alias("step"))
              .withColumn("cell", F.zip_with("home", "step", lambda a, b: a + b)))
    once = (F.col("home") != F.col("cell")) | (F.col("own") <= F.col("part"))
    pairs = visits.join(blocks, "cell").where(once).select("one", F.col("words").alias("two")).mapInArrow(_compared, PAIRS)
    other_way = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), other_way))).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from ``word`` by the steps ``word`` to ``form``.

    Every round doubles the steps taken; a form is more frequent than its word, so there are no circles.
    """
    roots = forms.select("word", F.col("form").alias("root")).transform(stored)
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        met = roots.join(further, "root", "left").transform(stored)
        if met.where("further is not null").isEmpty():
            return roots
        roots = met.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """The words of ``text`` in ``docs`` with the more frequent word that each may be a spelling of.

    Words are as ``count_words`` gives them.  Two are near if they differ by one
    letter inserted, deleted or replaced.  A word's ``form`` is its most
    frequent near word (of equals the first in order of code points) if that is
    at least ``FREQUENT`` times as frequent, else null; ``root`` is where forms
    lead in the end, the word itself without one.

    Returns one row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``
    (near words) and ``form_n``.  Null and empty texts have no words, repeated
    rows count each time, other columns are ignored; no words, no rows.
    """
    words = count_words(docs).transform(stored)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").transform(stored)
    form = F.when(-F.col("best.less") >= FREQUENT * F.col("n"), F.col("best"))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form["near"].alias("form"), (-form["less"]).alias("form_n"))
    return (found.join(follow_forms(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
