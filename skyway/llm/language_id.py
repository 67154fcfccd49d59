"""Language identification by prediction by partial matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest context, in bytes.
ORDER = 3
#: Documents of each language, about, from which the statistics are taken, chosen by a hash of doc_id.
SAMPLE = 3000
#: Contexts of the longest order kept in each language's tree, its most frequent first.
CONTEXTS = 6000
#: Bytes scored at a time, to bound a task's memory.
SLICE_BYTES = 500_000
UNKNOWN = "und"


@dataclass
class ContextTrees:
    """Frozen statistics: code lengths of every symbol after every context, for each language.

    ``symbol`` maps bytes to symbols (0 for bytes not seen in training, after
    which contexts begin anew as at the start of a text).  Each language has its own tree: ``states`` maps the last three symbols to the
    longest context in it, and ``bits`` has a code length by context and symbol.
    """

    languages: list[str]
    symbol: np.ndarray
    states: list[np.ndarray]
    bits: list[np.ndarray]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's model needs for each text (texts by languages)."""
        out = np.zeros((len(texts), len(self.languages)))
        lead = b"\0" * ORDER  # contexts never reach into the text before
        data = self.symbol[np.frombuffer(lead.join([b"", *texts, b""]), dtype=np.uint8)].astype(np.int64)
        ends = np.cumsum([len(t) + ORDER for t in texts], dtype=np.int64)
        starts = ends - [len(t) for t in texts]
        for first in range(ORDER, len(data), SLICE_BYTES):
            last = min(len(data), first + SLICE_BYTES)
            near = slice(np.searchsorted(ends, first, side="right"), np.searchsorted(starts, last, side="left"))
            a, b = np.clip(starts[near], first, last) - first, np.clip(ends[near], first, last) - first
            width = self.bits[0].shape[1] if self.bits else 1
            context = (data[first - 3:last - 3] * width + data[first - 2:last - 2]) * width + data[first - 1:last - 1]
            upto = np.zeros(last - first + 1)
            for k, (state, bits) in enumerate(zip(self.states, self.bits)):
                np.cumsum(bits[state[context], data[first:last]], dtype=np.float64, out=upto[1:])
                out[near, k] += upto[b] - upto[a]
        return out


def _context_tree(grams: np.ndarray, times: np.ndarray, symbol: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """One language's map from three symbols to a row, and the code lengths of that row's symbols."""
    *before, last = (symbol[(grams >> shift) & 255].astype(np.int64) for shift in (24, 16, 8, 0))
    context = (before[0] * width + before[1]) * width + before[2]
    state, chances = np.zeros(1, dtype=np.int64), np.full((1, width), 1 / 256)
    for order in range(ORDER + 1):
        names, place = np.unique(context % width ** order, return_inverse=True)
        if order == ORDER:
            total = np.bincount(place, weights=times)
            chosen = np.argsort(-total, kind="stable")[:CONTEXTS]
            chosen = chosen[total[chosen] > 1]
            rank = np.full(len(names), -1)
            rank[chosen] = np.arange(len(chosen))
            names, place = names[chosen], rank[place]
        table = np.zeros((len(names), width))
        np.add.at(table, (place[place >= 0], last[place >= 0]), times[place >= 0])
        n, u = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
        state = np.tile(state, width if order else 1)  # a context that isn't in the tree leads to its shorter one
        own = np.where(table > 0, table, u * chances[state[names]]) / (n + u)
        state[names] = len(chances) + np.arange(len(names))
        chances = np.concatenate([chances, own])
    return state.astype(np.min_scalar_type(len(chances))), -np.log2(chances).astype(np.float32)


def context_trees(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
    """Trees from each language's counts of four-byte strings (big-endian numbers and how often each occurs).

    Escape probabilities follow method C: after a context seen ``n`` times with
    ``u`` different bytes, a byte seen ``c`` times has probability c / (n + u),
    and any other one escapes to the next shorter context with u / (n + u).  All
    256 bytes are equally likely when no context is left.  A language's tree
    depends on its own texts alone, however many others there are.
    """
    languages = sorted(counts)
    seen = np.zeros(256, dtype=bool)
    for grams, _ in counts.values():
        seen[grams & 255] = True
    seen[0] = False
    symbol = np.zeros(256, dtype=np.uint8 if seen.sum() < 255 else np.int16)
    symbol[seen] = np.arange(1, seen.sum() + 1)
    trees = [_context_tree(*counts[language], symbol, int(seen.sum()) + 1) for language in languages]
    return ContextTrees(languages, symbol, [state for state, _ in trees], [bits for _, bits in trees])


def _four_byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by: dict[str, list[bytes]] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by.setdefault(language, []).append(text.encode("utf-8", "replace"))
        for language, texts in by.items():
            data = np.frombuffer((b"\0" * ORDER).join([b"", *texts]), dtype=np.uint8).astype(np.int64)
            grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
            grams, times = np.unique(grams[data[3:] > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(times)],
                                             ["lang", "gram", "times"])


def learn_languages(docs: DataFrame) -> ContextTrees:
    """Context trees of the languages in ``docs`` (``doc_id``, ``lang``, ``text``).

    About ``SAMPLE`` documents of each language, chosen by a hash of doc_id, or
    all if it has no more, give the statistics; rows without language or text teach nothing.
    """
    labelled = docs.select("doc_id", "lang", "text").where("lang is not null and text <> ''")
    share = labelled.groupBy("lang").agg((F.lit(SAMPLE) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(share), "lang").where(chance < F.col("share"))  # a row for each language
    counts = (chosen.select("lang", "text").mapInArrow(_four_byte_counts, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    table = counts.toArrow()  # bounded by SAMPLE
    names = np.array(table.column("lang").to_pylist(), dtype=object)
    grams, times = table.column("gram").to_numpy(), table.column("times").to_numpy()
    return context_trees({name: (grams[names == name], times[names == name]) for name in sorted(set(names))})


def predict_language(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added after all its columns.

    The language whose trees give the whole text the shortest code wins, ties
    by name; ``score`` is its probability if all languages are equally likely
    beforehand.  A text that is null or has no letter, and any text if no
    language was learned, is ``und`` with score 0.  Columns of ``docs`` with the
    names of the new ones must be renamed before.
    """
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(trees)  # bounded by CONTEXTS, symbols and languages

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts):
        import pandas as pd
        trees = known.value
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        clear = [i for i, text in enumerate(texts) if text and trees.languages and any(map(str.isalpha, text))]
        values = texts.to_numpy()
        while clear:
            size, upto = 0, 0
            while upto < len(clear) and (upto == 0 or size < SLICE_BYTES):
                size += len(values[clear[upto]])
                upto += 1
            some, clear = clear[:upto], clear[upto:]
            bits = trees.code_lengths([values[i].encode("utf-8", "replace") for i in some])
            names[some] = np.array(trees.languages, dtype=object)[bits.argmin(axis=1)]
            scores[some] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    once = guess.asNondeterministic()  # else Spark scores every text again for a filter on the result
    return docs.withColumn("_guess", once("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns], "_guess.lang_pred", "_guess.score")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
