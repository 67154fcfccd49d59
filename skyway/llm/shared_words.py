"""Remove runs of words that stand somewhere earlier in a corpus, found from short seeds that are extended both ways."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.near_dup import text_key
from skyway.llm.stored import stored
from skyway.llm.text_hash import mixed, part_hashes, prefix_hashes, sequence_hashes, text_slices, word_bounds

#: Consecutive words that count as repeated.
LENGTH = 20
#: Words of a seed.
SEED = 8
#: Texts hashed at a time, in bytes, to bound a task's memory.
SLICE_BYTES = 1_000_000

SEEDS = "doc_id long, text_key binary, start int, stretches int, seed long, around long"
STRETCHES = "doc_id long, text_key binary, start int, stretch long"
#: Where something stands; the smallest is the earliest.
PLACE = ("doc_id", "text_key", "start")


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all prefixes of the words of all texts, and the number of each text's first word (and of the end)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    starts, ends = word_bounds(data)
    words = part_hashes(prefix_hashes(data), starts, ends)
    return sequence_hashes(words), np.searchsorted(starts, np.append(0, np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))


def find_seeds(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Seeds of all texts: text, first stretch, number of stretches, hash of the seed and of the words around.

    The seed of a stretch of ``LENGTH`` words is its run of ``SEED`` words with
    the smallest hash, the first one of equals, so equal stretches have equal
    seeds at equal places.  Stretches with the same seed follow each other; the
    words around a seed are those of all its stretches.
    """
    prefixes, first = hashed_words(texts)
    begins = np.arange(max(0, len(prefixes) - LENGTH))
    text = np.searchsorted(first, begins, side="right") - 1
    inside = begins + LENGTH <= first[text + 1]
    begins, text = begins[inside], text[inside]
    if not len(begins):
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    runs = np.arange(len(prefixes) - SEED)
    hashes = part_hashes(prefixes, runs, runs + SEED)
    least, at = hashes[begins], begins.copy()
    for step in range(1, LENGTH - SEED + 1):
        smaller = hashes[begins + step] < least
        least = np.where(smaller, hashes[begins + step], least)
        at[smaller] = begins[smaller] + step
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    low, count = begins[new], np.diff(np.append(new, len(at)))
    shape = ((at[new] - low) * LENGTH + count).astype(np.uint64)
    around = mixed(part_hashes(prefixes, low, low + count + LENGTH - 1) + shape)
    return text[new], low - first[text[new]], count, least[new], around


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, texts in text_slices(batch.column("text"), SLICE_BYTES):
            text, start, count, seed, around = find_seeds(texts)
            of = pa.array(text + number)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("text_key").take(of), pa.array(start, pa.int32()), pa.array(count, pa.int32()),
                 pa.array(seed.view(np.int64)), pa.array(around.view(np.int64))], ["doc_id", "text_key", "start", "stretches", "seed", "around"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches into which the wanted seeds of each text extend."""
    for batch in batches:
        for number, text in enumerate(batch.column("text")):
            prefixes, _ = hashed_words([text.cast(pa.binary()).as_py()])
            seeds = batch.column("seeds")[number].as_py()
            low, count = (np.array([s[c] for s in seeds], dtype=np.int64) for c in ("start", "stretches"))
            start = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            of = pa.array(np.full(len(start), number))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("text_key").take(of), pa.array(start, pa.int32()),
                 pa.array(part_hashes(prefixes, start, start + LENGTH).view(np.int64))], ["doc_id", "text_key", "start", "stretch"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words from ``start`` to ``end`` of each run."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            data = text.cast(pa.binary()).as_py()
            words = data.split()  # at the six white-space bytes
            counts.append(len(words))
            parts, upto = [], 0
            for run in sorted(runs or [], key=lambda r: r["start"]):
                parts += words[upto:run["start"]]
                upto = max(upto, run["end"])
            parts += words[upto:]
            removed.append(len(words) - len(parts))
            kept.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_earlier_words(docs: DataFrame) -> DataFrame:
    """Remove every word of a stretch of ``LENGTH`` consecutive words that also starts earlier in ``docs``.

    Earlier is in a document of smaller ``doc_id``, or further ahead in the same
    one; the earliest copy of a stretch stays.  Words are separated by white
    space (space, tab to carriage return) and compared as they are.

    Texts meet at equal seeds.  Where the words around a seed are equal as far
    as its stretches reach, all of them but the earliest are repeated.  Where
    they differ, seeds are extended both ways into each stretch that holds them,
    and a stretch is repeated unless it is the earliest of its kind.  No two
    texts are paired, so the work doesn't depend on how often a passage recurs.
    Touching stretches form maximal repeats.  Words are compared by 64-bit hashes.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept`` (UTF-8, remaining words joined by one space).  Null texts have no
    words.  Rows with the same doc_id and text are one document; with other texts,
    the order of their digests decides.  A null doc_id comes first.  An empty
    table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
    seeds = texts.mapInArrow(_seeds, SEEDS)
    # Stored, so that Spark can split the rows of a frequent seed over tasks when it joins.
    shared = seeds.groupBy("seed").count().where("count > 1").select("seed").transform(stored)
    found = seeds.join(shared, "seed").transform(stored)
    place, length = F.struct(*PLACE), F.lit(LENGTH - 1)
    around = found.groupBy("seed", "around", "stretches").agg(F.min(place).alias("first"), F.count("*").alias("times")).transform(stored)
    same_around = around.where("times > 1").select("seed", "around", "first")
    whole = (found.join(same_around, ["seed", "around"]).where(~place.eqNullSafe(F.col("first")))
             .select(*PLACE, (F.col("start") + F.col("stretches") + length).alias("end")))
    unlike = around.groupBy("seed").count().where("count > 1").select("seed")
    wanted = (around.join(unlike, "seed").groupBy("first.doc_id", "first.text_key")
              .agg(F.collect_set(F.struct("first.start", "stretches")).alias("seeds")).alias("w"))
    same = texts["doc_id"].eqNullSafe(F.col("w.doc_id")) & (texts["text_key"] == F.col("w.text_key"))
    stretches = (texts.join(wanted, same).select(texts["doc_id"], texts["text_key"], "text", "seeds")
                 .mapInArrow(_extended, STRETCHES).transform(stored))
    repeated = stretches.groupBy("stretch").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").transform(stored)
    partly = (stretches.join(repeated, "stretch").where(~place.eqNullSafe(F.col("first")))
              .select(*PLACE, (F.col("start") + 1 + length).alias("end")))
    runs = (whole.unionByName(partly).groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("start", "end")).alias("runs")).alias("r"))
    same = texts["doc_id"].eqNullSafe(F.col("r.doc_id")) & (texts["text_key"] == F.col("r.text_key"))
    return (texts.join(runs, same, "left").select(texts["doc_id"], "text", "runs")
            .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept binary"))
