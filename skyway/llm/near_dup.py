"""Near-duplicate documents by weighted MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyway.llm.components import connected_components, paired_blocks
from skyway.llm.selection import keep_documents
from skyway.llm.stored import stored
from skyway.llm.text_hash import mixed, part_hashes, prefix_hashes, text_slices, word_bounds

#: Words in a shingle.
WORDS = 5
#: Least weighted Jaccard similarity of near copies.
SIMILAR = 0.8
#: A signature has BANDS times ROWS registers; two texts of similarity SIMILAR share no band once in 17,000 times.
BANDS, ROWS = 32, 6
#: Texts hashed at a time, in bytes, to bound a task's memory.
SLICE_BYTES = 1_000_000
#: Texts compared within one task.
BLOCK = 1000


def weighted_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of shingles of each text: text number, 48-bit hash and count, in this order.

    A shingle is a run of ``WORDS`` words; a shorter text is one shingle, one
    without words has none.  At most 65,536 texts.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    starts, ends = word_bounds(data)
    words = part_hashes(prefix_hashes(data), starts, ends)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts], dtype=np.int64), starts, side="right")
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    own = np.minimum(WORDS, np.diff(first))[text]  # words in a shingle of this text
    begins = np.arange(len(words)) + own <= first[1:][text]
    shingles = np.zeros(len(words), dtype=np.uint64)
    for k in range(WORDS):
        there = np.flatnonzero(begins & (own > k))
        shingles[there] = mixed(shingles[there] * np.uint64(3) + words[there + k])
    keys = np.sort((text[begins].astype(np.uint64) << np.uint64(48)) | (shingles[begins] >> np.uint64(16)))
    edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return ((keys[edges] >> np.uint64(48)).astype(np.int64), keys[edges] & np.uint64((1 << 48) - 1),
            np.diff(np.append(edges, len(keys))))


def bag_signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Signatures (texts by registers) that agree in a register with the probability of the weighted Jaccard similarity.

    The weights of a shingle, 1, 2, 3-4, 5-8 and so on, form intervals.  Each
    has its own Poisson process, seeded by the shingle alone, whose points carry
    a time, a register and a weight in the interval.  A text sees the points up
    to its count of the shingle, and a register keeps the earliest time.
    Points are made in order of time, only until all registers of the text are
    filled with earlier ones.
    """
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    of = np.repeat(np.arange(len(count)), levels)
    level = np.arange(len(of)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)  # weights below the interval
    width = np.maximum(below, 1)
    seed = mixed(shingle[of] + level.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    owner, most, time = text[of], count[of], np.zeros(len(of))
    out = np.full((texts, registers), np.inf)
    latest = np.full(texts, np.inf)
    turn = 0
    while len(owner):
        turn += 1
        random = mixed(seed + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((random >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52) / width
        near = time < latest[owner]
        seed, owner, most, below, width, time, random = (x[near] for x in (seed, owner, most, below, width, time, random))
        other = mixed(random + np.uint64(1))
        seen = below + 1 + (other >> np.uint64(32)).astype(np.int64) % width <= most
        np.minimum.at(out.ravel(), owner[seen] * registers + (other[seen] & np.uint64(0xFFFFFFFF)).astype(np.int64) % registers, time[seen])
        if turn < 8 or turn % 8 == 0:
            open_ones = np.unique(owner) if turn > 8 else slice(None)
            latest[open_ones] = out[open_ones].max(axis=1)
    return out


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, texts in text_slices(batch.column("text"), SLICE_BYTES):
            owner, shingle, count = weighted_shingles(texts)
            times = bag_signatures(owner, shingle, count, len(texts), BANDS * ROWS).view(np.uint64).reshape(-1, BANDS, ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
            for row in range(ROWS):
                bands = mixed(bands * np.uint64(3) + times[:, :, row])
            empty = np.bincount(owner, minlength=len(texts)) == 0
            found += [None if none else own for none, own in zip(empty, bands.view(np.int64))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(found, pa.list_(pa.int64()))],
                                         ["doc_id", "text_key", "bands"])


def similar_texts(texts: list[bytes]) -> list[tuple[int, int]]:
    """Pairs with a weighted Jaccard similarity of at least ``SIMILAR`` that connect all texts such pairs connect.

    One text after another is compared with those not yet reached, all at once.
    """
    owner, shingle, count = weighted_shingles(texts)
    _, shingle = np.unique(shingle, return_inverse=True)
    weight, own = np.bincount(owner, weights=count, minlength=len(texts)), np.zeros(shingle.max(initial=0) + 1)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    free, links = np.ones(len(texts), dtype=bool), []
    rest = (owner, shingle, count)
    for seed in range(len(texts)):
        reached = [seed] if free[seed] else []
        free[seed] = False
        while reached:
            one = reached.pop()
            part = slice(bounds[one], bounds[one + 1])
            own[shingle[part]] = count[part]
            if free.sum() * 2 < len(np.unique(rest[0])):
                still = free[rest[0]]
                rest = tuple(x[still] for x in rest)
            common = np.bincount(rest[0], weights=np.minimum(own[rest[1]], rest[2]), minlength=len(texts))
            own[shingle[part]] = 0
            near = np.flatnonzero(free & (common > 0) & (common >= SIMILAR * (weight + weight[one] - common) - 1e-9))
            free[near] = False
            links += [(one, int(n)) for n in near]
            reached += near.tolist()
    return links


def _compared(group: pa.Table) -> pa.Table:
    keys = group.column("text_key").to_pylist()
    links = similar_texts([t.encode("utf-8", "replace") for t in group.column("text").to_pylist()])
    return pa.table({"a": pa.array([keys[a] for a, _ in links], pa.binary()), "b": pa.array([keys[b] for _, b in links], pa.binary())})


def text_key() -> Column:
    """128 bits of the SHA-256 digest of ``text``; null counts as empty."""
    return F.substring(F.unhex(F.sha2(F.encode(F.coalesce("text", F.lit("")), "utf-8"), 256)), 1, 16)


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Classes of documents connected by a weighted Jaccard similarity of ``SIMILAR`` or more of their shingles.

    Equal texts are one text.  Texts that share a band of their signatures are
    gathered, by links to one text of each band, into groups that may hold near
    copies; within a group shingle multisets are compared exactly.  A group of
    more than ``BLOCK`` texts is cut into blocks, and every two blocks are
    compared in a task of their own.

    Returns one row per input row: ``doc_id``, ``class_id`` (smallest doc_id of
    the class; null only if all are), ``class_size``, ``kept`` (one row of each
    class, with the smallest doc_id) and ``text_key``.  Null texts count as
    empty; a text without words is like equal texts only; repeated rows are in
    one class; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
    rows = (texts.mapInArrow(_bands, "doc_id long, text_key binary, bands array<long>")
            .withColumn("row", F.monotonically_increasing_id()).transform(stored))
    distinct = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    bands = distinct.select("text_key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("text_key").alias("b"), F.count("*").alias("texts")).where("texts > 1")
    groups = connected_components(bands.join(shared, "band").select(F.col("text_key").alias("a"), "b"))

    dealt = paired_blocks(groups, BLOCK).drop("own")
    members = groups.select(F.col("node").alias("text_key")).join(distinct.select("text_key", "doc_id"), "text_key")
    found = keep_documents(texts, members, F.col("text_key")).dropDuplicates(["text_key"])
    links = (found.join(dealt, F.col("text_key") == F.col("node")).select("component", "one", "two", "text_key", "text")
             .groupBy("component", "one", "two").applyInArrow(_compared, "a binary, b binary"))
    classes = connected_components(links)

    named = (rows.drop("bands").join(classes, F.col("text_key") == F.col("node"), "left")
             .withColumn("class", F.coalesce("component", "text_key")).drop("node", "component"))
    best = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("best")
    return (named.join(named.groupBy("class").agg(best, F.count("*").alias("class_size")), "class")
            .select("doc_id", F.col("best.doc_id").alias("class_id"), "class_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_key"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, all columns unchanged."""
    return keep_documents(docs, find_near_copies(docs).where("kept"), text_key())
