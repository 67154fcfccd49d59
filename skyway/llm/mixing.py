"""Mix sources of a corpus to target weights, block by block."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.running import with_start
from skyway.llm.stored import stored

#: Words in a block, the unit in which the mix draws.
BLOCK = 128
#: Output shards, each with its own draw.
SHARDS = 256
WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Share ``share`` times all sizes out by weight; no source gets over ``most`` times its size.

    What a source can't take is shared among the others by weight, until none
    is above its limit or all are at it.
    """
    limit = most * np.asarray(sizes, dtype=float)
    weights, target = np.asarray(weights, dtype=float), np.zeros(len(sizes))
    free, rest = np.ones(len(sizes), dtype=bool), share * float(sum(sizes))
    while free.any():
        target[free] = rest * weights[free] / weights[free].sum()
        above = free & (target > limit)
        if not above.any():
            break
        target[above] = limit[above]
        free &= ~above
        rest = share * float(sum(sizes)) - target[~free].sum()
    return target.tolist()


def draw_counts(targets: Sequence[float], blocks: Sequence[int], most: int, seed: int) -> np.ndarray:
    """Blocks that each output shard takes from each source (shards by sources).

    Every shard's counts are one multinomial draw, with probabilities in
    proportion to what each source still lacks, so that the noise of earlier
    shards evens out.  A draw beyond ``most`` times a source's blocks is drawn
    again among the others.
    """
    random = np.random.default_rng(seed)
    targets, limit = np.asarray(targets, dtype=float), most * np.asarray(blocks, dtype=np.int64)
    taken = np.zeros(len(targets), dtype=np.int64)
    ends = np.round(np.linspace(0, targets.sum(), SHARDS + 1)).astype(np.int64)
    counts = np.zeros((SHARDS, len(targets)), dtype=np.int64)
    for shard, slots in enumerate(np.diff(ends)):
        while slots > 0:
            lacking = np.where(taken < limit, np.maximum(targets - taken, 0), 0)
            if lacking.sum() <= 0:
                break
            drawn = np.minimum(random.multinomial(slots, lacking / lacking.sum()), limit - taken)
            counts[shard] += drawn
            taken += drawn
            slots -= drawn.sum()
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Images of ``index`` under a pseudorandom permutation of 0 .. ``size`` - 1, one for each ``key``.

    A Feistel network permutes the next power of four; images beyond ``size``
    are permuted again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mix = (right + key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mix = (mix ^ (mix >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mix >> np.uint64(33)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                seed: int = 17) -> DataFrame:
    """Choose which words of ``docs`` a mix takes, so that each source comes near its target.

    A document's size is its number of words (runs of characters other than
    space and tab to carriage return).  Sources in the order of their code
    points, null last, have the ``weights`` in turn; see ``target_sizes`` for
    what they get.  The words of a source, documents end to end, form blocks of
    ``BLOCK`` words.  Every output shard draws how many blocks it takes from
    each source; a source's draws are numbered and mapped to its blocks by a
    pseudorandom permutation for each pass over the source, so no block is
    taken more than ``most`` times.

    Returns one row per block and document with ``row`` (numbers the documents), ``doc_id``, ``text_hash``
    (xxhash64 of the text), ``size``, ``source_size``, ``target``, ``first``
    and ``last`` (words of the document in the block, from 0, the last one not
    included) and ``times`` the mix takes them; a document without words has
    one row that takes nothing.  The result does not depend on partitioning.
    Null texts have no words; repeated rows are separate documents; an empty
    table gives no rows; other columns are ignored.  The list of sources, with
    their sizes, is handled on the driver.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_hash"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.monotonically_increasing_id().alias("row")).transform(stored)
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    blocks = [-(-size // BLOCK) for size in sizes]
    counts = draw_counts([t * b / max(s, 1) for t, b, s in zip(targets, blocks, sizes)], blocks, most, seed)
    sources = spark.createDataFrame(
        [(r["source"], i, r["size"], t) for i, (r, t) in enumerate(zip(totals, targets))],
        "name string, source_no int, source_size long, target double")
    named = sized.join(sources, sized["source"].eqNullSafe(sources["name"])).drop("source", "name")
    laid = with_start(named, "source_no", "size", ["doc_id", "text_hash"])

    drawn = counts.ravel()  # slots of shard 0 for each source, then of shard 1, ...
    ends, before = np.cumsum(drawn), (np.cumsum(counts, axis=0) - counts).ravel()

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_blocks = np.asarray(blocks, dtype=np.int64)
        for batch in batches:
            slot = batch.column("id").to_numpy()
            draw = np.searchsorted(ends, slot, side="right")
            source = draw % len(own_blocks)
            nth = before[draw] + slot - (ends[draw] - drawn[draw])
            size = own_blocks[source]
            block = permuted(nth % size, size, source * most + nth // size + seed * 1_000_003)
            yield pa.RecordBatch.from_arrays([pa.array(source.astype(np.int32)), pa.array(block)], ["source_no", "block"])

    taken = (spark.range(int(drawn.sum())).mapInArrow(slots, "source_no int, block long")
             .groupBy("source_no", "block").agg(F.count("*").alias("times")))
    parts = (laid.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
                F.floor(F.col("start") / BLOCK), F.floor((F.col("start") + F.col("size") - 1) / BLOCK)))))
             .withColumn("first", F.greatest(F.lit(0), F.col("block") * BLOCK - F.col("start")))
             .withColumn("last", F.least("size", (F.col("block") + 1) * BLOCK - F.col("start"))))
    return (parts.join(taken, ["source_no", "block"], "left")
            .select("row", "doc_id", "text_hash", "size", "source_size", "target",
                    F.coalesce("first", F.lit(0)).cast("long").alias("first"),
                    F.coalesce("last", F.lit(0)).cast("long").alias("last"), F.coalesce("times", F.lit(0)).alias("times")))


def _cut(text: str, parts: list[dict]) -> list[str]:
    """The texts of runs of words; ``parts`` are ordered, and those that follow each other make one run."""
    runs: list[list] = []
    for part in parts:
        if runs and runs[-1][:2] == [part["row"], part["turn"]] and runs[-1][3] == part["first"]:
            runs[-1][3] = part["last"]
        else:
            runs.append([part["row"], part["turn"], part["first"], part["last"]])
    words = [m.span() for m in re.finditer(WORD, text)]
    return [text if last - first == len(words) else text[words[first][0]:words[last - 1][1]] for _, _, first, last in runs]


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: ``docs`` with only the words that the mix takes, as often as it takes them.

    Words that a pass over a source takes one after another from a document
    form a row, with the white space between them and the document's other
    columns; ``n_chars``, where there is one, is counted anew.
    """
    parts = (mix_sources(docs, **options).where("times > 0")
             .withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
             .groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_list(F.struct("row", "turn", "first", "last"))).alias("parts")))
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    one = named.dropDuplicates(["id", "hash"])  # repeated rows have their parts together
    found = one.join(parts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))

    @F.pandas_udf("array<string>")
    def cut(texts, taken):
        import pandas as pd
        return pd.Series([_cut(text, parts) for text, parts in zip(texts, taken)])

    rows = found.select("document", F.explode(cut("document.text", "parts")).alias("taken"))
    return rows.select(*[F.col("taken").alias(c) if c == "text" else
                         F.length("taken").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else
                         F.col(f"document.`{c}`").alias(c) for c in docs.columns])
