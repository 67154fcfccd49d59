"""Remove long passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.near_dup import text_key
from skyway.llm.stored import stored
from skyway.llm.text_hash import mixed, part_hashes, prefix_hashes, text_slices

#: Bytes of a passage that counts as repeated.
LENGTH = 400
#: Bytes of the anchor that every such passage holds.
ANCHOR = LENGTH // 2
#: Texts hashed at a time, in bytes, to bound a task's memory.
SLICE_BYTES = 1_000_000
#: Surroundings of anchors compared within one task.
BLOCK = 4000

SURROUNDING = "gram long, context long, before int, first int, last int, bytes binary"
SPANS = "gram long, context long, spans array<struct<start:int,end:int>>"


def find_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all texts in ``data``, which end at ``ends``: text, place in it, anchor hash, surroundings hash, first and last passage.

    The anchor of a passage of ``LENGTH`` bytes is the part of ``ANCHOR`` bytes
    with the smallest hash, the first one of equals.  Equal passages have equal
    anchors at equal places, so only anchors need to be looked up.  An anchor's
    surroundings span all passages that can have it; those that do have it follow
    each other, and the first and last are given by their starts before the anchor.
    """
    starts = np.concatenate([[0], ends[:-1]])
    prefixes = prefix_hashes(data)
    places = np.arange(max(0, len(data) - ANCHOR + 1))
    width = LENGTH - ANCHOR + 1
    ranks = (part_hashes(prefixes, places, places + ANCHOR) >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    padded = np.full(-(-len(ranks) // width) * width, np.uint64((1 << 64) - 1))
    padded[:len(ranks)] = ranks
    blocks = padded.reshape(-1, width)
    upto, after = np.minimum.accumulate(blocks, axis=1).ravel(), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    text = np.repeat(np.arange(len(ends)), ends - starts)[:max(0, len(data) - LENGTH + 1)]
    passages = np.flatnonzero(np.arange(len(text)) + LENGTH <= ends[text])
    least = np.minimum(after[passages], upto[passages + width - 1])
    at, begins = np.unique((least & np.uint64(0xFFFFFFFF)).astype(np.int64), return_index=True)
    first, last = at - passages[begins], at - passages[np.append(begins[1:], len(passages)) - 1] if len(at) else at
    text = np.searchsorted(ends, at, side="right")
    low, high = np.maximum(starts[text], at - (LENGTH - ANCHOR)), np.minimum(ends[text], at + LENGTH)
    context = mixed(part_hashes(prefixes, low, high) + (at - low).astype(np.uint64) * np.uint64(1 << 20) + (high - at).astype(np.uint64))
    return text, at - starts[text], part_hashes(prefixes, at, at + ANCHOR), context, first, last


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, texts in text_slices(batch.column("text"), SLICE_BYTES):
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            text, at, gram, context, *reach = find_anchors(data, np.cumsum([len(t) for t in texts], dtype=np.int64))
            of = pa.array(text + number)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(of), batch.column("text_key").take(of), pa.array(at, pa.int32()),
                                              pa.array(gram.view(np.int64)), pa.array(context.view(np.int64)),
                                              *[pa.array(r, pa.int32()) for r in reach]],
                                             ["doc_id", "text_key", "at", "gram", "context", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings of the wanted anchors of each text."""
    for batch in batches:
        for text, anchors in zip(batch.column("text").to_pylist(), batch.column("anchors").to_pylist()):
            data = text.encode("utf-8", "surrogatepass")
            low = [max(0, a["at"] - (LENGTH - ANCHOR)) for a in anchors]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a["gram"] for a in anchors], pa.int64()), pa.array([a["context"] for a in anchors], pa.int64()),
                 pa.array([a["at"] - b for a, b in zip(anchors, low)], pa.int32()), pa.array([a["first"] for a in anchors], pa.int32()),
                 pa.array([a["last"] for a in anchors], pa.int32()),
                 pa.array([data[b:a["at"] + LENGTH] for a, b in zip(anchors, low)], pa.binary())], SURROUNDING.replace(",", "").split()[::2])


def _passages(surroundings: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of the anchors in ``surroundings``: row, place relative to the anchor, and a hash."""
    parts = surroundings.column("bytes").to_pylist()
    before, first, last = (surroundings.column(c).to_numpy().astype(np.int64) for c in ("before", "first", "last"))
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    counts = first - last + 1
    row = np.repeat(np.arange(len(parts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts + first, counts)
    prefixes = prefix_hashes(np.frombuffer(b"".join(parts), dtype=np.uint8))
    start = (np.cumsum(sizes) - sizes + before)[row] + place
    return row, place, part_hashes(prefixes, start, start + LENGTH)


def _spans(row: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, list[dict]]]:
    """Join the passages at ``place``, in order, of each row into spans."""
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (place[1:] > place[:-1] + LENGTH)))
    last = np.append(new[1:], len(row)) - 1
    found: dict[int, list[dict]] = {}
    for r, a, b in zip(row[new].tolist(), place[new].tolist(), (place[last] + LENGTH).tolist()):
        found.setdefault(r, []).append({"start": a, "end": b})
    yield from found.items()


def _repeated(group: pa.Table) -> pa.Table:
    """Spans of each surrounding covered by passages that others of the group hold too."""
    row, place, value = _passages(group)
    order = np.argsort(value, kind="stable")
    same = value[order][1:] == value[order][:-1]
    again = np.zeros(len(row), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    found = list(_spans(row[again], place[again])) if again.any() else []
    of = pa.array([r for r, _ in found], pa.int64())
    return pa.table({"gram": group.column("gram").take(of), "context": group.column("context").take(of),
                     "spans": pa.array([s for _, s in found], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))})


def _single_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, place, value = _passages(batch)
        of = pa.array(row)
        yield pa.RecordBatch.from_arrays([batch.column("gram").take(of), batch.column("context").take(of), pa.array(place, pa.int32()),
                                          pa.array(value.view(np.int64))], ["gram", "context", "place", "passage"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, sizes = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, runs, upto, parts = text.encode("utf-8", "surrogatepass"), [], 0, []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                span["end"] = min(span["end"], len(data))  # surroundings end with the text
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(dict(span))
            for run in runs:
                parts.append(data[upto:run["start"]])
                upto = run["end"]
            kept.append(b"".join([*parts, data[upto:]]))
            removed.append(runs)
            sizes.append(len(data))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
             pa.array(removed, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))], ["doc_id", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text all bytes covered by ``LENGTH`` bytes that also start anywhere else in ``docs``.

    Sorting a suffix for every byte would move many times the corpus, so only
    anchors are looked up (see ``find_anchors``).  Those with equal anchors and
    equal surroundings are repeated as a whole.  Where equal anchors have
    different surroundings, all passages in them are hashed and sorted to find
    the equal ones; should one anchor have more than ``BLOCK`` different
    surroundings, its passages are counted one by one over all tasks.  Passages
    count as equal if 64-bit hashes of anchor and passage agree.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the UTF-8 text,
    ``kept`` (the bytes that stay, which may cut a character in two) and
    ``removed`` (maximal removed runs: ``start``, ``end``).  Null texts count as
    empty; repeated rows repeat each other's text; an empty table gives no rows;
    other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
    anchors = texts.mapInArrow(_anchors, "doc_id long, text_key binary, at int, gram long, context long, first int, last int")
    shared = anchors.groupBy("gram").count().where("count > 1").select("gram")
    found = anchors.join(shared, "gram").transform(stored)
    contexts = (found.groupBy("gram", "context").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "at", "first", "last")).alias("one"))
                .transform(stored))
    unlike = (contexts.groupBy("gram").agg(F.count("*").alias("contexts"), F.min("times").alias("least"))
              .where("contexts > 1 and least = 1"))
    wanted = (contexts.join(unlike, "gram").groupBy("one.doc_id", "one.text_key")
              .agg(F.collect_list(F.struct("gram", "context", "one.at", "one.first", "one.last")).alias("anchors")).alias("w"))
    same = texts["doc_id"].eqNullSafe(F.col("w.doc_id")) & (texts["text_key"] == F.col("w.text_key"))
    cut = (texts.join(wanted, same).select("text", "anchors").mapInArrow(_cut, SURROUNDING).dropDuplicates(["gram", "context"])
           .join(unlike.select("gram", "contexts"), "gram").transform(stored))
    tasks = cut.count() // BLOCK + 1
    within = (cut.where(F.col("contexts") <= BLOCK).drop("contexts").groupBy(F.pmod("gram", F.lit(tasks)))
              .applyInArrow(_repeated, SPANS))
    single = cut.where(F.col("contexts") > BLOCK).drop("contexts").mapInArrow(
        _single_passages, "gram long, context long, place int, passage long")
    again = single.join(single.groupBy("passage").count().where("count > 1"), "passage")
    across = again.groupBy("gram", "context").agg(F.collect_list(
        F.struct(F.col("place").alias("start"), (F.col("place") + LENGTH).alias("end"))).alias("spans"))
    partly = within.unionByName(across).select("gram", "context", F.explode("spans").alias("span"))
    placed = (found.join(contexts.select("gram", "context", "times"), ["gram", "context"]).alias("f"))
    whole = placed.where("times > 1").select("doc_id", "text_key", (F.col("at") - (LENGTH - ANCHOR)).alias("start"), (F.col("at") + LENGTH).alias("end"))
    partly = placed.where("times = 1").join(partly, ["gram", "context"]).select(
        "doc_id", "text_key", (F.col("at") + F.col("span.start")).alias("start"), (F.col("at") + F.col("span.end")).alias("end"))
    spans = (whole.union(partly).groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct(F.greatest("start", F.lit(0)).alias("start"), "end")).alias("spans")).alias("s"))
    joined = texts.join(spans, texts["doc_id"].eqNullSafe(F.col("s.doc_id")) & (texts["text_key"] == F.col("s.text_key")), "left")
    return joined.select(texts["doc_id"], "text", "spans").mapInArrow(
        _without, "doc_id long, n_bytes long, kept binary, removed array<struct<start:int,end:int>>")
