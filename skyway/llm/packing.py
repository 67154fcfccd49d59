"""Pack tokenized documents into fixed-length sequences with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.running import with_start
from skyway.llm.stored import stored
from skyway.llm.text_hash import BYTE_VALUES, part_hashes, prefix_hashes, text_slices

#: Texts are tokenized so many bytes at a time, to bound a task's memory.
SLICE_BYTES = 1_000_000
#: Words whose ids a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_500_000
#: Punctuation before which a word that ends in a letter can be cut.
IS_STOP = np.isin(np.arange(256), list(b",.;:!?*#%$&"))


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    Right for tokenizers that drop white space and keep letters and
    punctuation apart, so that a text's ids are those of its words in order.
    Texts are cut at spaces and line feeds, and between an ASCII letter and a
    following stop; all else stays together and is left to the tokenizer.
    Words are known by a 64-bit hash of their bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        same = self.tokenizer.encode("Az", add_special_tokens=False).ids == self.tokenizer.encode("az", add_special_tokens=False).ids
        self.byte_values = BYTE_VALUES.copy()
        if same:  # the tokenizer lower-cases, so both cases of a letter may count as one
            self.byte_values[65:91] = BYTE_VALUES[97:123]
        self.forget()

    def forget(self) -> None:
        self.words, self.places, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words, whose hashes are sorted, to those known."""
        sizes, ids = [], []
        for first in range(0, len(words), 4000):  # the tokenizer's own results are large
            some = words[first:first + 4000]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            sizes.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(some)))
            ids.append(np.array(found.ids, dtype=np.uint32))
        sizes = np.concatenate(sizes)
        places = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.words, hashes)
        self.words, self.places, self.sizes = (np.insert(old, at, new) for old, new in
                                               ((self.words, hashes), (self.places, places), (self.sizes, sizes)))
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all UTF-8 texts, one after another, and the number of ids of each text."""
        data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
        gap = (data == 32) | (data == 10)
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        first = np.append(True, gap[:-1] | letter[:-1] & IS_STOP[data[1:]]) & ~gap
        starts = np.flatnonzero(first)
        ends = np.flatnonzero(np.append(first[1:] | gap[1:], True) & ~gap) + 1
        distinct, used = np.unique(part_hashes(prefix_hashes(data, self.byte_values), starts, ends), return_inverse=True)
        if len(self.words) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        at = np.searchsorted(self.words, distinct)
        new = np.append(self.words, np.uint64(0))[at] != distinct
        new[at == len(self.words)] = True
        if new.any():
            one = np.empty(len(distinct), dtype=np.int64)
            one[used] = np.arange(len(used))
            view = data.tobytes()
            self._learn(distinct[new], [view[a:b].decode("utf-8", "replace") for a, b in
                                        zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
            at = np.searchsorted(self.words, distinct)
        lengths = self.sizes[at][used]
        upto = np.cumsum(lengths)
        total = int(upto[-1]) if len(upto) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.places[at][used] - upto + lengths, lengths)]
        text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        return ids, np.diff(np.append(0, upto)[np.searchsorted(starts, text_ends)], prepend=0)

_TOKENIZERS: dict[str, WordTokenizer] = {}


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    if path not in _TOKENIZERS:  # workers are reused, and so is what they remember
        _TOKENIZERS[path] = WordTokenizer(path)
    for batch in batches:
        for first, texts in text_slices(pc.fill_null(batch.column("text"), ""), SLICE_BYTES):
            ids, sizes = _TOKENIZERS[path].encode(texts)
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            sizes = sizes + 1
            starts = np.cumsum(sizes) - sizes
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            at = starts[doc] + start
            view = memoryview(ids.tobytes())
            found = [view[4 * a:4 * (a + n)] for a, n in zip(at.tolist(), length.tolist())]
            columns = [batch.column("doc_id").slice(first, len(texts)).take(pa.array(doc)), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(map(zlib.crc32, found), pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                edges = np.append(at, len(ids)).astype(np.int32)  # pieces follow each other without gaps
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths, and how many sequences each of them fills.

    From the longest pieces down, the gap that a piece leaves is looked up among
    the lengths, then the sums of two lengths, then of three; a combination that
    fills the gap exactly is used as often as its pieces last.  What is left is
    packed best-fit: into each gap goes the longest piece that fits.  Works on
    the number of pieces of each length, so its cost depends on ``capacity``,
    not on the number of pieces.
    """
    have = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        have[length] = count
    there = have > 0
    pairs = np.zeros(capacity + 1, dtype=np.int64)  # available lengths a such that s - a is available, by the sum s
    for a in np.flatnonzero(there):
        pairs[a:] += there[:capacity + 1 - a]
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(parts: tuple[int, ...]) -> None:
        lengths, per = np.unique(parts, return_counts=True)
        times = int((have[lengths] // per).min())
        plan.append((parts, times))
        have[lengths] -= times * per
        for gone in lengths[have[lengths] == 0]:
            there[gone] = False
            pairs[gone:] -= 2 * there[:capacity + 1 - gone]
            if 2 * gone <= capacity:
                pairs[2 * gone] -= 1

    def lasts(*parts: int) -> bool:
        return all(have[p] >= parts.count(p) for p in parts)

    def pair(total: int, *others: int) -> tuple[int, ...] | None:
        if total < 2 or not pairs[total]:
            return None
        for a in np.flatnonzero(there[1:total // 2 + 1] & there[total - 1:total - total // 2 - 1:-1]) + 1:
            if lasts(int(total - a), int(a), *others):
                return int(total - a), int(a)
        return None

    def fill(first: int) -> tuple[int, ...] | None:
        gap = capacity - first
        if gap == 0:
            return (first,)
        if lasts(first, gap):
            return first, gap
        if found := pair(gap, first):
            return first, *found
        for c in np.flatnonzero(there[1:gap - 1] & (pairs[gap - 1:1:-1] > 0)) + 1:
            if found := pair(int(gap - c), first, int(c)):
                return first, *found, int(c)
        return None

    for first in range(capacity, 0, -1):
        while have[first] and (parts := fill(first)):
            use(parts)
    while there.any():
        parts, gap, left = [], capacity, have.copy()
        while (fit := np.flatnonzero(left[:gap + 1])).size:
            parts.append(int(fit[-1]))
            left[fit[-1]] -= 1
            gap -= int(fit[-1])
        use(tuple(parts))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """For runs of pieces of one length: length, first rank, pieces a sequence, first sequence, offset."""
    rows, ranks, sequence = [], {}, 0
    for parts, times in plan:
        offset = 0
        for length in sorted(set(parts), reverse=True):
            per = parts.count(length)
            rows.append((length, ranks.get(length, 0), per, sequence, offset))
            ranks[length] = ranks.get(length, 0) + per * times
            offset += per * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and place every token in a sequence of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone.  Only longer documents are cut, into pieces of
    ``capacity`` tokens, of which the last may be shorter.  The number of pieces
    of each length (at most ``capacity`` numbers) decides which lengths share a
    sequence; a piece finds its place by its rank among pieces of its length.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``sequence_id``, ``offset``, and with ``keep_ids`` the token ``ids``.
    Repeated rows are packed each; a null doc_id stays null; an empty table
    gives no rows; other columns are ignored.  Every executor must find the
    tokenizer at ``tokenizer_path``.
    """
    names = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    pieces = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(lambda b: _pieces(b, tokenizer_path, capacity, end_id, keep_ids), names).transform(stored))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = _places(plan_sequences(counts, capacity))
    ranked = with_start(pieces.withColumnRenamed("start", "first").withColumn("one", F.lit(1)),
                        "length", "one", ["doc_id", "piece", "ids_crc32"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = places[np.searchsorted((places[:, 0] << 48) + places[:, 1], (length << 48) + rank, side="right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 2], "offset": run[:, 4] + nth % run[:, 2] * length})

    return ranked.withColumn("place", place("length", "start")).select(
        "doc_id", "piece", F.col("first").alias("start"), "length", "ids_crc32", "place.*", *["ids"] * keep_ids)
