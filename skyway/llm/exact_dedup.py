"""Exact duplicates found with counting quotient filters and verified byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.selection import keep_documents
from skyway.llm.stored import stored

SPACES = b" \t\n\x0b\x0c\r"
#: A 64-bit fingerprint is a quotient of so many bits and a remainder of the others.
QUOTIENT_BITS = 20
#: Filters are cut by so many leading bits, so that each merge holds a small range of quotients.
RANGE_BITS = 12


def _bodies(batches: Iterator[pa.RecordBatch], with_body: bool) -> Iterator[pa.RecordBatch]:
    """Per row its doc_id, code points, digest and fingerprint of the text without white space, and that text if asked."""
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        bodies = [text.encode("utf-8", "surrogatepass").translate(None, SPACES) for text in texts]
        digests = [hashlib.sha256(body) for body in bodies]
        # the digest's first half is the fingerprint's source, its hex form the name of the text
        prints = np.frombuffer(b"".join(d.digest()[:8] for d in digests), dtype="<i8")
        columns = [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                   pa.array([d.hexdigest() for d in digests], pa.string()), pa.array(prints, pa.int64())]
        names = ["doc_id", "n_code_points", "text_sha256", "fingerprint"]
        if with_body:
            columns, names = [*columns, pa.array(bodies, pa.binary())], [*names, "body"]
        yield pa.RecordBatch.from_arrays(columns, names)


def build_filter(fingerprints: np.ndarray, counts: np.ndarray | None = None) -> dict[int, bytes]:
    """Counting quotient filters over unsigned 64-bit fingerprints, one for each range of quotients.

    Slots are kept in the order of quotient and remainder.  A range is stored
    as one bit for each quotient (whether it occurs), then the sorted
    remainders, then their counts, then one bit for each slot (whether it is
    the last of its quotient).
    """
    values, places = np.unique(fingerprints, return_inverse=True)
    totals = np.bincount(places, weights=counts, minlength=len(values)).astype("<u8") if len(values) else np.zeros(0, "<u8")
    quotients = values >> np.uint64(64 - QUOTIENT_BITS)
    ranges = quotients >> np.uint64(QUOTIENT_BITS - RANGE_BITS)
    width = 1 << (QUOTIENT_BITS - RANGE_BITS)
    out, cuts = {}, np.flatnonzero(np.diff(ranges, prepend=ranges[:1] + np.uint64(1))) if len(values) else []
    for first, last in zip(cuts, [*cuts[1:], len(values)]):
        own = (quotients[first:last] % np.uint64(width)).astype(np.int64)
        occurs = np.bincount(own, minlength=width) > 0
        run_ends = np.diff(own, append=width) > 0
        remainders = (values[first:last] & np.uint64((1 << (64 - QUOTIENT_BITS)) - 1)).astype("<u8")
        out[int(ranges[first])] = b"".join(x.tobytes() for x in (
            np.packbits(occurs), remainders, totals[first:last], np.packbits(run_ends)))
    return out


def read_filter(key: int, stored: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of one range of a filter."""
    width = 1 << (QUOTIENT_BITS - RANGE_BITS)
    slots = (len(stored) - width // 8) * 8 // (2 * 64 + 1)  # two numbers and a bit for each
    occurring = np.flatnonzero(np.unpackbits(np.frombuffer(stored, np.uint8, width // 8)))
    remainders, counts = np.frombuffer(stored, "<u8", 2 * slots, offset=width // 8).reshape(2, -1)
    run_ends = np.unpackbits(np.frombuffer(stored, np.uint8, offset=width // 8 + 16 * slots), count=slots).astype(np.int64)
    quotients = (occurring[np.cumsum(run_ends) - run_ends] + key * width).astype(np.uint64)
    return (quotients << np.uint64(64 - QUOTIENT_BITS)) | remainders, counts


def merge_filters(key: int, stored: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge filters of one range without loss: equal fingerprints add their counts."""
    parts = [read_filter(key, x) for x in stored]
    values, places = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return values, np.bincount(places, weights=np.concatenate([p[1] for p in parts])).astype(np.int64)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints = [batch.column("fingerprint").to_numpy() for batch in batches]  # eight bytes for each text of the partition
    if prints:
        parts = build_filter(np.concatenate(prints).view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.int32()), pa.array(parts.values(), pa.binary())],
                                         ["range", "filter"])


def _repeated(key: tuple, filters: pa.Table) -> pa.Table:
    values, counts = merge_filters(key[0].as_py(), filters.column("filter").to_pylist())
    return pa.table({"fingerprint": pa.array(values[counts > 1].view(np.int64))})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Distinct values of ``fingerprint`` that occur more than once."""
    filters = prints.select("fingerprint").mapInArrow(_filters, "range int, filter binary")
    return filters.groupBy("range").applyInArrow(_repeated, "fingerprint long")


def find_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal but for white space (space, tab to carriage return).

    Every partition counts the fingerprints of its texts in quotient filters;
    the filters merge range by range.  Only texts whose fingerprint counts more
    than once are compared, as whole byte strings; if two different texts ever
    shared a SHA-256 digest the job would stop instead of merging them.

    Returns one row per input row, dropped ones too: ``doc_id``, ``keep_id``
    (of equal texts the one with the most code points, then the smallest
    doc_id, null last, stays), ``group_size``, ``kept``, ``text_sha256``,
    ``n_code_points``.  A null text counts as empty, and empty texts are equal.
    Of rows repeated with the same doc_id exactly one is kept.  An empty table
    gives an empty result; other columns are ignored.
    """
    names = "doc_id long, n_code_points long, text_sha256 string, fingerprint long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = (texts.mapInArrow(lambda batches: _bodies(batches, False), names)
            .withColumn("row", F.monotonically_increasing_id()).transform(stored))
    repeated = repeated_fingerprints(rows)
    compared = (texts.mapInArrow(lambda batches: _bodies(batches, True), names + ", body binary")
                .join(repeated, "fingerprint", "left_semi").groupBy("text_sha256", "body").count()
                .groupBy("text_sha256").agg(F.count("*").alias("texts")))
    equal = compared.select("text_sha256", F.when(F.col("texts") == 1, True).otherwise(
        F.raise_error(F.lit("different texts share a SHA-256 digest"))).alias("equal"))
    best = F.min(F.struct((-F.col("n_code_points")).alias("size"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))
    groups = (rows.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size"))
              .where("group_size > 1").join(equal.where("equal"), "text_sha256", "left_semi"))
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.isnotnull("best"), F.col("best.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
                    "text_sha256", "n_code_points"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", "")
    key = F.concat_ws(" ", F.sha2(F.encode(body, "utf-8"), 256), F.coalesce(F.length("text"), F.lit(0)))
    kept = find_copies(docs).where("kept").select("doc_id", F.concat_ws(" ", "text_sha256", "n_code_points").alias("text_key"))
    return keep_documents(docs, kept, key)
