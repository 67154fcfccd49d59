"""Return the documents that an operator has decided to keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_documents(docs: DataFrame, kept: DataFrame, text_key: Column) -> DataFrame:
    """Rows of ``docs`` named by ``kept`` (``doc_id``, ``text_key``), all columns unchanged.

    ``text_key`` computes the same key from the columns of ``docs``.  Rows are
    looked up by doc_id and text together, which spreads many copies of a text
    over many tasks.  Of rows repeated in both one is returned.
    """
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        F.col("doc_id").cast("long").alias("id"), text_key.alias("key"))
    wanted = kept.select("doc_id", "text_key").alias("kept")
    same = F.col("id").eqNullSafe(F.col("kept.doc_id")) & (F.col("key") == F.col("kept.text_key"))
    return named.join(wanted, same, "left_semi").dropDuplicates(["id", "key"]).select("document.*")
