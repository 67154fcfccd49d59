"""From raw documents to packed training sequences, in stages that each keep what the one before let through.

Every stage takes (spark, docs, source_dir) and returns a DataFrame; all but
the last return the columns of ``documents``.  ``run`` stores each stage's
result and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.llm import exact_dedup, language_id, mixing, near_dup, packing
from skyway.llm.queries import tokenizer_file
from skyway.llm.stored import stored
from skyway.sources.tables import read_table


def small_batches(spark: SparkSession) -> None:
    """Hand documents to Python 1,000 at a time, since each may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: null, empty or without a letter.  ``lang`` becomes the one predicted."""
    small_batches(spark)
    trees = language_id.learn_languages(docs)
    names = {c: c if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)}  # apart from those of the prediction
    guessed = language_id.predict_language(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), trees)
    known = guessed.where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.select(*[F.col("lang_pred" if c == "lang" else n).alias(c) for c, n in names.items()])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside: the longest, then the one with the smallest doc_id."""
    small_batches(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return near_dup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents, repeated or in part, until the words of each source come near its target."""
    small_batches(spark)
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every piece of a document with its token ids, sequence and offset there."""
    small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
