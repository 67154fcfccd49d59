"""The corpus operators applied to whole tables, each a function (spark, folder of tables)."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyway.llm import (chat_format, embedding_dedup, exact_dedup, language_id, mixing, near_dup, packing, quality,
                        repeated_text, shared_words, url_filters)
from skyway.sources.tables import read_table

#: Hosts and paths that the crawl may or may not use.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page, with decisions carried over redirects and canonical links."""
    return url_filters.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the one that stands for its text."""
    return exact_dedup.find_copies(read_table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is kept from training."""
    scores = quality.score_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"),
                                   lambda doc_id: language_id.held_out(doc_id, 5, 0))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the output: digests of all turns and of the trained text."""
    def text_digest(parts: list[str]) -> str:
        return hashlib.sha256("".join(parts).encode("utf-8", "surrogatepass")).hexdigest()

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss):
            turns = chat_format.read_turns(text)
            trained = [chat_format.unescape(text[span["start"]:span["end"]]) for span in spans]
            rows.append((len(turns), text_digest([part + "\n" for turn in turns for part in turn]),
                         sum(map(len, trained)), text_digest(trained), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chat_format.format_conversations(conversations).withColumn("d", digests("formatted", "loss")).select("conv_id", "d.*")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """A place for every token of the corpus in sequences of 2048."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    parts = mixing.mix_sources(read_table(spark, source_dir, "documents"))
    return (parts.groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.sum((F.col("last") - F.col("first")) * F.col("times")).alias("taken")).drop("row"))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is kept from training."""
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", language_id.held_out(F.col("doc_id"), 4, 2))
    trees = language_id.learn_languages(docs.where("not held_out"))
    return language_id.predict_language(docs.select("doc_id", "held_out", "text"), trees).drop("text")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document its class of near copies."""
    return near_dup.find_near_copies(read_table(spark, source_dir, "documents")).drop("text_key")


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of links and component of every embedding."""
    return embedding_dedup.link_embeddings(read_table(spark, source_dir, "embeddings"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    found = repeated_text.remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def earlier_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing runs of words that stand earlier in the corpus leaves of every document."""
    found = shared_words.remove_earlier_words(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
