"""Text quality learned from trusted good documents and unlabelled text."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyway.llm.stored import stored

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"
SPACES = b" \t\n\x0b\x0c\r"
STOPS = b".,;:'\"-()?"


def text_features(text: str) -> list[float]:
    """Numbers that tell prose from junk in any language: what it is made of and how much it repeats itself."""
    data = text.encode("utf-8", "replace")
    size = max(1, len(data))

    def share(of: bytes) -> float:
        return 1 - len(data.translate(None, of)) / size if data else 0.0

    words, lines = text.split(), [line for line in text.split("\n") if line]
    n = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:])) / n
    common = Counter(words)
    letters, upper, stops, digits, spaces = map(share, (LETTERS, UPPER, STOPS, DIGITS, SPACES))
    return [np.log1p(len(words)), upper, stops, digits, spaces, max(0.0, 1 - letters - stops - digits - spaces), again,
            len(common) / n ** 0.8, max(common.values(), default=0) / n, 1 - len(set(lines)) / max(1, len(lines)),
            len(lines) / n, min(25.0, len(text) / n), len(zlib.compress(data, 1)) / (size + 50),
            sum(map(str.isalpha, words)) / n]


def _inputs(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """A constant, the scaled features and their squares."""
    near = np.clip((features - centre) / scale, -6, 6)
    return np.hstack([np.ones((len(near), 1)), near, near ** 2 / 6])


@dataclass
class QualityModel:
    """A logistic model of the chance that a text is good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(features, self.centre, self.scale) @ self.weights, -40, 40)))


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``features`` of every whole text; null counts as empty."""
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(computed, "doc_id long, features array<double>")


def _summed(rows: DataFrame, partial) -> np.ndarray:
    """Sum ``partial(features)`` (an array of numbers) over the rows' batches; one row per task reaches the driver."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features")
                own = partial(features.flatten().to_numpy().reshape(batch.num_rows, -1))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

    found = rows.select("features").mapInArrow(sums, "sums array<double>").collect()
    return np.sum([row["sums"] for row in found], axis=0) if found else np.zeros(0)


def learn_quality(texts: DataFrame, trusted: DataFrame, prior: float, penalty: float = 5.0, steps: int = 12) -> QualityModel:
    """Fit a classifier from good texts and unlabelled ones, by their ``features``.

    ``trusted`` are known to be good, ``texts`` are a mix with a share
    ``prior`` of good ones.  With the logistic loss the unbiased risk is
    ``mean over texts of log(1 + exp(g)) - prior * mean over trusted of g``,
    which Newton steps minimise; every step is one pass over all rows.  The part
    of the risk that stands for bad texts can't truly be negative: a step that
    puts it below zero by more than two standard errors of its estimate is
    halved until it doesn't, and ends the fit, since going on would only fit
    noise.  ``penalty`` holds the weights near zero and counts less the more
    texts there are.  If either table is empty every text scores ``prior``.
    """
    moments = _summed(texts, lambda x: np.concatenate([[len(x)], x.sum(0), (x ** 2).sum(0)]))
    width = (len(moments) - 1) // 2
    if not len(moments) or trusted.isEmpty():
        empty = np.zeros(1 + 2 * len(text_features("")))
        empty[0] = np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))
        return QualityModel(np.zeros(len(text_features(""))), np.ones(len(text_features(""))), empty, prior)
    count = moments[0]
    centre = moments[1:1 + width] / count
    scale = np.sqrt(np.maximum(moments[1 + width:] / count - centre ** 2, 1e-12)) + 1e-6
    good = _summed(trusted, lambda x: np.concatenate([[len(x)], _inputs(x, centre, scale).sum(0)]))
    good_mean = good[1:] / good[0]
    weights, penalty = np.zeros(1 + 2 * width), penalty / count

    def look(at: np.ndarray) -> tuple[bool, np.ndarray, np.ndarray]:
        """Whether the risk of bad texts is too far below zero; gradient; curvature."""
        def losses(x: np.ndarray) -> np.ndarray:
            loss = np.log1p(np.exp(np.clip(_inputs(x, centre, scale) @ at, -40, 40)))
            return np.array([loss.sum(), (loss ** 2).sum()])

        def partial(x: np.ndarray) -> np.ndarray:
            inputs = _inputs(x, centre, scale)
            chance = 1 / (1 + np.exp(-np.clip(inputs @ at, -40, 40)))
            return np.concatenate([losses(x), inputs.T @ chance, ((inputs * (chance * (1 - chance))[:, None]).T @ inputs).ravel()])

        found, own, size = _summed(texts, partial) / count, _summed(trusted, losses) / good[0], len(at)
        error = np.sqrt((found[1] - found[0] ** 2) / count + prior ** 2 * (own[1] - own[0] ** 2) / good[0])
        return (found[0] - prior * own[0] < -2 * error, found[2:2 + size] - prior * good_mean + penalty * at,
                found[2 + size:].reshape(size, size))

    _, gradient, curvature = look(weights)
    for _ in range(steps):
        step = np.linalg.solve(curvature + penalty * np.eye(len(weights)), gradient)
        step *= min(1.0, 8 / max(1e-9, np.abs(step).max()))
        below, gradient, curvature = look(weights - step)
        last = below
        while below and np.abs(step).max() > 1e-3:
            step = step / 2
            below, gradient, curvature = look(weights - step)
        weights = weights - step
        if last or np.abs(step).max() < 1e-2:
            break
    return QualityModel(centre, scale, weights, prior)


def score_quality(docs: DataFrame, labels: DataFrame, held_out) -> DataFrame:
    """Score every document of ``docs`` for quality, as ``labels`` (``doc_id``, ``quality`` 0 or 1) marks it.

    ``held_out`` is a function of a doc_id column; no label is read for rows
    where it is true, and their texts take no part in the fit.  Labelled good
    documents are the trusted ones; all other texts, labelled or not, count as
    unlabelled.  The share of good texts is estimated from the labels.

    Returns ``doc_id``, ``held_out`` and ``score`` (0 to 1) for each row.  Null
    texts count as empty; a document with both labels is not trusted; labels
    without a document or a quality are ignored, as are other columns; an empty
    table gives no rows.
    """
    rows = with_features(docs).withColumn("held_out", held_out(F.col("doc_id"))).transform(stored)
    marked = (labels.select(F.col("doc_id").cast("long"), "quality").where("quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).where(~held_out(F.col("doc_id"))).transform(stored))
    share = marked.agg(F.avg("quality")).first()[0]
    texts = rows.where("not held_out")
    trusted = texts.join(marked.where("quality = 1"), "doc_id", "left_semi").select("features").transform(stored)
    model = learn_quality(texts, trusted, 0.5 if share is None else min(0.99, max(0.01, share)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(model.scores(features))],
                                             ["doc_id", "held_out", "score"])

    return rows.mapInArrow(scored, "doc_id long, held_out boolean, score double")
