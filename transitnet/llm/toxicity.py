"""Score texts by their highest-scoring toxic passages.

Words get log-odds between toxic and clean training documents, smoothed by a Dirichlet prior at the
pooled rate, and every other word costs a little. One scan over a text finds all maximal-scoring
segments. Their scores are compared with the best score a clean text of that length would reach by
chance (an extreme-value distribution), and the excess is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitnet.llm.samples import bounded_sample
from transitnet.llm.words import hashed_words

MAX_TRAINING_ROWS = 40_000
MAX_WORDS = 50_000
PRIOR_DOCUMENTS = 100
LEAST_Z = 3.0
WORD_COST = 0.25

PASSAGES = "array<struct<first_word:int,n_words:int,excess:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word hashes with their log-odds, the decay of chance scores, and the calibration."""

    words: np.ndarray
    odds: np.ndarray
    decay: float
    slope: float
    intercept: float


def maximal_segments(positions: Iterable[int], scores: Iterable[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) of a sequence, in linear time.

    ``positions`` rise and have the positive ``scores``; all other places cost ``cost`` each.
    """
    total, last = 0.0, -1
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, link
    for position, score in zip(positions, scores, strict=True):
        total -= cost * (position - last - 1)
        before, first, last = total, position, position
        total += score
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= before:
                at = found[at][4]
            if at < 0 or found[at][1] >= total:
                found.append((before, total, first, last, at))
                break
            before, _, first, _, link = found[at]
            del found[at:]
            at = link
    return [(first, end, after - before) for before, after, first, end, _ in found]


def _passages(texts: pa.Array, model: ToxicityModel) -> Iterator[list[tuple[int, int, float]]]:
    """The significant segments of each text as (first word, words, excess over chance)."""
    for first, last, hashes, offsets in hashed_words(texts):
        at = np.minimum(np.searchsorted(model.words, hashes), max(len(model.words) - 1, 0))
        hit = np.flatnonzero(model.words[at] == hashes) if len(model.words) else np.empty(0, np.int64)
        own = np.searchsorted(hit, offsets)
        for i in range(last - first):
            if own[i] == own[i + 1]:
                yield []
                continue
            places = hit[own[i] : own[i + 1]]
            chance = np.log(offsets[i + 1] - offsets[i])
            segments = maximal_segments((places - offsets[i]).tolist(), model.odds[at[places]].tolist(), WORD_COST)
            kept = ((a, b - a + 1, model.decay * s - chance) for a, b, s in segments)
            yield [x for x in kept if x[2] > 0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        words, labels = [], []
        for first, last, hashes, offsets in hashed_words(batch.column(0)):
            for i in range(last - first):
                own = np.unique(hashes[offsets[i] : offsets[i + 1]])
                words.append(own)
                labels.append(np.full(len(own), toxic[first + i]))
        if words:
            distinct, at = np.unique(np.concatenate(words), return_inverse=True)
            hits = np.bincount(at, np.concatenate(labels), len(distinct)).astype(np.int64)
            clean = np.bincount(at, minlength=len(distinct)) - hits
            for i in range(0, len(distinct), 100_000):
                cut = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct[cut].view(np.int64)), pa.array(hits[cut]), pa.array(clean[cut])],
                    ["word", "toxic", "clean"],
                )


def _decay(odds: np.ndarray, rates: np.ndarray) -> float:
    """The positive root of E[exp(root * score)] = 1 over the words of clean texts."""
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = np.sum(rates * np.exp(np.minimum(middle * odds, 500))) + (1 - rates.sum()) * np.exp(-middle * WORD_COST)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic regression."""
    weights = np.zeros(2)
    design = np.stack([x, np.ones_like(x)], axis=1)
    penalty = np.diag([0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + penalty @ weights
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + penalty, gradient)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(weights[0]), 0.0), float(weights[1])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn word scores and calibration from a sample of at most about ``max_rows`` labelled rows.

    Rows with a null label are left out and a null text has no words. Without rows of both labels no
    word gets a score, and every text then has the share of toxic rows as its probability.
    """
    rows = labelled.where(F.col(label).isNotNull())
    rows = bounded_sample(rows.select(F.col(text).alias("text"), (F.col(label) > 0).cast("int").alias("label")), max_rows)
    sizes = rows.agg(F.count("label"), F.sum("label")).first()
    toxic, clean = sizes[1] or 0, sizes[0] - (sizes[1] or 0)
    prior = F.lit(PRIOR_DOCUMENTS / max(toxic + clean, 1)) * (F.col("toxic") + F.col("clean"))
    hits, misses = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(hits / (toxic + PRIOR_DOCUMENTS)) - F.log(misses / (clean + PRIOR_DOCUMENTS))
    counted = rows.mapInArrow(_count_words, "word long, toxic long, clean long").groupBy("word")
    scored = (
        counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("odds", odds)
        .withColumn("z", odds / F.sqrt(1 / hits + 1 / misses))
        .where((F.col("z") >= LEAST_Z) & F.lit(min(toxic, clean) > 0))
        .orderBy(F.desc("z"), "word")
        .limit(MAX_WORDS)
        .select("word", "odds", "clean")
        .collect()
    )
    words = np.array([r.word for r in scored], np.int64).view(np.uint64)
    order = np.argsort(words)
    words, weights = words[order], np.array([r.odds for r in scored])[order]
    # Chance hits for each word of a clean text, taking a few hundred words for a text.
    rates = (np.array([r.clean for r in scored])[order] + 0.5) / (clean + 1) / 300
    decay = _decay(weights, rates / max(1.0, 2 * rates.sum())) if len(words) else 1.0
    model = ToxicityModel(words, weights, decay, 0.0, 0.0)
    excess = rows.select(_excess(F.col("text"), model).alias("x"), "label").collect()
    if not excess:
        return ToxicityModel(words, weights, decay, 0.0, -30.0)
    slope, intercept = _logistic(np.array([r.x for r in excess]), np.array([float(r.label) for r in excess]))
    return ToxicityModel(words, weights, decay, slope, intercept)


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """Every significant toxic passage of a text: its first word, its length and its excess over chance."""
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("excess", pa.float64())]))

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names = ("first_word", "n_words", "excess")
            yield pa.array([[dict(zip(names, x, strict=True)) for x in own] for own in _passages(texts, model)], kind)

    return F.arrow_udf(find, PASSAGES)(text)


def _excess(text: Column, model: ToxicityModel) -> Column:
    return F.aggregate(toxic_passages(text, model), F.lit(0.0), lambda total, p: total + p["excess"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Documents with the probability that their text is toxic; an input column of that name is replaced.

    A null or empty text has no toxic passage and gets the probability of a text without any.
    """
    z = F.lit(model.slope) * _excess(F.col(text), model) + F.lit(model.intercept)
    return docs.withColumn(score, 1 / (1 + F.exp(-z)))
