"""Identify the language of texts with sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. The weights are trained with the
follow-the-regularised-leader rule under elastic-net penalties, which leaves most of them at zero, and a
temperature fitted on texts kept out of the training makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.llm.samples import bounded_sample
from transitnet.llm.words import mix, row_slices

BUCKETS = 1 << 15
LONGEST = 3
MAX_TRAINING_ROWS = 4_000
UNKNOWN = "und"
RATE, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.01
EPOCHS = 3

_IS_LETTER = np.zeros(0x110000, bool)


def _letters() -> np.ndarray:
    if not _IS_LETTER[97]:
        _IS_LETTER[:] = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _IS_LETTER


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies by bucket, weights by bucket and language, and the temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _gram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, counts) of the character n-grams of each text; a text without letters has none.

    Characters other than letters count as one blank, and n-grams never cross texts.
    """
    letters = _letters()
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    sizes = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))])
    for first, last in row_slices(sizes):
        codes = np.frombuffer("".join(texts[first:last].to_pylist()).encode("utf-32-le"), np.uint32)
        codes = np.where(letters[codes], codes, np.uint32(32)).astype(np.uint64)
        own = sizes[first : last + 1] - sizes[first]
        grams, value = [], np.zeros(len(codes), np.uint64)
        for n in range(LONGEST):
            value = value[: max(len(codes) - n, 0)] * np.uint64(0x1F123BB5) + codes[n:]
            grams.append((mix(value + np.uint64(n)) & np.uint64(BUCKETS - 1)).astype(np.int64))
        for a, b in zip(own[:-1], own[1:], strict=True):
            if not (codes[a:b] != 32).any():
                yield np.empty(0, np.int64), np.empty(0)
                continue
            counts = np.bincount(np.concatenate([g[a : max(b - n, a)] for n, g in enumerate(grams)]), minlength=BUCKETS)
            found = np.flatnonzero(counts)
            yield found, counts[found]


def _features(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for found, counts in _gram_counts(texts):
        values = (1 + np.log(counts)) * idf[found]
        yield found, values / max(np.sqrt(values @ values), 1e-12)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for found, _ in _gram_counts(batch.column(0)):
            total[found] += 1
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after a few passes; one more bucket, always 1, holds the bias."""
    z, n = np.zeros((BUCKETS + 1, n_languages)), np.zeros((BUCKETS + 1, n_languages))

    def weights(at):
        own = z[at]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            found, values, language = rows[i]
            at, x = np.append(found, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[language] -= 1
            gradient = x[:, None] * error
            squared = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / RATE * w
            n[at] += squared
    final = weights(np.arange(BUCKETS + 1))
    return final[:-1], final[-1]


def fit_language_model(
    labelled: DataFrame, text: str = "text", language: str = "lang", max_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Learn to tell apart the languages named in the labelled rows.

    Document frequencies come from all rows, weights from a sample of about ``max_rows``, of which a
    fifth only sets the temperature. Rows with a null language are left out; texts without letters teach
    nothing.
    """
    rows = labelled.where(F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("lang"))
    idf = np.zeros(BUCKETS)
    counted = rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        idf[row.bucket] = row.n
    idf = np.where(idf > 0, np.log((1 + rows.count()) / (1 + idf)) + 1, 0.0)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(f.astype(np.uint16).tobytes(), v.astype(np.float32).tobytes()) for f, v in _features(batch.column(0), idf)]
            columns = [pa.array([x[i] for x in own], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["found", "values", "lang"])

    sample = bounded_sample(rows, max_rows).mapInArrow(featured, "found binary, values binary, lang string")
    kept = sorted(((bytes(r[0]), bytes(r[1]), r[2]) for r in sample.collect() if len(r[0])))
    languages = tuple(sorted({r[2] for r in kept}))
    if not kept:
        return LanguageModel((), idf, np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    order = np.random.default_rng(3).permutation(len(kept))
    examples = [
        (np.frombuffer(kept[i][0], np.uint16).astype(np.int64), np.frombuffer(kept[i][1], np.float32).astype(float), languages.index(kept[i][2]))
        for i in order
    ]
    held = len(examples) // 5
    weights, bias = _train(examples[held:], len(languages))
    if not held:
        return LanguageModel(languages, idf, weights, bias, 1.0)
    scores = np.array([v @ weights[f] + bias for f, v, _ in examples[:held]])
    truth = np.array([x[2] for x in examples[:held]])
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(held), truth], 1e-12)).mean()
    return LanguageModel(languages, idf, weights, bias, float(min(np.geomspace(0.05, 20, 121), key=loss)))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", predicted: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Documents with the likeliest language of their text and its probability.

    Null texts and texts without letters are ``und`` with probability 0, as is every text if the model
    has learned no language. Input columns with the names of the new ones are replaced.
    """
    kind = pa.struct([("language", pa.string()), ("probability", pa.float64())])

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for found, values in _features(texts, model.idf):
                if not len(found) or not model.languages:
                    out.append({"language": UNKNOWN, "probability": 0.0})
                    continue
                p = _softmax((values @ model.weights[found] + model.bias) / model.temperature)
                out.append({"language": model.languages[int(p.argmax())], "probability": float(p.max())})
            yield pa.array(out, kind)

    found = F.arrow_udf(identify, "language string, probability double")(F.col(text))
    named = docs.withColumn("_found", found)
    named = named.withColumn(predicted, F.col("_found.language")).withColumn(score, F.col("_found.probability"))
    return named.drop("_found")
