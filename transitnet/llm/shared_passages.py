"""Remove passages that documents share word for word, except where each occurs first.

Every window of words names its lowest run of seed words, so texts that share a window share that seed.
Documents are joined on their seeds, and seeds that meet are extended to both sides. What then still agrees
over the least length is a shared passage; overlapping matches form the longest ones. Copies are settled
against the first of them, never against each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.llm.words import mix, powers, row_slices, text_buffers
from transitnet.session import materialize

LEAST_WORDS = 50
SEED_WORDS = 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_NO_KEY = 2**63 - 1


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte of every word, byte after it, n+1 offsets of the rows' words)."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _run_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any runs of the values, given where they start and end."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE_INVERSE, len(values)), out=total[1:])
    base = powers(_BASE, len(values) + 1)
    return lambda start, end: mix((total[end] - total[start]) * base[start] + (end - start).astype(np.uint64))


def _word_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    return _run_hashes(_run_hashes(data.astype(np.uint64) + np.uint64(1))(starts, ends))


def _sliced(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of the texts of a batch, in slices of bounded size."""
    data, offsets = text_buffers(batch.column("text"))
    for first, last in row_slices(offsets):
        own = offsets[first : last + 1]
        yield first, last, data[own[0] : own[-1]], own - own[0]


def _find_seeds(batches: Iterator[pa.RecordBatch], least: int, width: int) -> Iterator[pa.RecordBatch]:
    """One row for each run of windows that name the same seed: where its words are, and hashes of both."""
    for batch in batches:
        for first, _, data, offsets in _sliced(batch):
            starts, ends, rows = _words(data, offsets)
            n = len(starts) - least + 1
            if n <= 0:
                continue
            run = _word_runs(data, starts, ends)
            at = np.arange(len(starts) - width + 1)
            seeds = run(at, at + width)
            place = np.lib.stride_tricks.sliding_window_view(seeds, least - width + 1).argmin(1) + at[:n]
            row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[:n]
            whole = at[:n] + least <= rows[row + 1]
            new = whole.copy()
            new[1:] &= ~whole[:-1] | (place[1:] != place[:-1]) | (row[1:] != row[:-1])
            begin = np.flatnonzero(new)
            own = row[begin]
            end = np.minimum(np.append(begin[1:], n) - 1 + least, rows[own + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(first + own)), batch.column("version").take(pa.array(first + own)),
                    pa.array(begin - rows[own], pa.int32()), pa.array(end - begin, pa.int32()),
                    pa.array(seeds[place[begin]].view(np.int64)), pa.array(run(begin, end).view(np.int64)),
                ],
                ["doc", "version", "start", "size", "seed", "passage"],
            )


def _extend_seeds(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Every way to extend the seeds of a text to the least length, to the left and to the right."""
    for batch in batches:
        found = batch.column("found")
        sizes, flat = np.diff(found.offsets.to_numpy()), found.flatten()
        begin, size = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
        at = np.append(0, np.cumsum(sizes))
        for first, last, data, offsets in _sliced(batch):
            starts, ends, rows = _words(data, offsets)
            own = slice(at[first], at[last])
            row = np.repeat(np.arange(last - first), sizes[first:last])
            n = size[own] - least + 1
            row, low = np.repeat(row, n), np.repeat(begin[own] - np.cumsum(n) + n, n)
            start = low + np.arange(len(low))
            matches = _word_runs(data, starts, ends)(rows[row] + start, rows[row] + start + least)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(first + row)), batch.column("version").take(pa.array(first + row)),
                    pa.array(start, pa.int32()), pa.array(matches.view(np.int64)),
                ],
                ["doc", "version", "start", "match"],
            )


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The texts without the words in the given spans, one space between the words that are left."""
    for texts, spans in batches:
        spans = spans.fill_null([]) if spans.null_count else spans
        sizes, flat = np.diff(spans.offsets.to_numpy()), spans.flatten()
        begin, size = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
        at = np.append(0, np.cumsum(sizes))
        parts = [pa.array([], pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))]
        for first, last, data, offsets in _sliced(pa.RecordBatch.from_arrays([texts], ["text"])):
            starts, ends, rows = _words(data, offsets)
            own = slice(at[first], at[last])
            low = np.repeat(rows[:-1], sizes[first:last]) + begin[own]
            change = np.bincount(low, minlength=len(starts) + 1) - np.bincount(low + size[own], minlength=len(starts) + 1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            left = np.searchsorted(kept, rows)
            # Every kept word takes the byte after it along, which becomes the space; the last one of a row does not.
            length = ends[kept] - starts[kept] + 1
            length[left[1:][left[1:] > left[:-1]] - 1] -= 1
            stop = np.append(0, np.cumsum(length))
            source = np.repeat(starts[kept] - stop[:-1], length) + np.arange(stop[-1])
            out = np.append(data, np.uint8(32))[source]
            spaced = np.ones(len(kept), bool)
            spaced[left[1:][left[1:] > left[:-1]] - 1] = False
            out[stop[1:][spaced] - 1] = 32
            text = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(stop[left].astype(np.int64)), pa.py_buffer(out))
            words = np.diff(rows)
            parts.append(
                pa.StructArray.from_arrays(
                    [text.cast(pa.string()), pa.array(words), pa.array(words - np.diff(left))], ["kept", "n_words", "n_removed"]
                )
            )
        yield pa.concat_arrays(parts)


def remove_shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Documents without the words of any ``least`` words in a row that also start in a document with a lower key.

    Words are runs of anything but ASCII white space, compared byte for byte. Passages are judged on the
    whole input and never cross documents. Adds ``kept`` (the words left, with single spaces), ``n_words``
    and ``n_removed``; input columns with these names are replaced. Null texts count as empty. The key is an
    integer; rows with a null key come after all others. Rows with equal keys don't affect each other, so
    repeats inside one document stay.
    """
    if least < 2 * SEED_WORDS:
        raise ValueError(f"shared passages have at least {2 * SEED_WORDS} words")
    # Rows with the same key are told apart by their texts.
    docs = docs.withColumn("_version", F.hash(text))
    doc = F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY))
    texts = docs.select(doc.alias("doc"), F.col("_version").alias("version"), F.col(text).alias("text"))

    place = "doc long, version int, start int"
    seeds = texts.mapInArrow(partial(_find_seeds, least=least, width=SEED_WORDS), f"{place}, size int, seed long, passage long")
    shared = seeds.groupBy("seed").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), (F.min("passage") == F.max("passage")).alias("alike")
    )
    # Written first, so that Spark can split the rows of a very common seed between tasks when it joins them.
    met = materialize(seeds.join(materialize(shared.where("first < last")), "seed"))

    # Of equal passages around a seed only the first can hold anything new.
    differing = met.where("not alike")
    leading = materialize(differing.groupBy("seed", "passage").agg(F.min("doc").alias("lead")))
    differing = differing.join(leading, ["seed", "passage"])
    found = differing.where("doc = lead").groupBy("doc", "version").agg(F.collect_list(F.struct("start", "size")).alias("found"))
    extended = texts.join(found, ["doc", "version"]).mapInArrow(partial(_extend_seeds, least=least), f"{place}, match long")
    matched = extended.groupBy("match").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")

    repeats = [
        met.where("alike and doc > first"), differing.where("doc > lead"),
        extended.join(matched, "match").where("doc > first").withColumn("size", F.lit(least)),
    ]
    spans = repeats[0].select("doc", "version", "start", "size")
    for more in repeats[1:]:
        spans = spans.unionByName(more.select(*spans.columns))
    spans = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "size")).alias("_spans"))
    spans = spans.select(F.col("doc").alias("_doc"), F.col("version").alias("_of"), "_spans")
    joined = docs.join(spans, (doc == F.col("_doc")) & (F.col("_version") == F.col("_of")), "left")
    cleaned = joined.withColumn("_cut", F.arrow_udf(_cut, "kept string, n_words long, n_removed long")(F.col(text), F.col("_spans")))
    added = {name: F.col("_cut")[name] for name in ("kept", "n_words", "n_removed")}
    return cleaned.withColumns(added).drop("_cut", "_spans", "_doc", "_of", "_version")
