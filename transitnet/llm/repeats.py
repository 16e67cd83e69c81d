"""Remove passages that already occurred earlier in the corpus, byte for byte.

All windows of the least length are routed by their lowest inner hash, so equal windows meet in one task
wherever they stand. Runs of windows around the same place of lowest hash form segments. Equal segments are
settled at once: all but the first are repeats. Different segments that share a hash are compared through
a Burrows-Wheeler transform of small blocks: common prefixes are derived in order of their length, each
from the ones a character shorter, and the derivation stops at the least length. Windows that then
still lie in one interval are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitnet.llm.words import mix, powers, row_slices, text_buffers
from transitnet.session import materialize

LEAST_BYTES = 100
ANCHOR_BYTES = 32
TASK_BYTES = 16_000_000
BLOCK_BYTES = 1_000_000
# An anchor with more different segments is compared window by window, each routed by its own hash.
MOST_SEGMENTS = 2_000
REPEAT, COMPARE, COMPARE_WINDOWS = 0, 1, 2
MOST_BROADCAST_ROWS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_FIELDS = ("anchor", "segment", "doc", "start", "size")
_PACKED = "bucket long, " + ", ".join(f"{f} binary" for f in _FIELDS) + ", data binary"


def _lowest(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The minimum of every ``width`` values in a row and its place, the first of equal ones."""
    places, span = np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        right = values[step:] < values[:-step]
        places = np.where(right, places[step:], places[:-step])
        values = np.minimum(values[step:], values[:-step])
        span += step
    return values, places


def _segments(data: np.ndarray, offsets: np.ndarray, least: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(row, first byte, bytes, anchor, hash) of the segments of all rows."""
    n = len(data) - least + 1
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE_INVERSE, len(data)), out=total[1:])
    base = powers(_BASE, len(data))
    low, place = _lowest(mix((total[anchor:] - total[:-anchor]) * base[: len(data) - anchor + 1]), least - anchor + 1)
    inside = np.zeros(n + 1, np.int8)
    sizes = np.diff(offsets)
    filled = sizes >= least
    np.add.at(inside, offsets[:-1][filled], 1)
    np.add.at(inside, offsets[1:][filled] - least + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    new[offsets[:-1][filled]] = True
    first = np.flatnonzero(new)
    stop = np.append(first[1:], n)
    row = np.searchsorted(offsets, first, "right") - 1
    stop = np.minimum(stop, offsets[row + 1] - least + 1)
    end = stop + least - 1
    own = mix((total[end] - total[first]) * base[first] + (end - first).astype(np.uint64))
    return row, first - offsets[row], end - first, low[first], own


def _repeats(table: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The table in order of anchor, segment and place, and which rows repeat an earlier, equal segment."""
    order = np.lexsort((table["start"], table["doc"], table["segment"], table["anchor"]))
    table = {k: v[order] for k, v in table.items()}
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(table["anchor"]) != 0) | (np.diff(table["segment"]) != 0)
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    # A row that is stored twice stands at the same place and does not repeat itself.
    return table, (table["doc"] != table["doc"][head]) | (table["start"] != table["start"][head])


def _pack(table: dict[str, np.ndarray], bucket: np.ndarray, data: list[bytes] | None = None) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with its columns as raw arrays."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    columns: list[list] = [[] for _ in range(len(_FIELDS) + 2)]
    for rows in np.split(order, cuts) if len(order) else ():
        columns[0].append(int(bucket[rows[0]]))
        for i, field in enumerate(_FIELDS, 1):
            columns[i].append(table[field][rows].tobytes())
        columns[-1].append(b"".join([data[i] for i in rows]) if data else b"")
    kinds = [pa.int64()] + [pa.binary()] * (len(_FIELDS) + 1)
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", *_FIELDS, "data"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> tuple[dict[str, np.ndarray], bytes]:
    found: dict[str, list[bytes]] = {f: [] for f in (*_FIELDS, "data")}
    for batch in batches:
        for field, parts in found.items():
            parts += batch.column(field).to_pylist()
    table = {f: np.frombuffer(b"".join(found[f]), np.uint64 if f in ("anchor", "segment") else np.int64) for f in _FIELDS}
    return table, b"".join(found["data"])


def _find_segments(batches: Iterator[pa.RecordBatch], buckets: int, least: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = text_buffers(batch.column(1))
        parts = []
        for first, last in row_slices(offsets):
            own = offsets[first : last + 1]
            row, *rest = _segments(data[own[0] : own[-1]], own - own[0], least, anchor)
            parts.append((row + first, *rest))
        if not parts:
            continue
        row, start, size, low, segment = map(np.concatenate, zip(*parts, strict=True))
        table, repeats = _repeats({"anchor": low, "segment": segment, "doc": docs[row], "start": start, "size": size})
        # Repeats inside the batch are settled here; they keep no anchor.
        bucket = (table["anchor"] % np.uint64(buckets)).astype(np.int64)
        table["anchor"] = np.where(repeats, np.uint64(0), table["anchor"])
        yield from _pack(table, bucket)


def _places(doc: np.ndarray, start: np.ndarray, size: np.ndarray, anchor: np.ndarray, kind: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(doc), 100_000):
        cut = slice(i, i + 100_000)
        columns = [doc[cut], start[cut], size[cut], anchor[cut].view(np.int64), kind[cut].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "size", "anchor", "kind"])


def _match_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, _ = _unpack(batches)
    if not len(table["doc"]):
        return
    settled = table["anchor"] == 0
    parts = [{f: v[settled] for f, v in table.items()}]
    kinds = [np.full(int(settled.sum()), REPEAT)]
    table, repeats = _repeats({f: v[~settled] for f, v in table.items()})
    # Different segments of one anchor are told apart by how many of them there are.
    new = np.ones(len(repeats), bool)
    new[1:] = (np.diff(table["anchor"]) != 0) | (np.diff(table["segment"]) != 0)
    _, group = np.unique(table["anchor"], return_inverse=True)
    segments = np.bincount(group, new)[group] if len(group) else np.empty(0)
    kind = np.where(repeats, REPEAT, np.where(segments > MOST_SEGMENTS, COMPARE_WINDOWS, COMPARE))
    kept = repeats | (new & (segments > 1))
    parts.append({f: v[kept] for f, v in table.items()})
    kinds.append(kind[kept])
    joined = {f: np.concatenate([p[f] for p in parts]) for f in _FIELDS}
    yield from _places(joined["doc"], joined["start"], joined["size"], joined["anchor"], np.concatenate(kinds))


def _cut_segments(batches: Iterator[pa.RecordBatch], buckets: int, least: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments to compare; those of crowded anchors window by window."""
    for batch in batches:
        docs = batch.column("doc").to_pylist()
        data, offsets = text_buffers(batch.column("text"))
        found: dict[bytes | int, tuple] = {}
        for i, wanted in enumerate(batch.column("wanted").to_pylist()):
            text = data[offsets[i] : offsets[i + 1]].tobytes()
            for w in wanted:
                start, end = w["start"], w["start"] + w["size"]
                if w["kind"] == COMPARE:
                    found[len(found)] = (w["anchor"], docs[i], start, text[start:end])
                    continue
                for at in range(start, end - least + 1):
                    found[len(found)] = (None, docs[i], at, text[at : at + least])
        if not found:
            continue
        anchor, doc, start, cut = zip(*found.values(), strict=True)
        keys = [hash_bytes(c) if a is None else a for a, c in zip(anchor, cut, strict=True)]
        anchors = np.array([k & (2**64 - 1) for k in keys], np.uint64)
        size = np.array([len(c) for c in cut], np.int64)
        table = {"anchor": anchors, "segment": anchors, "doc": np.array(doc, np.int64), "start": np.array(start, np.int64), "size": size}
        yield from _pack(table, (mix(anchors) % np.uint64(buckets)).astype(np.int64), list(cut))


def hash_bytes(data: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(data)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of a byte string in order of what follows them, at least ``depth`` bytes deep."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(text)]
    known = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        if known >= depth:
            return order
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        later = np.concatenate([rank[known:], np.zeros(min(known, len(text)), np.uint64)])
        key = rank * np.uint64(len(text) + 1) + later
        known *= 2


def equal_intervals(text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in suffix order, and the number of the interval of equal ``least``-byte prefixes each lies in.

    Two neighbours with the same first byte c come from two consecutive rows that c precedes in the
    transform. Their common prefix ends at length n + 1 exactly if one of length n ends between those
    rows, so each round extends the ends found so far backwards by one byte.
    """
    order = suffix_order(text, least)
    rank = np.empty(len(text), np.int32)
    rank[order] = np.arange(len(text), dtype=np.int32)
    following = rank[np.minimum(order + 1, len(text) - 1)]
    first = text[order]
    ends = np.ones(len(text), bool)
    ends[1:] = first[1:] != first[:-1]
    open_rows = np.flatnonzero(~ends)
    before, after = following[open_rows - 1], following[open_rows]
    for _ in range(least - 1):
        interval = np.cumsum(ends, dtype=np.int32)
        parted = interval[before] != interval[after]
        if parted.any():
            ends[open_rows[parted]] = True
            open_rows, before, after = open_rows[~parted], before[~parted], after[~parted]
    return order, np.cumsum(ends)


def _compare_block(texts: list[bytes], doc: np.ndarray, start: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(doc, first byte, bytes) of the parts of a block's segments that repeat an earlier window."""
    # A byte that UTF-8 never uses ends each segment.
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    order, interval = equal_intervals(text, least)
    owner = np.repeat(np.arange(len(texts)), sizes)
    begin = np.cumsum(sizes) - sizes
    whole = order - begin[owner[order]] <= sizes[owner[order]] - 1 - least
    order, interval = order[whole], interval[whole]
    own = owner[order]
    places = np.lexsort((start[own] + order - begin[own], doc[own], interval))
    order, interval, own = order[places], interval[places], own[places]
    new = np.concatenate([[True], np.diff(interval) != 0])[: len(order)]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    at = start[own] + order - begin[own]
    repeats = np.sort(order[(doc[own] != doc[own][head]) | (at != at[head])])
    if not len(repeats):
        return
    cuts = np.flatnonzero((np.diff(repeats) != 1) | (np.diff(owner[repeats]) != 0)) + 1
    for run in np.split(repeats, cuts):
        i = owner[run[0]]
        yield int(doc[i]), int(start[i] + run[0] - begin[i]), len(run) + least - 1


def _compare_segments(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    table, data = _unpack(batches)
    ends = np.cumsum(table["size"])
    order = np.argsort(table["anchor"], kind="stable")
    found: list[tuple[int, int, int]] = []
    block: list[int] = []
    size = 0

    def compare():
        texts = [data[ends[i] - table["size"][i] : ends[i]] for i in block]
        found.extend(_compare_block(texts, table["doc"][block], table["start"][block], least))

    groups = np.split(order, np.flatnonzero(np.diff(table["anchor"][order])) + 1) if len(order) else []
    for group in groups:
        if len(group) == 1:
            continue
        if size and size + table["size"][group].sum() > BLOCK_BYTES:
            compare()
            block, size = [], 0
        block += group.tolist()
        size += table["size"][group].sum()
    if block:
        compare()
    doc, start, length = (np.array(c, np.int64) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
    yield from _places(doc, start, length, np.zeros(len(doc), np.uint64), np.zeros(len(doc)))


def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for texts, spans in batches:
        data, offsets = text_buffers(texts)
        out = []
        for i, own in enumerate(spans.to_pylist()):
            text = data[offsets[i] : offsets[i + 1]].tobytes()
            kept, at, n_spans = [], 0, 0
            last = -1
            for span in sorted((s["start"], s["start"] + s["size"]) for s in own or ()):
                if span[0] > last:
                    n_spans += 1
                if span[0] > at:
                    kept.append(text[at : span[0]])
                at = last = max(at, span[1])
            kept.append(text[at:])
            left = b"".join(kept)
            out.append({"kept": left, "n_removed": len(text) - len(left), "n_spans": n_spans})
        yield pa.array(out, kind)


def _numbered(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents with a number in ``_doc`` that is never null and differs between different texts.

    It is the key where that tells texts apart. Other rows get numbers above all keys, from their texts.
    """
    numbered = docs.withColumn("_doc", F.col(key).cast("long"))
    own = F.xxhash64(F.coalesce(text, F.lit("")))
    keys = numbered.groupBy("_doc").agg((F.min(own) < F.max(own)).alias("shared"))
    unclear = F.col("shared") | F.col("_doc").isNull()
    last, n_unclear = keys.agg(F.max("_doc"), F.count_if(unclear)).first()
    if not n_unclear:
        return numbered
    last = last or 0
    room = 2**63 - 1 - last
    if room < 2**32:
        raise ValueError(f"keys up to {last} leave no numbers for rows with a null or shared key")
    shared = keys.where(F.col("shared") & F.col("_doc").isNotNull()).select(F.col("_doc").alias("_shared"))
    if n_unclear <= MOST_BROADCAST_ROWS:
        shared = F.broadcast(shared)
    above = F.lit(last) + 1 + F.pmod(own, F.lit(room))
    joined = numbered.join(shared, F.col("_doc") == F.col("_shared"), "left")
    return joined.withColumn("_doc", F.when(F.col("_doc").isNull() | F.col("_shared").isNotNull(), above).otherwise(F.col("_doc"))).drop("_shared")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_BYTES) -> DataFrame:
    """Documents without the bytes of any ``least``-byte string that also starts earlier.

    Earlier means in a document with a lower integer key, or further ahead in the same one. Strings are
    judged on the whole input and never cross documents. Adds ``kept`` (binary: a cut may split a
    character), ``n_removed`` and ``n_spans``, the number of separate cuts; input columns with these names
    are replaced. Null texts count as empty. Rows with the same key and text count as one document and
    are all cut alike. Rows with a null key, or with a key that different texts share, come after all
    others, in an order that depends on their texts alone. ``least`` is at least 64.
    """
    if least < 2 * ANCHOR_BYTES:
        raise ValueError(f"passages have at least {2 * ANCHOR_BYTES} bytes")
    docs = _numbered(docs, key, text)
    texts = docs.select(F.col("_doc").alias("doc"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // TASK_BYTES + 1
    packed = texts.mapInArrow(partial(_find_segments, buckets=buckets, least=least, anchor=ANCHOR_BYTES), _PACKED)
    places = "doc long, start long, size long, anchor long, kind long"
    matched = materialize(packed.repartition(buckets, "bucket").mapInArrow(_match_segments, places))

    wanted = matched.where(F.col("kind") != REPEAT).groupBy("doc").agg(
        F.collect_list(F.struct("start", "size", "anchor", "kind")).alias("wanted")
    )
    cut = texts.join(wanted, "doc").mapInArrow(partial(_cut_segments, buckets=buckets, least=least), _PACKED)
    compared = cut.repartition(buckets, "bucket").mapInArrow(partial(_compare_segments, least=least), places)
    repeats = matched.where(F.col("kind") == REPEAT).unionByName(compared)
    spans = repeats.groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("_spans")).withColumnRenamed("doc", "_doc")
    joined = docs.join(spans, "_doc", "left")
    cleaned = joined.withColumn("_cleaned", F.arrow_udf(_without, "kept binary, n_removed long, n_spans long")(F.col(text), F.col("_spans")))
    added = {name: F.col("_cleaned")[name] for name in ("kept", "n_removed", "n_spans")}
    return cleaned.withColumns(added).drop("_cleaned", "_spans", "_doc")
