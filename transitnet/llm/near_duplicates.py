"""Join texts whose word n-grams overlap, and group them into classes of near duplicates.

Every set of shingles gets MinHash signatures for a forest of prefix tries. Two sets are compared if
they share a prefix in one trie at least; the prefix starts at full length and is shortened until
sets at the threshold meet with the target probability. Tries are never compared pair by pair: each
common prefix links its sets to one of them, and the connected sets form a family. Families are then
verified exactly, in blocks of bounded size, and only counts and class labels leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from transitnet.llm.words import hashed_words, mix, shingles
from transitnet.operators.components import component_labels
from transitnet.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
LONGEST_PREFIX = 8
TARGET_RECALL = 0.9995
BLOCK_SETS = 256
BLOCK_SHINGLES = 2_000_000


def prefix_length(threshold: float, trees: int = TREES, longest: int = LONGEST_PREFIX, recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which two sets at the threshold meet in some trie with the wanted probability."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for first, last, hashes, offsets in hashed_words(texts):
        runs, starts = shingles(hashes, offsets, SHINGLE_WORDS)
        for i in range(last - first):
            yield np.unique(runs[starts[i] : starts[i + 1]])


def _node(own: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    return int(mix(np.array([mix(own).sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def _sketch(batches: Iterator[pa.RecordBatch], trees: int, length: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        nodes, sizes, prefixes = [], [], []
        for own in _shingle_sets(batch.column(1)):
            nodes.append(_node(own))
            sizes.append(len(own))
            if not len(own):
                prefixes.append([])
                continue
            signature = np.full(len(seeds), np.uint64(2**64 - 1))
            for i in range(0, len(own), 2048):
                values = own[i : i + 2048, None] * seeds
                values ^= values >> np.uint64(31)
                np.minimum(signature, (values * np.uint64(0x9FB21C651E98DF25)).min(axis=0), out=signature)
            keys = np.arange(trees, dtype=np.uint64)
            for level in signature.reshape(trees, length).T:
                keys = mix(keys * np.uint64(31) + level)
            prefixes.append(keys.view(np.int64))
        columns = [batch.column(0), nodes, sizes, prefixes]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts; rows whose text has another set than the one asked for are left out."""
    for batch in batches:
        asked = batch.column("node").to_pylist()
        rows, sets = [], []
        for i, own in enumerate(_shingle_sets(batch.column("text"))):
            if _node(own) == asked[i]:
                rows.append(i)
                sets.append(own.tobytes())
        kept = batch.select(["family", "node", "copies", "blocks"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.binary())], ["family", "node", "copies", "blocks", "shingles"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[member] > 1
    owner, member = owner[shared], (np.cumsum(counts > 1) - 1)[member[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    for low in range(0, int(member[-1]) + 1 if len(member) else 0, 4096):
        a, b = np.searchsorted(member, [low, low + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[owner[a:b], member[a:b] - low] = 1
        common += present @ present.T
    return common


def _verify(group: list[tuple], threshold: float) -> Iterator[tuple[int, int, int]]:
    """(node, linked documents, lowest linked node) for two blocks of a family, or for one with itself."""
    members = list({row["node"]: row for row in group}.values())
    sets = [np.frombuffer(row["shingles"], np.uint64) for row in members]
    sizes = np.array([len(s) for s in sets], np.float64)
    common = _overlaps(sets).astype(np.float64)
    linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-6
    np.fill_diagonal(linked, False)
    if members[0]["low"] != members[0]["high"]:
        block = np.array([row["block"] for row in members])
        linked &= block[:, None] != block
    links = linked @ np.array([row["copies"] for row in members])
    nodes = np.array([row["node"] for row in members])
    labels = nodes.copy()
    while True:
        lower = np.minimum(labels, np.where(linked, labels, np.iinfo(np.int64).max).min(axis=1))
        if (lower == labels).all():
            break
        labels = lower
    yield from zip(nodes.tolist(), links.tolist(), labels.tolist(), strict=True)


def _verify_task(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for small in (batch.slice(i, 64) for i in range(0, len(batch), 64)) for row in small.to_pylist())
    out: list[tuple] = []

    def flush():
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        names = ("node", "links", "label", "blocks")
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for _, group in groupby(rows, key=lambda r: (r["family"], r["low"], r["high"])):
        group = list(group)
        out += [(*found, group[0]["blocks"]) for found in _verify(group, threshold)]
        if len(out) > 10_000:
            yield flush()
            out.clear()
    yield flush()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document: the key, ``class_id`` and ``n_links``.

    Two documents are linked if the sets of their five-word shingles have a Jaccard similarity of
    ``threshold`` or more. ``n_links`` counts the documents linked to this one, copies included. Linked
    documents, directly or through others, share a ``class_id``, the lowest key among them. A text of
    one to four words is one shingle. Null texts and texts without words have no links and are classes of
    their own. Repeated rows are copies of each other; further input columns are left out.
    """
    length = prefix_length(threshold)
    fields = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.StructType.fromDDL("node long, size long, prefixes array<long>")])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketch = materialize(texts.mapInArrow(partial(_sketch, trees=TREES, length=length, schema=to_arrow_schema(fields)), fields))
    filled = sketch.where("size > 0")

    prefixes = filled.select("node", F.explode("prefixes").alias("prefix")).distinct()
    shared = prefixes.groupBy("prefix").agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
    meetings = prefixes.join(shared.where("lowest < highest"), "prefix").where("node > lowest")
    families = component_labels(meetings.select("node", "lowest").distinct(), "node", "lowest")

    nodes = filled.groupBy("node").agg(F.count("*").alias("copies"), F.min("size").alias("size"), F.min("key").alias("key"))
    members = nodes.join(families.withColumnRenamed("component", "family"), "node")
    room = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = members.join(room, "family").select("key", "family", "node", "copies", "blocks")
    sets = texts.join(members, "key").mapInArrow(_sets, "family long, node long, copies long, blocks long, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    paired = (
        sets.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "blocks", "shingles")
    )
    order = ["family", "low", "high"]
    verified = materialize(
        paired.repartition(*order).sortWithinPartitions(*order)
        .mapInArrow(partial(_verify_task, threshold=threshold), "node long, links long, label long, blocks long")
    )
    split = component_labels(verified.where("blocks > 1").select("node", "label"), "node", "label")
    whole = verified.where("blocks = 1").select("node", F.col("label").alias("component"))
    links = verified.groupBy("node").agg(F.sum("links").alias("links")).join(whole.unionByName(split), "node")

    counted = nodes.join(links, "node", "left").select(
        "node", "key", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    named = counted.groupBy("component").agg(F.min("key").alias("class_id"))
    classes = counted.join(named, "component").select("node", "class_id", "n_links")
    alone = sketch.where("size = 0").select(F.col("key").alias(key), F.col("key").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return filled.join(classes, "node").select(F.col("key").alias(key), "class_id", "n_links").unionByName(alone)
