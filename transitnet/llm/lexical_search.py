"""Rank documents for short texts by the words they share, without an index of the documents.

One automaton holds the terms of all items, each between two separators, so that it finds whole terms only.
A single scan of a text counts all of them at once. The scores are then summed and cut to the best
documents inside every task, so only those travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from transitnet.llm.words import row_slices, text_buffers
from transitnet.session import materialize

# Items are searched for in blocks of at most so many characters, an item counting as ITEM_CHARS more.
BLOCK_CHARS = 2_000_000
ITEM_CHARS = 100
CELLS = 4_000_000
MERGE_GROUPS = 64

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lowered.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_TABLE = np.frombuffer(_BYTES, np.uint8)


def terms_of(text: str | None) -> set[bytes]:
    return set((text or "").encode().translate(_BYTES).split())


def _automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds the numbers of all terms in a text whose bytes are read as characters."""
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)
    found.make_automaton()
    return found


def _count(data: np.ndarray, offsets: np.ndarray, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, ...]:
    """(terms in each row, then row, term and count of every item term that a row holds)."""
    n = len(offsets) - 1
    # A separator before every row and after the last one.
    plain = np.append(np.insert(_TABLE[data], offsets[:-1], 32), np.uint8(32))
    begin = offsets + np.arange(n + 1)
    inside = plain != 32
    totals = np.diff(np.searchsorted(np.flatnonzero(inside[1:] & ~inside[:-1]), begin))
    hits = np.fromiter(chain.from_iterable(automaton.iter(plain.tobytes().decode("latin-1"))), np.int64)
    row = np.searchsorted(begin, hits[::2] - 1, "right") - 1
    keys, counts = np.unique(row << 32 | hits[1::2], return_counts=True)
    return totals, keys >> 32, keys & 0xFFFFFFFF, counts


def _count_terms(batches: Iterator[pa.RecordBatch], automaton: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch.column(1))
        for first, last in row_slices(offsets):
            own = offsets[first : last + 1]
            totals, row, term, count = _count(data[own[0] : own[-1]], own - own[0], automaton.value)
            at = pa.array(np.searchsorted(row, np.arange(last - first + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(v, pa.int32())) for v in (term, count)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(totals), *lists], ["doc", "n", "terms", "counts"])


class _Best:
    """The ``k`` best documents of every item among those seen so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.rows = [np.empty(0, np.int64)] * 3 + [np.empty(0, bool)]
        self.new: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, scores: np.ndarray, docs: np.ndarray, null: np.ndarray) -> None:
        """Take a table of scores, one row for each document; null marks documents without an id."""
        row, item = np.nonzero(scores >= self.least)
        self.new.append((item, scores[row, item], docs[row], null[row]))
        self.size += len(row)
        if self.size > max(len(self.rows[0]), CELLS // 4):
            self.settle()

    def settle(self) -> None:
        item, score, doc, null = (np.concatenate(c) for c in zip(self.rows, *self.new, strict=True))
        order = np.lexsort((doc, null, -score, item))
        own = item[order]
        rank = np.arange(len(own)) - np.searchsorted(own, own)
        last = order[rank == self.k - 1]
        self.least[item[last]] = score[last]
        kept = order[rank < self.k]
        self.rows, self.new, self.size = [item[kept], score[kept], doc[kept], null[kept]], [], 0


def _rank(batches: Iterator[pa.RecordBatch], items: Broadcast, docs: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for every item."""
    ids, weights, starts, owners = items.value
    best = _Best(len(ids), k)
    step = max(CELLS // len(ids), 1)
    for whole in batches:
        for at in range(0, whole.num_rows, step):
            batch = whole.slice(at, step)
            size = np.diff(batch.column(2).offsets.to_numpy())
            term, count = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            norm = 50 + 50 * batch.column(1).to_numpy() * docs // words
            row = np.repeat(np.arange(len(size)), size)
            part = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[row]))
            scores = np.zeros((len(size), len(ids)), np.int64)
            n = starts[term + 1] - starts[term]
            ends = np.cumsum(n)
            # Rows in runs, so that a common term of many items needs no more room than the scores do.
            for low in range(0, len(term), max(CELLS // len(ids), 1)):
                cut = slice(low, low + max(CELLS // len(ids), 1))
                own = n[cut]
                shift = np.repeat(starts[term[cut]] - (ends[cut] - own) + (ends[low - 1] if low else 0), own)
                np.add.at(scores, (np.repeat(row[cut], own), owners[shift + np.arange(len(shift))]), np.repeat(part[cut], own))
            doc = batch.column(0)
            best.add(scores, doc.fill_null(0).to_numpy(), doc.is_null().to_numpy(zero_copy_only=False))
    best.settle()
    item, score, doc, null = best.rows
    yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(doc, mask=null), pa.array(score)], ["item_id", "doc_id", "score"])


def _search_block(texts: DataFrame, items: dict, id_type, k: int) -> DataFrame | None:
    """The best documents of every task for a block of items, given as id to terms."""
    spark = texts.sparkSession
    terms = sorted(set().union(*items.values()))
    automaton = spark.sparkContext.broadcast(_automaton(terms))
    schema = "doc long, n long, terms array<int>, counts array<int>"
    counted = materialize(texts.mapInArrow(lambda batches: _count_terms(batches, automaton), schema))
    docs, words = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not words:
        return None
    holding = np.zeros(len(terms), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    number = {term: i for i, term in enumerate(terms)}
    pairs = sorted((number[term], i) for i, own in enumerate(items.values()) for term in own)
    owners = np.array([i for _, i in pairs], np.int64)
    starts = np.searchsorted(np.array([t for t, _ in pairs]), np.arange(len(terms) + 1))
    known = spark.sparkContext.broadcast((pa.array(items, to_arrow_type(id_type)), weights, starts, owners))
    returned = f"item_id {id_type.simpleString()}, doc_id long, score long"
    return counted.mapInArrow(lambda batches: _rank(batches, known, docs, words, k), returned)


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document scores by the terms it shares with the item, rare terms and short documents counting more
    (BM25 in whole numbers). Documents without a common term are left out, so an item can have fewer rows or
    none. Equal scores are ranked by the integer key, null keys last. Null and empty texts hold no terms.
    Texts of items with the same id count as one; repeated documents are ranked one by one. The items may
    have any size: they are searched for in blocks, and every block reads the documents once.
    """
    id_type = items.schema[item_id].dataType
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    chars = items.agg(F.sum(F.coalesce(F.length(item_text), F.lit(0)) + ITEM_CHARS)).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    found = docs.sparkSession.createDataFrame([], f"item_id {id_type.simpleString()}, doc_id long, score long")
    for block in range(blocks):
        terms: dict = {}
        for name, own in items.where(F.pmod(F.xxhash64(item_id), F.lit(blocks)) == block).select(item_id, item_text).distinct().collect():
            terms[name] = terms.get(name, set()) | terms_of(own)
        part = _search_block(texts, {name: own for name, own in terms.items() if own}, id_type, k) if any(terms.values()) else None
        if part is not None:
            found = found.unionByName(part)
    # First within groups of documents, so that no task gets the best ones of every other task.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    for keys in ([F.col("item_id"), group], [F.col("item_id")]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
