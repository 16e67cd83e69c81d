"""Fingerprint documents by the terms that are neither common nor rare.

Document frequencies over the whole corpus pick a lexicon, the terms inside a band of inverse document
frequency. Each fingerprint part hashes the sorted distinct terms a text has from one random subset
of the lexicon. Every term is in one subset, so no term goes unseen. Subsets differ in size, so that short
and long texts both have parts that survive an edit. Everything runs as built-in functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1 << 20
LOWEST_SHARE = 0.01
HIGHEST_SHARE = 0.1
BUCKET_KEYS = 2048
MOST_BROADCAST_ROWS = 1_000_000
# Terms are dealt to 128 shares. Each of the first subsets has four shares, each of the others has one.
SHARES = 128
LARGE_SUBSETS = 24
SUBSETS = LARGE_SUBSETS + SHARES - 4 * LARGE_SUBSETS


def _slot(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(SLOTS)).cast("int")


def _terms(text: Column) -> Column:
    """Slots of the distinct terms of a text."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(words, _slot))


def build_lexicon(docs: DataFrame, text: str = "text", lowest: float = LOWEST_SHARE, highest: float = HIGHEST_SHARE) -> DataFrame:
    """The terms in at least ``lowest`` and at most ``highest`` of all different texts, as a one-row table.

    Terms are hashed to ``SLOTS`` slots and counted by slot, so the table, one bit for each slot, has the
    same size for any vocabulary. A term has to occur in two texts at least. Copies of a text count once.
    """
    texts = docs.select(F.xxhash64(F.coalesce(text, F.lit(""))).alias("same"), F.col(text).alias("text"))
    copies = texts.groupBy("same").count()
    n, n_repeated = copies.agg(F.count("*"), F.count_if(F.col("count") > 1)).first()
    repeated = copies.where("count > 1").select("same")
    if n_repeated <= MOST_BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    # Only the terms of repeated texts move to meet their copies.
    once = texts.join(repeated, "same", "left_anti").select(_terms(F.col("text")).alias("terms"))
    again = texts.join(repeated, "same", "left_semi").select("same", _terms(F.col("text")).alias("terms"))
    distinct = once.unionByName(again.groupBy("same").agg(F.first("terms").alias("terms")).select("terms"))
    counted = distinct.select(F.explode("terms").alias("slot")).groupBy("slot").count()
    chosen = counted.where(F.col("count").between(max(n * lowest, 2), max(n * highest, 2))).select("slot")
    bits = np.zeros(SLOTS, np.uint8)
    bits[[r.slot for r in chosen.collect()]] = 1
    words = np.packbits(bits, bitorder="little").view(np.int64).tolist()
    return docs.sparkSession.createDataFrame([(words,)], "_lexicon array<bigint>")


def _fingerprint(text: Column, lexicon: Column) -> Column:
    def known(slot):
        return F.getbit(F.element_at(lexicon, F.shiftright(slot, 6) + 1), slot.bitwiseAND(F.lit(63))) == 1

    def placed(slot):
        """The slot, with the number of its subset in the bits above it."""
        share = F.pmod(F.hash(slot), F.lit(SHARES))
        subset = F.when(share < 4 * LARGE_SUBSETS, F.shiftright(share, 2)).otherwise(share - 3 * LARGE_SUBSETS)
        return subset * SLOTS + slot

    def chosen(terms):
        # Texts without lexicon terms are told apart by all their words, those without words as a whole.
        whole = F.when(text != "", F.array(_slot(text))).otherwise(F.array().cast("array<int>"))
        filled = F.filter(F.array(F.filter(terms, known), terms, whole), lambda own: F.size(own) > 0)
        return F.array_sort(F.transform(F.coalesce(F.get(filled, F.lit(0)), F.array().cast("array<int>")), placed))

    def parts(terms):
        subsets = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        own = F.transform(subsets, lambda subset: F.filter(terms, lambda t: F.shiftright(t, SLOTS.bit_length() - 1) == subset))
        return F.array_join(F.transform(own, lambda o: F.when(F.size(o) > 0, F.lower(F.hex(F.xxhash64(o)))).otherwise("")), "-")

    # Arrays of one element name the terms once for all that use them.
    return F.element_at(F.transform(F.transform(F.array(_terms(text)), chosen), parts), 1)


def add_fingerprints(docs: DataFrame, lexicon: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Documents with a fingerprint column for each text column; ``columns`` maps texts to new names.

    A fingerprint has one part for each lexicon subset, joined by dashes; a part without terms is empty.
    A text without lexicon terms has a fingerprint of all its words, and one without words of the text as a
    whole; only empty texts have no filled part. Equal texts have equal fingerprints, and a null text counts
    as empty. An input column that has the name of a new one is replaced.
    """
    # The lexicon is a single row of fixed size.
    joined = docs.crossJoin(F.broadcast(lexicon))
    added = joined.withColumns({name: _fingerprint(F.col(text), F.col("_lexicon")) for text, name in columns.items()})
    return added.drop("_lexicon")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal parts among those where either fingerprint has terms; 1 for equal fingerprints."""
    pairs = F.zip_with(F.split(a, "-"), F.split(b, "-"), lambda x, y: F.when((x != "") | (y != ""), (x == y).cast("double")))
    told = F.filter(pairs, lambda x: x.isNotNull())
    mean = F.aggregate(told, F.lit(0.0), lambda total, x: total + x) / F.size(told)
    return F.when(a == b, 1.0).otherwise(mean)


def _bucket_heads(docs: DataFrame, key: str) -> DataFrame:
    """The highest key of each range of keys, with the next higher range in use; the lowest follows the last.

    Ranges are ordered inside groups of ranges, and only one row for each group meets in one task.
    """
    ranges = docs.groupBy(F.floor(F.col(key) / BUCKET_KEYS).alias("range")).agg(F.max(key).alias("head"))
    ranges = ranges.withColumn("group", F.floor(F.col("range") / BUCKET_KEYS))
    groups = ranges.groupBy("group").agg(F.min("range").alias("first"))
    following = F.coalesce(F.lead("first").over(Window.orderBy("group")), F.min("first").over(Window.partitionBy()))
    inside = F.lead("range").over(Window.partitionBy("group").orderBy("range"))
    joined = ranges.join(groups.select("group", following.alias("following")), "group")
    return joined.select(F.col("head").alias("_head"), F.coalesce(inside, "following").alias("_target"))


def add_next(docs: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Documents with values of the next document in falling order of an integer key.

    ``columns`` maps columns to the names under which the next document's values are added. After the
    last document comes the first. Rows are sorted inside ranges of keys; the first row of each range is
    copied to the end of the range before it, so texts move once.
    """
    heads = _bucket_heads(docs.select(key), key)
    if heads.count() <= MOST_BROADCAST_ROWS:
        heads = F.broadcast(heads)
    own = F.struct(F.floor(F.col(key) / BUCKET_KEYS).alias("range"), F.lit(False).alias("copied"))
    copy = F.struct(F.col("_target").alias("range"), F.lit(True).alias("copied"))
    placed = docs.join(heads, F.col(key) == F.col("_head"), "left").withColumn(
        "_at", F.explode(F.when(F.col("_target").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    )
    order = Window.partitionBy("_at.range").orderBy("_at.copied", F.desc(key), *columns)
    following = placed.withColumn("_next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_at.copied"))
    return following.withColumns({new: F.col("_next")[old] for old, new in columns.items()}).drop("_next", "_at", "_head", "_target")
