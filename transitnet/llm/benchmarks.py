"""Find benchmark items inside documents, allowing for edited words.

An item may differ from its copy in up to a share of its words. Cut into one piece more than that
budget, at least one piece of any such copy is unchanged, so exact piece hits find every candidate. A
bit-parallel edit distance between the words of the item and of the text around a hit then decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from transitnet.llm.words import hashed_words, shingles

PIECE_WORDS = 5
EDIT_SHARE = 0.15
BLOCK_CHARS = 16_000_000
_FILTER_BITS = 20


def closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """(least edit distance of the pattern to any run of the text, where the first such run ends)."""
    size = len(pattern)
    places: dict[int, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    mask, top = (1 << size) - 1, 1 << (size - 1)
    more, less, distance = mask, 0, size
    best = (size, 0)
    for end, word in enumerate(text, 1):
        same = places.get(word, 0)
        down = same | less
        across = (((same & more) + more) ^ more) | same
        up = less | ~(across | more)
        fall = more & across
        distance += bool(up & top) - bool(fall & top)
        up, fall = up << 1, fall << 1
        more = (fall | ~(down | up)) & mask
        less = up & down & mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _Items:
    """The pieces of a block of items, sorted by hash."""

    def __init__(self, ids: list, texts: list):
        self.ids, self.words, self.budgets = [], [], []
        pieces: list[tuple[int, int, int]] = []
        for first, last, hashes, offsets in hashed_words(pa.array(texts, pa.string())):
            runs, starts = shingles(hashes, offsets, PIECE_WORDS)
            for i in range(last - first):
                own = hashes[offsets[i] : offsets[i + 1]]
                if len(own) < PIECE_WORDS:
                    continue
                budget = min(int(len(own) * EDIT_SHARE), len(own) // PIECE_WORDS - 1)
                for k in range(budget + 1):
                    at = len(own) * k // (budget + 1)
                    pieces.append((int(runs[starts[i] + at]), len(self.ids), at))
                self.ids.append(ids[first + i])
                self.words.append(own.tolist())
                self.budgets.append(budget)
        pieces.sort()
        self.hashes = np.array([p[0] for p in pieces], np.uint64)
        self.owners = [p[1:] for p in pieces]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, texts: pa.Array) -> Iterator[list[dict]]:
        """For each text the closest copy of every item that it holds."""
        for first, last, hashes, offsets in hashed_words(texts):
            runs, starts = shingles(hashes, offsets, PIECE_WORDS)
            hits = np.flatnonzero(self.filter[runs >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(self.hashes, runs[hits], "left")
            high = np.searchsorted(self.hashes, runs[hits], "right")
            real = low < high
            hits, low, high = hits[real], low[real], high[real]
            rows = np.searchsorted(hits, starts)
            for i in range(last - first):
                if rows[i] == rows[i + 1]:
                    yield []
                    continue
                own = hashes[offsets[i] : offsets[i + 1]]
                best: dict[int, tuple[int, int, int]] = {}
                seen = set()
                for j in range(rows[i], rows[i + 1]):
                    for item, at in self.owners[low[j] : high[j]]:
                        start = int(hits[j] - starts[i]) - at
                        if (item, start) not in seen:
                            seen.add((item, start))
                            if (found := self._verify(own, item, start)) and found < best.get(item, (found[0] + 1,)):
                                best[item] = found
                yield [
                    {"item_id": self.ids[item], "distance": d, "first_word": a, "n_words": b - a}
                    for item, (d, a, b) in sorted(best.items())
                ]

    def _verify(self, words: np.ndarray, item: int, start: int) -> tuple[int, int, int] | None:
        pattern, budget = self.words[item], self.budgets[item]
        low = max(start - budget, 0)
        text = words[low : max(start + len(pattern) + budget, 0)].tolist()
        distance, end = closest_match(pattern, text)
        if distance > budget:
            return None
        _, length = closest_match(pattern[::-1], text[:end][::-1])
        return distance, low + end - length, low + end


def _search(items: _Items, kind: pa.DataType):
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(items.matches(texts)), kind)

    return search


def benchmark_matches(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text") -> Column:
    """The benchmark items that a text holds, each with its closest copy.

    An array of structs: ``item_id``, ``distance`` (edited words), ``first_word`` and ``n_words`` of the
    copy. Items of fewer than five words are not searched for, and null texts hold none. Repeated items
    are found once each. Items travel to the tasks in blocks of bounded size.
    """
    chars = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    id_type = items.schema[item_id].dataType
    fields = [("item_id", to_arrow_type(id_type)), ("distance", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32())]
    returned = f"array<struct<item_id:{id_type.simpleString()},distance:int,first_word:int,n_words:int>>"
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block)
        rows = own.select(item_id, item_text).distinct().collect()
        search = _search(_Items([r[0] for r in rows], [r[1] for r in rows]), pa.list_(pa.struct(fields)))
        found.append(F.arrow_udf(search, returned)(text))
    return F.concat(*found) if len(found) > 1 else found[0]
