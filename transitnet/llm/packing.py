"""Pack tokenised documents into training sequences of several lengths.

Each document is cut into full windows of the greatest length, and its rest is routed to the shortest
window that holds it. Longer windows are packed first: a window starts with one rest, and its gap is
filled from the shorter tiers, best fit first, then by cutting. When nothing shorter is left, the
content shrinks to the next shorter window and what is over moves down, so that only the last few
tokens of a task need padding. Sequences of one length are dealt into step groups of equal size and
nearly equal attention cost.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitnet.llm.tokens import WordEncoder, read_tokenizer
from transitnet.llm.words import row_slices, text_buffers

WINDOWS = (2048, 1024, 512, 256)
STEP_TOKENS = 64 * 2048
END_ID = 1
ENCODED_BYTES = 8 << 20

# A piece is (length, start, document); a document is (key, ids).
Piece = tuple[int, int, tuple]


def _cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
    length, start, doc = piece
    return (n, start, doc), (length - n, start + n, doc)


class _Tiers:
    """Rests of documents by window, each tier sorted by length."""

    def __init__(self, windows: tuple[int, ...]):
        self.windows = windows
        self.pieces: dict[int, list[Piece]] = {w: [] for w in windows}

    def add(self, piece: Piece) -> None:
        window = min(w for w in self.windows if w >= piece[0])
        bisect.insort(self.pieces[window], piece, key=lambda p: p[0])

    def fill(self, gap: int, window: int) -> Piece | None:
        """The longest piece of a shorter tier that fits the gap, else the start of a longer one."""
        shorter = [self.pieces[w] for w in self.windows if w < window and self.pieces[w]]
        for tier in shorter:
            if at := bisect.bisect_right(tier, gap, key=lambda p: p[0]):
                return tier.pop(at - 1)
        if not shorter:
            return None
        head, rest = _cut(shorter[-1].pop(0), gap)
        self.add(rest)
        return head


def _pack(rests: list[Piece], windows: tuple[int, ...]) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full sequences as (window, pieces), and the pieces left over, shorter together than the shortest window."""
    tiers, full = _Tiers(windows), []
    for piece in rests:
        tiers.add(piece)
    left: list[Piece] = []
    for k, window in enumerate(windows):
        own = tiers.pieces[window]
        while own:
            sequence = [own.pop()]
            gap = window - sequence[0][0]
            while gap and (piece := tiers.fill(gap, window) or (own and k == len(windows) - 1 and own.pop())):
                if piece[0] > gap:
                    piece, rest = _cut(piece, gap)
                    tiers.add(rest)
                sequence.append(piece)
                gap -= piece[0]
            if not gap:
                full.append((window, sequence))
            elif k == len(windows) - 1:
                left = sequence
            else:
                room = windows[k + 1]
                shrunk = []
                for piece in sequence:
                    if piece[0] > room > 0:
                        piece, rest = _cut(piece, room)
                        tiers.add(rest)
                        shrunk.append(piece)
                        room = 0
                    elif room:
                        shrunk.append(piece)
                        room -= piece[0]
                    else:
                        tiers.add(piece)
                full.append((windows[k + 1], shrunk))
    return full, left


def _step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A group number for each sequence: one window length a group, costs dealt back and forth."""
    groups, first = [0] * len(sequences), 0
    for window in sorted({w for w, _ in sequences}):
        own = [i for i, (w, _) in enumerate(sequences) if w == window]
        own.sort(key=lambda i: -sum(p[0] ** 2 for p in sequences[i][1]))
        n = -(-len(own) * window // step_tokens)
        for rank, i in enumerate(own):
            turn, place = divmod(rank, n)
            groups[i] = first + (place if turn % 2 == 0 else n - 1 - place)
        first += n
    return groups


def _pack_task(
    batches: Iterator[pa.RecordBatch], tokenizer: str, windows: tuple[int, ...], step_tokens: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer)
    task = TaskContext.get().partitionId() << 40
    sequence_id = group_id = task
    left: list[Piece] = []

    def rows(sequences):
        nonlocal sequence_id, group_id
        groups = _step_groups(sequences, step_tokens)
        out: list[tuple] = []
        for (window, pieces), group in zip(sequences, groups, strict=True):
            offset = 0
            for length, start, (key, ids) in pieces:
                cut = ids[start : start + length].tobytes()
                out.append((key, start, length, cut, len(ids), sequence_id, offset, window, group_id + group))
                offset += length
            sequence_id += 1
        group_id += max(groups, default=-1) + 1
        for i in range(0, len(out), 5000):
            columns = zip(*out[i : i + 5000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        for first, last in row_slices(text_buffers(texts)[1], ENCODED_BYTES):
            ids, offsets = encoder.encode(texts.slice(first, last - first))
            full, rests = [], left
            for i, key in enumerate(keys[first:last]):
                own = np.append(ids[offsets[i] : offsets[i + 1]], np.uint32(END_ID))
                doc = (key, own)
                whole = len(own) // windows[0] * windows[0]
                full += [(windows[0], [(windows[0], at, doc)]) for at in range(0, whole, windows[0])]
                if whole < len(own):
                    rests.append((len(own) - whole, whole, doc))
            packed, left = _pack(rests, windows)
            yield from rows(full + packed)
    if left:
        yield from rows([(windows[0], left)])


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row for each piece of a document, with the token ids it puts into a sequence.

    Columns: the key, ``start`` and ``length`` of the piece in the document's ids, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``window`` (the length the sequence is padded to) and ``step_group``. Each document ends with id 1,
    so a null or empty text is that one id. Repeated rows are packed as often as they occur; other input
    columns are left out. ``windows`` are powers of two in falling order. Every task packs its own
    rows, without a shuffle, and pads one sequence at most. Ids of sequences and groups are unique in
    one result, but another run may number them differently.
    """
    if any(w & (w - 1) for w in windows) or sorted(set(windows), reverse=True) != list(windows):
        raise ValueError("windows must be powers of two in falling order")
    fields = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_group long"
    named = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL(fields)])
    from pyspark.sql.pandas.types import to_arrow_schema

    run = partial(
        _pack_task, tokenizer=read_tokenizer(docs.sparkSession, tokenizer), windows=tuple(windows),
        step_tokens=step_tokens, schema=to_arrow_schema(named),
    )
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, named)
