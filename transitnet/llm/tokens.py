"""Subword ids of whole texts, with each distinct word encoded once in a task."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CACHED_WORDS = 400_000

# Characters up to U+017F lower one by one and are already composed, so lowering a word before the
# tokenizer does gives the same ids.
_PLAIN = re.compile("[\x00-ſ]*")


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Tasks get this text, not the path, so executors need no copy of the file.
    """
    if path is None:
        path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts with a tokenizer that never merges across white space.

    Texts are split at white space, and every distinct piece is encoded once and remembered, up to
    ``CACHED_WORDS`` pieces; later pieces are encoded again for each batch they occur in.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[str, np.ndarray] = {}

    def _learn(self, words: list[str], into: dict[str, np.ndarray]) -> None:
        letters = [w for w in words if w.isalpha() and _PLAIN.fullmatch(w)]
        joined = [" ".join(letters[i : i + 50]) for i in range(0, len(letters), 50)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        if found:
            ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            into.update(zip(letters, np.split(ids, ends[:-1]), strict=True))
        others = [w for w in words if w not in into]
        for word, x in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            into[word] = np.array(x.ids, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, n+1 offsets); null and empty texts have no ids."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.utf8_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        stems, tails = [], []
        for word in pieces.dictionary.to_pylist():
            if _PLAIN.fullmatch(word):
                word = word.lower()
            tail = ""
            if word[-1:] in (".", ",") and word[-2:-1].isalpha():
                word, tail = word[:-1], word[-1]
            stems.append(word)
            tails.append(tail)
        new = list({w for w in (*stems, *tails) if w not in self.known})
        own: dict[str, np.ndarray] = {}
        self._learn(new, own)
        if len(self.known) < CACHED_WORDS:
            self.known.update(own)
            own = {}
        get = lambda w: own[w] if w in own else self.known[w]
        parts = [get(w) for pair in zip(stems, tails, strict=True) for w in pair]
        part_sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        flat = np.concatenate([*parts, np.empty(0, np.uint32)])
        sizes = part_sizes[::2] + part_sizes[1::2]
        first = np.cumsum(sizes) - sizes
        at = pieces.indices.to_numpy(zero_copy_only=False)
        n = sizes[at]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = flat[np.repeat(first[at] - ends[:-1], n) + np.arange(ends[-1])]
        words = split.offsets.to_numpy()
        return ids, ends[words - words[0]]
