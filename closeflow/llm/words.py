"""Token ids of whole texts, looked up word by word.

Tokenizers that drop white space, or that start a piece at it, encode every word on its own.
Most words of a corpus repeat, so a worker keeps the ids of the words it has seen and only
encodes new ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Words a worker remembers at least, and characters it splits at once.
REMEMBERED, AT_ONCE = 300_000, 2_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, by word; new words are encoded when asked for.

    Words are kept in two generations. When the young one is full, it becomes the old one, and
    words that come again move back, so common words stay while rare ones go. parts: splits a
    word into words whose ids follow each other, or gives the word alone.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], parts: Callable[[str], Sequence[str]] = lambda word: (word,)):
        super().__init__()
        self.encode, self.parts, self.old = encode, parts, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.old = self.copy()
            self.clear()
        ids = self.old.get(word)
        if ids is None:
            parts = self.parts(word)
            ids = self.of(parts) if tuple(parts) != (word,) else np.array(self.encode(word), "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, words: Sequence[str]) -> bytes:
        """The ids of all words, one after the other."""
        return b"".join(map(self.__getitem__, words))


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about AT_ONCE characters, one row at least."""
    for batch in batches:
        sizes = np.cumsum([len(t or "") for t in batch[text].to_pylist()])
        start = 0
        while start < batch.num_rows:
            most = AT_ONCE + (sizes[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(sizes, most, "right")))
            yield batch.slice(start, end - start)
            start = end
