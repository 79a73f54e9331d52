"""Byte-level BPE token ids for batches of whole texts, by the ``tokenizers`` library.

A byte-level BPE model merges inside whitespace-delimited chunks only, so a
text's ids are the ids of its chunks in order.  Natural text repeats its
chunks, so each worker encodes a distinct chunk once and looks it up from then
on; that is several times faster than encoding whole texts and gives the same
ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

_SPACE = "\t-\r \x85\xa0  -     　"
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ɏ"
#: A word before a blank or ASCII punctuation, else a run of non-blanks (each with a space before it, if any),
#: else blanks up to the last one before such a run.  All of these are borders of the tokenizer's own splitting.
_CHUNK = re.compile(f" ?[{_LATIN}]+(?=[{_SPACE}!-/:-@\\[-`{{-~]|$)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Numbers(dict):
    """Numbers chunks in the order they are first looked up; ``fresh`` lists those not encoded yet."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self.fresh.append(chunk)
        self[chunk] = number = len(self)
        return number


class ChunkEncoder:
    """Encodes texts to ids, remembering at most ``limit`` distinct chunks."""

    def __init__(self, path: str, limit: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(self.numbers.fresh, add_special_tokens=False)]
        self.numbers.fresh = []
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.pool = np.concatenate([self.pool, flat])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each (0 for null)."""
        if len(self.numbers) > self.limit:
            self._forget()
        parts = [self._chunks(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        which = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        if self.numbers.fresh:
            self._learn()
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.arange(total) + np.repeat(self.starts[which] - (ends - lengths), lengths)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        return ids, np.diff(bounds)

    def _chunks(self, text: str) -> list[str]:
        if any(s in text for s in self.special):  # these strings are one id wherever they stand: leave the text whole
            return [text]
        return _CHUNK.findall(text)


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """One encoder for each file and worker process."""
    return ChunkEncoder(path)


def batches(texts: list[str | None], most: int = 2_000_000):
    """Cut a list into (start, end) slices of about ``most`` characters, at least one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
