"""Helpers for operators that stream pandas batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

#: Words whose hashes a worker keeps: the first ones met, which are the common ones.
CACHED_WORDS = 200_000
#: Odd, so that its powers can be inverted modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def whole_groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches anew, so that no group of equal ``columns`` is parted."""
    held: list[pd.DataFrame] = []  # rows of the group that the next batch may continue
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[columns] == batch[columns].iloc[-1]).all(axis=1)
        if held and last.all() and (held[0][columns].iloc[0] == batch[columns].iloc[0]).all():
            held.append(batch)
            continue
        if held or not last.all():
            yield pd.concat([*held, batch[~last]], ignore_index=True)
        held = [batch[last]]
    if held:
        yield pd.concat(held, ignore_index=True)


class WordHashes(dict):
    """64-bit hashes of words; those of common words are computed once per worker."""

    def __missing__(self, word: bytes | str) -> int:
        out = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = out
        return out

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


WORD_HASHES = WordHashes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words; equal runs give equal hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes * _powers(BASE, len(hashes)), dtype=np.uint64)))
    out = (sums[width:] - sums[:n]) * _powers(INVERSE, n)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))
