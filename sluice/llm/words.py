"""Whole batches of texts as flat arrays of word hashes.

A word is a run of characters other than space and \\t \\n \\v \\f \\r. These
separators are single bytes in UTF-8, so the words of a batch of any languages
are found in its joined bytes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_SPACES = bytes(c == 0x20 or 0x09 <= c <= 0x0D for c in range(256))
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """hashes, starts, ends: of each word, as offsets into raw; first[i]:first[i + 1] are the words of text i."""

    raw: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: Iterable[str | None], lower: bool = False) -> Words:
    """Hash each word of each text; lower folds A-Z first. A NULL text has no words."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    raw = b" ".join(parts) + b" "
    space = np.frombuffer((b" " + raw).translate(_SPACES), dtype=bool)
    edge = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edge[0::2], edge[1::2]
    bounds = np.cumsum([0, *(len(p) + 1 for p in parts)], dtype=np.int64)
    data = (raw.lower() if lower else raw) + bytes(8)
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    lengths = ends - starts
    hashes = mix((eights[starts] & _FIRST[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * np.uint64(BASE))
    rest, done = np.flatnonzero(lengths > 8), 8
    while len(rest):
        more = eights[starts[rest] + done] & _FIRST[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * np.uint64(BASE) + more)
        done += 8
        rest = rest[lengths[rest] > done]
    return Words(raw, hashes, starts, ends, np.searchsorted(starts, bounds))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each word on, across text borders; len(hashes) - n + 1 values."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers(BASE, len(hashes)), dtype=np.uint64)])
    return mix((total[n:] - total[:-n]) * powers(BASE_INVERSE, len(hashes) - n + 1))


def batches(frames: Iterable, chars: int = 500_000) -> Iterator:
    """Cut pandas batches with a text column so that each holds about chars characters, or one text."""
    for frame in frames:
        size = frame["text"].str.len().fillna(0).to_numpy().cumsum()
        at = 0
        while at < len(frame):
            past = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, past + chars, side="right")))
            yield frame.iloc[at:end]
            at = end
