"""Hashed word shingles of texts, computed on whole arrays of characters and words."""

from __future__ import annotations

import numpy as np

#: Bytes of text handled at once.
PIECE = 2_000_000
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, *range(9, 14)]] = True
POWERS = np.cumprod(np.full(1 << 16, 0xD6E8FEB86659FD93, dtype=np.uint64), dtype=np.uint64)
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * B
    x = (x ^ (x >> np.uint64(29))) * A
    return x ^ (x >> np.uint64(32))


def _words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every blank-separated word."""
    code = np.frombuffer(b" " + raw + b" ", dtype=np.uint8)
    inside = ~BLANK[code]
    edge = np.diff(inside.view(np.int8))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(first):
        return np.zeros(0, dtype=np.uint64), first
    size = last - first
    at = np.flatnonzero(inside)
    begin = np.cumsum(size) - size
    place = np.arange(len(at)) - np.repeat(begin, size)
    value = (code[at].astype(np.uint64) + np.uint64(1)) * POWERS[place & 0xFFFF]
    return mixed(np.add.reduceat(value, begin) + size.astype(np.uint64)), first


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """Per text, the hash of each of its words, A-Z in lower case.

    Short texts are handled together; a text longer than ``PIECE`` bytes is cut
    at blanks, so memory for characters stays bounded.
    """
    out: list[np.ndarray] = []
    group: list[bytes] = []

    def flush() -> None:
        if group:
            hashes, first = _words(b" ".join(group))
            ends = np.cumsum([len(g) + 1 for g in group])
            out.extend(np.split(hashes, np.searchsorted(first, ends[:-1])))
            group.clear()

    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        if len(raw) > PIECE:
            flush()
            parts = []
            while raw:
                cut = len(raw) if len(raw) <= PIECE else max(raw.rfind(b, 1, PIECE) for b in (b" ", b"\n", b"\t"))
                cut = cut if cut > 0 else next((i for i in range(PIECE, len(raw)) if BLANK[raw[i]]), len(raw))
                parts.append(_words(raw[:cut])[0])
                raw = raw[cut:]
            out.append(np.concatenate(parts))
            size = 0
            continue
        group.append(raw)
        size += len(raw)
        if size >= PIECE:
            flush()
            size = 0
    flush()
    return out


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of ``length`` consecutive words; of all words together where there are fewer."""
    if not len(words):
        return words
    n = min(length, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mixed(total * A + words[i : len(words) - n + 1 + i])
    return np.unique(total)
