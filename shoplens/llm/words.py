"""Hashes of words and of five-word shingles, for many texts at a time.

A word is a run of letters and digits; case and punctuation are ignored, so texts that
differ only in those are equal here. Everything is computed over whole texts.
"""

from __future__ import annotations

import numpy as np

SHINGLE = 5
SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _slices(data: bytes):
    """Cut ``data`` into slices of about ``SLICE`` bytes that end at a white space."""
    start = 0
    while start < len(data):
        end = start + SLICE
        if end < len(data):
            cut = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end))
            if cut < 0:
                after = [p for p in (data.find(b" ", end), data.find(b"\n", end)) if p >= 0]
                cut = min(after, default=len(data) - 1)
            end = cut + 1
        yield start, data[start:end]
        start = end


def _comparable(text: str | None) -> bytes:
    """The text in lower case, if that moves none of its characters."""
    text = text or ""
    low, data = text.lower().encode("utf-8", "replace"), text.encode("utf-8", "replace")
    return low if len(low) == len(data) else data


def words_in_place(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, counted within its text, and ``offsets`` of the texts.

    Text i has the words from ``offsets[i]`` to ``offsets[i + 1]``; null and empty texts have none.
    """
    parts = [_comparable(t) for t in texts]
    data = b"\n".join(parts)
    hashes, first, last = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    power = inverse = None
    for at, piece in _slices(data):
        raw = np.frombuffer(piece, np.uint8)
        if power is None or len(power) < len(raw):
            power = _powers(_BASE, max(len(raw), min(SLICE, len(data))))
            inverse = _powers(pow(_BASE, -1, 1 << 64), len(power))
        inside = np.concatenate([[False], _WORD_BYTE[raw], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)])])
        hashes.append(mix((total[ends] - total[starts]) * inverse[starts]))
        first.append(starts + at)
        last.append(ends + at)
    first, last = np.concatenate(first), np.concatenate(last)
    text_ends = np.cumsum(np.array([len(p) + 1 for p in parts], np.int64))
    offsets = np.concatenate([np.zeros(1, np.int64), np.searchsorted(first, text_ends)])
    begin = np.repeat(text_ends - np.array([len(p) + 1 for p in parts], np.int64), np.diff(offsets))
    return np.concatenate(hashes), first - begin, last - begin, offsets


def word_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and ``offsets`` as in :func:`words_in_place`."""
    hashes, _, _, offsets = words_in_place(texts)
    return hashes, offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text; a shorter text has one shingle, all its words."""
    counts = np.diff(offsets)
    end = np.repeat(offsets[1:], counts)
    place = np.arange(len(words))
    out = mix(words)
    for step in range(1, size):
        inside = place[:-step] + step < end[:-step]
        out[:-step] += np.where(inside, mix(words[step:] + np.uint64(step)), np.uint64(0))
    whole = (place + size <= end) | ((place == np.repeat(offsets[:-1], counts)) & (np.repeat(counts, counts) < size))
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mix(out[whole]), kept[offsets]


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], multiset: bool = True) -> np.ndarray:
    """Jaccard similarity of shingle lists pair by pair: of multisets, or of sets.

    A pair without any shingle has similarity 0.
    """
    n = len(a[1]) - 1
    pair = np.concatenate([np.repeat(np.arange(n), np.diff(a[1])), np.repeat(np.arange(n), np.diff(b[1]))])
    key = np.concatenate([a[0], b[0]]) ^ mix(pair.astype(np.uint64))
    _, first, which = np.unique(key, return_index=True, return_inverse=True)
    in_a = np.bincount(which[:len(a[0])], minlength=len(first))
    in_b = np.bincount(which[len(a[0]):], minlength=len(first))
    if not multiset:
        in_a, in_b = np.minimum(in_a, 1), np.minimum(in_b, 1)
    shared = np.bincount(pair[first], np.minimum(in_a, in_b), n)
    union = np.bincount(pair[first], np.maximum(in_a, in_b), n)
    return shared / np.maximum(union, 1)


def distinct_shingles(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every text in ascending order and without repeats, as sets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((shingles, owner))
    ordered, text = shingles[order], owner[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]) | (text[1:] != text[:-1])])[:len(order)]
    return ordered[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(offsets) - 1))])


def _tell_repeats_apart(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shingles with their number among equal ones of the same text mixed in, so that multisets become sets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((shingles, owner))
    ordered, text = shingles[order], owner[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]) | (text[1:] != text[:-1])])[:len(order)]
    place = np.arange(len(order))
    out = np.empty_like(shingles)
    out[order] = mix(ordered + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64))
    return out


def overlap_table(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Jaccard similarity of multisets of shingles, of every text of ``a`` (rows) with every text of ``b``."""
    known, which = np.unique(np.concatenate([_tell_repeats_apart(*a), _tell_repeats_apart(*b)]), return_inverse=True)
    in_a, in_b = which[:len(a[0])], which[len(a[0]):]
    sizes = np.diff(b[1])
    out = np.zeros((len(a[1]) - 1, len(sizes)))
    for i, (start, stop) in enumerate(zip(a[1][:-1], a[1][1:], strict=True)):
        held = np.zeros(len(known), bool)
        held[in_a[start:stop]] = True
        met = np.concatenate([[0], np.cumsum(held[in_b])])
        shared = met[b[1][1:]] - met[b[1][:-1]]
        out[i] = shared / np.maximum(stop - start + sizes - shared, 1)
    return out
