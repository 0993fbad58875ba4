"""Words and word n-grams of whole Arrow text columns as 64-bit hashes, in numpy.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D,
with A-Z lower-cased; every other byte counts as it is, so the result does not
depend on a locale or Unicode version. All words of a batch are hashed at once:
a running polynomial sum over the bytes gives each word's hash as a difference
of two sums. Equal words have equal hashes; two different words collide with a
chance of about 2**-64.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20  # bytes hashed at once: bounds the 8-byte temporaries


def _powers(base: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    factors = np.full(_CHUNK + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): the UTF-8 bytes of all texts in a row, null as empty;
    text i is ``bytes[offsets[i]:offsets[i + 1]]``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    raw = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, firsts) of the runs of true bytes, none crossing a text's end;
    text i has the runs ``firsts[i]`` to ``firsts[i + 1]``."""
    n = len(inside)
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    border[0] = border[n] = True
    edge = border.copy()
    edge[1:n] |= inside[1:] != inside[:-1]
    starts = np.flatnonzero(inside & edge[:n])
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are ascending and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = int(np.searchsorted(ends, a + _CHUNK, "right"))
        if j <= i:  # one span longer than a chunk
            digest = hashlib.blake2b(data[a : int(ends[i])].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        b = int(ends[j - 1])
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_VALUES[data[a:b]] * _POWERS[: b - a], out=sums[1:])
        s = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[s]) * _INVERSES[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, firsts): the words of all texts in order; text i has the words
    ``hashes[firsts[i]:firsts[i + 1]]``. Null, empty and blank texts have none."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = runs(_IN_WORD[data], offsets)
    return span_hashes(_LOWER[data], starts, ends), firsts


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive words: entry i covers words i to i + n - 1."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += words[k : k + count] * _POWERS[k + 1]
    return mix(total)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its n-word shingles. A text with
    fewer than n words has its whole sequence as one shingle; without words, none."""
    words, firsts = word_hashes(texts)
    grams = ngram_hashes(words, n)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= n:
            found = np.unique(grams[a : b - n + 1])
        elif b > a:
            found = ngram_hashes(words[a:b], b - a) + np.uint64(b - a)
        else:
            found = np.zeros(0, np.uint64)
        out.append(found)
    return out


def text_slices(texts: pa.Array, size: int = 4 << 20):
    """(first, last) row ranges of about ``size`` bytes each, so that the memory of
    a step does not grow with the batch; one longer text is a range of its own."""
    lengths = np.diff(text_bytes(texts)[1])
    first = total = 0
    for i, length in enumerate(lengths.tolist()):
        if total and total + length > size:
            yield first, i
            first, total = i, 0
        total += length
    if first < len(lengths):
        yield first, len(lengths)
