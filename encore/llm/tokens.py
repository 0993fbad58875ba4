"""Token ids of whole text columns by a public byte-level BPE vocabulary.

Such a vocabulary never joins a word to the space that follows it, so the ids
of a text are the ids of its space-led words in a row. Each worker keeps the
ids of the words it has met and looks up a whole batch at once; only new words
are encoded. The ids equal those of the ``tokenizers`` library for the file.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from encore.llm.words import span_hashes, text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_WORDS = 2_000_000  # words kept by a worker: about 60 MB


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file in ``folder``, or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordTokenizer:
    """Encodes text columns to ids; unsigned 16-bit when the vocabulary allows, else 32-bit."""

    def __init__(self, path: str):
        self._exact = tokenizers.Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)["model"]["vocab"]
        # The file writes bytes as printable characters: itself, or 256 and up in turn.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        special = {t.content for t in self._exact.get_added_tokens_decoder().values()}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in vocab.items() if word not in special}
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._special = tuple(special)
        self._size_of = np.zeros(self._exact.get_vocab_size(), np.int64)
        for word, i in ranks.items():
            self._size_of[i] = len(word)
        self.dtype = np.uint16 if self._exact.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        special = {i: t.content.encode() for i, t in self._exact.get_added_tokens_decoder().items()}
        return [special[i] if i in special else self._fast.decode_single_token_bytes(i) for i in range(len(self._size_of))]

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # sorted hashes of known words
        self._entry = np.zeros(0, np.int64)  # their places in the lists below
        self._start = np.zeros(1, np.int64)
        self._ids = np.zeros(0, self.dtype)

    def _learn(self, keys: np.ndarray, words: list[bytes], plain: np.ndarray) -> None:
        """Add new words. Plain ones, led by a space and surely ended, are encoded as one
        text, whose ids fall to the words by their lengths in bytes; others one by one."""
        joined = b"".join(w for w, p in zip(words, plain.tolist()) if p).decode("utf-8")
        if any(s in joined for s in self._special):
            joined, plain = "", np.zeros(len(words), bool)
        ids = np.array(self._fast.encode_ordinary(joined), np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.searchsorted(np.cumsum(self._size_of[ids]), np.cumsum(sizes[plain])) + 1
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.diff(ends, prepend=0)
        parts = [ids]
        for i in np.flatnonzero(~plain).tolist():
            parts.append(np.array(self._exact.encode(words[i].decode("utf-8"), add_special_tokens=False).ids, np.int64))
            counts[i] = len(parts[-1])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        entries = np.empty(len(words), np.int64)
        entries[order] = np.arange(len(words)) + len(self._start) - 1
        self._start = np.concatenate([self._start, np.cumsum(counts[order]) + self._start[-1]])
        self._ids = np.concatenate([self._ids, np.concatenate(parts).astype(self.dtype)])
        at = np.searchsorted(self._keys, keys)
        self._keys, self._entry = np.insert(self._keys, at, keys), np.insert(self._entry, at, entries)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, firsts): text i has the ids ``ids[firsts[i]:firsts[i + 1]]``; null and empty texts have none."""
        data, offsets = text_bytes(texts)
        n = len(data)
        if n == 0:
            return np.zeros(0, self.dtype), np.zeros(len(offsets), np.int64)
        # A word starts at a space after a byte that surely ends no white space:
        # a printable ASCII one, or the end of a two-byte letter.
        sure = (data > 0x20) & (data < 0x7F)
        sure[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        lead = np.zeros(n + 1, bool)
        lead[1:n] = (data[1:] == 0x20) & sure[:-1]
        lead[offsets] = True
        lead[n] = True
        cuts = np.flatnonzero(lead)
        starts, ends = cuts[:-1], cuts[1:]
        found, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) + len(found) > _MOST_WORDS:
            self._forget()
        new = np.ones(len(found), bool)
        if len(self._keys):
            new = self._keys[np.minimum(np.searchsorted(self._keys, found), len(self._keys) - 1)] != found
        raw = data.tobytes()
        a, b = starts[first[new]], ends[first[new]]
        words = [raw[i:j] for i, j in zip(a.tolist(), b.tolist())]
        self._learn(found[new], words, (data[a] == 0x20) & sure[b - 1] & (b - a > 1))
        entry = self._entry[np.searchsorted(self._keys, found)][inverse]
        begin, length = self._start[entry], self._start[entry + 1] - self._start[entry]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self._ids[np.repeat(begin - total[:-1], length) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process and file."""
    return WordTokenizer(path)
