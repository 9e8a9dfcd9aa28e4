"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow batch.

Splitting and hashing work on the batch's byte buffer with numpy, so no Python
object is made per word and a text of any length costs time in proportion to its
size. Texts are taken in slices of about :data:`SLICE_BYTES`, which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # bytes of text hashed at a time (one text at least)
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)  # what separates words
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Words(NamedTuple):
    """Words of consecutive texts.

    Text ``t`` is ``data[offsets[t]:offsets[t+1]]`` with words ``first[t]`` to ``first[t+1]``; word ``i`` is
    ``data[starts[i]:ends[i]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


@cache
def byte_codes() -> np.ndarray:
    return np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)


@cache
def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a finalizer of multiplications and shifts)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def is_word_byte(letters_only: bool) -> np.ndarray:
    """Which bytes belong to words: all but blanks, or only letters, digits and non-ASCII bytes."""
    table = np.ones(256, bool)
    table[list(BLANKS)] = False
    if letters_only:
        table[[b for b in range(128) if not chr(b).isalnum()]] = False
    return table


def lower_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


WORD_BYTE = {False: is_word_byte(False), True: is_word_byte(True)}
LOWER = lower_bytes()


def split_words(data: np.ndarray, offsets: np.ndarray, plain: bool = False, word_byte: np.ndarray | None = None) -> Words:
    """Words of the texts ``data[offsets[t]:offsets[t+1]]``; ``plain`` drops ASCII punctuation and letter case.

    ``word_byte`` says for each byte whether it belongs to words, if not the usual ones do.
    """
    if plain:
        data = LOWER[data]
    inside = (WORD_BYTE[plain] if word_byte is None else word_byte)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    if len(starts):
        size = 1 << max(16, int(len(data)).bit_length())
        part = byte_codes()[data]
        part *= powers(BASE, size)[: len(data)]
        part[~inside] = 0
        hashes = mix(np.add.reduceat(part, starts) * powers(INVERSE, size)[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def beginnings(words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word, or of the whole word if shorter."""
    out = np.full(len(words.starts), size, np.uint64)
    data = np.append(words.data, np.zeros(size, np.uint8))
    for k in range(size):
        out += np.where(words.starts + k < words.ends, byte_codes()[data[words.starts + k]], 0) * powers(BASE, 1 << 16)[k + 1]
    return mix(out)


def byte_slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(begin, end, bytes, offsets)`` for consecutive rows of ``texts``; a NULL text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1)
        at = offsets[begin : end + 1]
        yield begin, end, data[at[0] : at[-1]], at - at[0]
        begin = end


def text_slices(texts: pa.Array | pa.ChunkedArray, plain: bool = False) -> Iterator[tuple[int, int, Words]]:
    """``(begin, end, words)`` for consecutive rows of ``texts``; a NULL text has no words."""
    for begin, end, data, offsets in byte_slices(texts):
        yield begin, end, split_words(data, offsets, plain)


def run_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from every word on, and whether they all lie in its text."""
    n = max(0, len(words.hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += words.hashes[k : k + n] * powers(BASE, 1 << 16)[k + 1]
    left = np.repeat(words.first[1:], np.diff(words.first))[:n] - np.arange(n)
    return mix(total), left >= length
