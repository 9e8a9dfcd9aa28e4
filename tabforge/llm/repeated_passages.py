"""Removal of word passages that occur earlier in the corpus, by doubling the length compared.

A window of words can only repeat if every part of it does. So parts of half its
length are compared first, and only windows whose part repeats are compared whole.
For each window one part stands for all, the one with the smallest hash; equal
windows choose equal parts, so no repeat is lost, and neighbouring windows mostly
share theirs, which leaves about a sixth of all positions to compare.

Both comparisons are grouped aggregates of fixed size per hash: a passage that a
third of all documents hold makes one row per task. Instead of sending every copy
of a repeated part to its document, the *unique* parts are sent back, and for whole
windows the first occurrence; a document removes what is neither.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.words import Words, run_hashes, text_slices


def sliding(extreme: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``extreme`` (minimum or maximum) of every ``length`` consecutive values."""
    done, size = 1, len(values) - length + 1
    while done < length:
        step = min(done, length - done)
        values = extreme(values[: len(values) - step], values[step:])
        done += step
    return values[: max(0, size)]


def part_hashes(words: Words, window: int, unique: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all half windows, of each window's part, and which windows lie within one text.

    The lowest bit of a hash says whether its position is in ``unique``.
    """
    half = window // 2
    parts, _ = run_hashes(words, half)
    parts &= ~np.uint64(1)
    if unique is not None:
        parts[unique] |= np.uint64(1)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    chosen = sliding(np.minimum, parts, window - half + 1)
    return parts, chosen, left[: len(chosen)] >= window


def positions(column: pa.Array, words: Words, begin: int, end: int) -> np.ndarray:
    """Words of a slice that the rows' lists of positions name; a NULL list names none."""
    lists = column.slice(begin, end - begin)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(words.first[:-1], sizes) + lists.flatten().to_numpy(zero_copy_only=False)


def rows_at(batch: pa.RecordBatch, begin: int, words: Words, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """``hash, doc_id, start`` of the given words of a slice."""
    text = np.searchsorted(words.first, at, side="right") - 1
    start = (at - words.first[text]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch["doc_id"].take(pa.array(text + begin)), pa.array(start)], ["hash", "doc_id", "start"])


def representative_parts(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, words in text_slices(batch["text"]):
                parts, chosen, whole = part_hashes(words, window)
                # A part stands for some window if it is the smallest of one that it lies in.
                span = window - window // 2
                around = np.pad(np.where(whole, chosen, 0), span)
                at = np.flatnonzero(sliding(np.maximum, around, span + 1)[: len(parts)] == parts) if len(chosen) else np.zeros(0, np.int64)
                yield rows_at(batch, begin, words, at, parts[at])

    return find


def repeated_windows(words: Words, window: int, unique: np.ndarray) -> np.ndarray:
    """Windows whose part is not unique."""
    _, chosen, whole = part_hashes(words, window, unique)
    return np.flatnonzero(whole & (chosen & np.uint64(1) == 0))


def whole_windows(window: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in text_slices(batch["text"]):
                at = repeated_windows(words, window, positions(batch["unique"], words, begin, end))
                hashes = run_hashes(words, window)[0][at]
                first = first_in_text(words, at, hashes)
                yield rows_at(batch, begin, words, at[first], hashes[first])

    return find


def first_in_text(words: Words, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the windows ``at`` that have no equal one before them in their text."""
    text = np.searchsorted(words.first, at, side="right")
    order = np.lexsort((at, hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    return np.sort(order[new])


def kept_bytes(words: Words, removed: np.ndarray) -> Iterator[bytes]:
    """Each text's words that are not ``removed``, joined by one blank."""
    stay = ~removed
    text_end = np.repeat(words.offsets[1:], np.diff(words.first))
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[stay]] += 1
    np.subtract.at(change, np.minimum(words.ends + 1, text_end)[stay], 1)
    keep = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    out = words.data.copy()
    out[words.ends[words.ends < text_end]] = 0x20
    ends = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    out = out[keep]
    for a, b in zip(ends[:-1], ends[1:]):
        yield out[a : b - 1 if b > a and out[b - 1] == 0x20 else b].tobytes()


def cut_repeats(window: int, with_text: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in text_slices(batch["text"]):
                at = repeated_windows(words, window, positions(batch["unique"], words, begin, end))
                firsts = np.zeros(len(words.hashes) + 1, bool)
                firsts[positions(batch["firsts"], words, begin, end)] = True
                known = batch["doc_id"].slice(begin, end - begin).is_valid().to_numpy(zero_copy_only=False)
                at = at[~firsts[at] & np.repeat(known, np.diff(words.first))[at]]
                change = np.zeros(len(words.hashes) + window + 1, np.int32)
                change[at] += 1
                change[at + window] -= 1
                removed = np.cumsum(change)[: len(words.hashes)] > 0
                total = np.concatenate([[0], np.cumsum(removed)])[words.first]
                texts = list(kept_bytes(words, removed))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(begin, end - begin), pa.array(np.diff(words.first)), pa.array(np.diff(total)),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts]), *([pa.array(texts, pa.binary()).cast(pa.string())] if with_text else [])],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", *["text"] * with_text])

    return cut


def remove_repeats(docs: DataFrame, window: int = 20, with_text: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` and the remaining ``text`` per row of ``docs`` (doc_id, text).

    Words are parted by blanks. A word goes if a window of ``window`` words of its document covers it that also starts
    earlier: in a document of smaller doc_id, or before in the same one. Remaining words are joined by one blank. All
    windows are judged on the input. A NULL text has no words. Rows with one doc_id are one document listed more than
    once; rows without doc_id stay whole and are not compared. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = f"hash long, doc_id {kind}, start int"
    parts = texts.mapInArrow(representative_parts(window), place).filter("doc_id is not null").groupBy("hash")
    single = parts.agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start")).filter("n = 1")
    unique = single.groupBy("doc_id").agg(F.collect_list("start").alias("unique"))
    compared = texts.join(unique, "doc_id", "left")
    windows = compared.mapInArrow(whole_windows(window), place).filter("doc_id is not null").groupBy("hash")
    firsts = windows.agg(F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start")).groupBy("doc_id").agg(F.collect_list("start").alias("firsts"))
    schema = f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return compared.join(firsts, "doc_id", "left").mapInArrow(cut_repeats(window, with_text), schema)
