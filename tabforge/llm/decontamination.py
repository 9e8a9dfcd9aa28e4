"""Benchmark decontamination by spaced seeds, tolerant of substituted words.

A leaked test item may have a few words replaced, which breaks every long exact
match. A spaced seed hashes only some positions of a short stretch of words, so
replaced words at the ignored positions don't matter. The two masks below are
chosen together: in every stretch of 13 words with up to two replaced, at least
one mask fits somewhere without touching them. Shorter items have masks of their own,
which fit around as many replaced words as their length allows. Seeds of documents are joined with
the seeds of the test items, and around each hit the words are compared one by
one; a stretch of 13 words with at least 80 % equal makes a leak.

Test items are few, documents many. Items are taken in blocks of bounded size, and
each block is compared with all documents in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.words import BASE, Words, mix, powers, text_slices

MASKS = ("11101011", "110100111")  # 1: the word counts, 0: it is ignored
STRETCH, EQUAL = 13, 0.8  # words compared around a hit, and the share of them that must be equal
BLOCK_BYTES = 4 << 20  # text of the test items that a pass over the documents looks for
TABLE_BITS = 20  # size of the table that rules out most seeds before the join
HITS_AT_ONCE = 1 << 17


class Items(NamedTuple):
    """Test items as one run of word hashes, and the sorted seeds of each mask with their positions in it.

    ``seeds`` has (mask, table that rules out most seeds, seeds, positions) for every mask that an item needs.
    """

    hashes: np.ndarray
    first: np.ndarray
    seeds: list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]


def masks_for(size: int) -> tuple[str, ...]:
    """Masks of which one fits around any substitutions allowed in an item of ``size`` words.

    A short item is cut into two parts more than words may be replaced, so that two parts at least stay whole.
    """
    if size >= STRETCH:
        return MASKS
    parts = np.array_split(np.arange(size), size - math.ceil(EQUAL * size) + 2)
    used = [{*a.tolist(), *b.tolist()} for a, b in combinations(parts, 2)]
    return tuple(dict.fromkeys("".join("01"[k in own] for k in range(size)).strip("0") for own in used))


def seeds_of(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the unmasked words at every position where the mask fits."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.zeros(n, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total += hashes[k : k + n] * powers(BASE, 1 << 16)[k + 1]
    return mix(total)


def index_items(texts: list[str]) -> Items:
    parts, sizes = [np.zeros(0, np.uint64)], []
    for _, _, words in text_slices(pa.array(texts, pa.large_string()), plain=True):
        parts.append(words.hashes)
        sizes.append(np.diff(words.first))
    hashes, first = np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, int), *sizes]))]).astype(np.int64)
    seeds, lengths = [], np.minimum(np.diff(first), STRETCH)
    wanted: dict[str, list[int]] = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        for mask in masks_for(length):
            wanted.setdefault(mask, []).append(length)
    for mask, own in wanted.items():
        found = seeds_of(hashes, mask)
        at = np.arange(len(found))
        item = np.searchsorted(first, at, side="right")
        inside = (item == np.searchsorted(first, at + len(mask) - 1, side="right")) & np.isin(lengths[item - 1], own)
        at = at[inside][np.argsort(found[inside], kind="stable")]
        table = np.zeros(1 << TABLE_BITS, bool)
        table[found[at] >> np.uint64(64 - TABLE_BITS)] = True
        seeds.append((mask, table, found[at], at))
    return Items(hashes, first, seeds)


def seed_hits(words: Words, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of (word of a document, word of an item) at which a mask finds equal seeds, in bounded portions."""
    for mask, table, seeds, positions in items.seeds:
        own = seeds_of(words.hashes, mask)
        at = np.flatnonzero(table[own >> np.uint64(64 - TABLE_BITS)])
        low, high = np.searchsorted(seeds, own[at]), np.searchsorted(seeds, own[at], side="right")
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        ends = np.cumsum(count)
        begin = 0
        while begin < len(at):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + HITS_AT_ONCE)))
            sizes = count[begin:end]
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield np.repeat(at[begin:end], sizes), positions[np.repeat(low[begin:end], sizes) + step]
            begin = end


def leaks_in(words: Words, items: Items) -> np.ndarray:
    """Distinct rows (text, item, equal words) of the leaks in a slice of texts.

    The last column counts the equal words of the item along the diagonal of its best copy.
    """
    found = [np.zeros((0, 3), np.int64)]
    for own, other in seed_hits(words, items):
        text, item = np.searchsorted(words.first, own, side="right") - 1, np.searchsorted(items.first, other, side="right") - 1
        near = np.arange(1 - STRETCH, STRETCH)
        a, b = own[:, None] + near, other[:, None] + near
        inside = (a >= words.first[text, None]) & (a < words.first[text + 1, None]) & (b >= items.first[item, None]) & (b < items.first[item + 1, None])
        equal = inside & (words.hashes[np.clip(a, 0, len(words.hashes) - 1)] == items.hashes[np.clip(b, 0, len(items.hashes) - 1)])
        total = np.cumsum(np.pad(equal, ((0, 0), (1, 0))), 1)
        most = (total[:, STRETCH:] - total[:, :-STRETCH]).max(1)
        size = items.first[item + 1] - items.first[item]
        leak = most >= np.ceil(EQUAL * np.minimum(size, STRETCH))
        # Hits of one copy share their diagonal; count its equal words once.
        copies = np.unique(np.stack([text, item, own - other], 1)[leak], axis=0)
        for text, item, shift in copies:
            low = max(items.first[item], words.first[text] - shift)
            high = min(items.first[item + 1], words.first[text + 1] - shift)
            found.append(np.array([[text, item, (words.hashes[low + shift : high + shift] == items.hashes[low:high]).sum()]]))
    rows = np.concatenate(found)
    rows = rows[np.lexsort((-rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    return rows[new]


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, Items]]:
    """Test items (item_id, text) in blocks of about :data:`BLOCK_BYTES`, each with its index."""
    items = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        yield [r["item_id"] for r in rows], index_items([r["text"] for r in rows])


def leak_finder(ids: pa.Array, items: Items) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    sizes = np.diff(items.first)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, words in text_slices(batch["text"], plain=True):
                text, item, equal = leaks_in(words, items).T
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text + begin)), ids.take(pa.array(item)), pa.array(equal), pa.array(sizes[item])],
                                                 ["doc_id", "item_id", "equal_words", "item_words"])

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, equal_words, item_words``: every test item that a document holds, wholly or in part.

    ``docs`` (doc_id, text) are compared with ``benchmark`` (item_id, text) word by word, without regard to case and
    punctuation. Items of fewer than 13 words must be there with 80 % of their words. NULL and empty texts leak
    nothing. Repeated rows give repeated results; other columns are ignored.
    """
    types = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {types[0]}, item_id {types[1]}, equal_words long, item_words long"
    found = None
    for ids, items in item_blocks(benchmark):
        part = docs.select("doc_id", "text").mapInArrow(leak_finder(pa.array(ids, pa.string() if types[1] == "string" else None), items), schema)
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns."""

    def without(items: Items) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for begin, _, words in text_slices(batch["text"], plain=True):
                    clean[leaks_in(words, items)[:, 0] + begin] = False
                yield batch.filter(pa.array(clean))

        return keep

    for _, items in item_blocks(benchmark):
        docs = docs.mapInArrow(without(items), docs.schema)
    return docs
