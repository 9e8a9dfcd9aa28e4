"""Removal of byte strings that occur earlier in the corpus, by refining buckets of positions.

As in suffix sorting by bucket-pointer refinement, positions first fall into buckets by their first q bytes. A bucket
with one member is settled. The others are refined by the buckets found at later offsets: a bucket of longer strings is
named by those of q bytes inside, step by step. Names are hashes, so every task names a bucket alike and none has to be
looked up.

Windows of 5q bytes are compared here. To keep few positions, each window is filed under the bucket of one part of it,
three quarters of its length; equal windows are filed alike, and neighbours mostly share theirs. A run of windows filed
together is compared as a whole, and only runs that share a bucket but differ are taken apart into single windows:

1. buckets with one run are settled: its windows are unique;
2. of equal runs the first one stays, and settles all others;
3. first runs that share their bucket with a different one are compared window by window.

Each step is an aggregate of fixed size per key, so a passage that a third of all documents hold makes one row per task.
Most of the disk space goes to what is shuffled, so texts travel compressed, positions in two bytes where they
fit, and buckets have short names: runs that share one by chance are told apart like any others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.repeated_passages import sliding
from tabforge.llm.words import BASE, INVERSE, byte_codes, byte_slices, mix, powers

SLICE_BYTES = 1 << 20
CODEC = "zstd"
BUCKET_BITS = 48


class Runs(NamedTuple):
    """Runs of windows that are filed together: their bucket, first and last window, text, and the buckets of q bytes."""

    bucket: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    grams: np.ndarray


def gram_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the first ``size`` bytes at every position."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    room = 1 << max(16, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes()[data] * powers(BASE, room)[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(INVERSE, room)[: len(data) - size + 1])


def refine(grams: np.ndarray, at: np.ndarray, size: int, window: int) -> np.ndarray:
    """Buckets of the ``size`` bytes at some positions: named by the buckets of q bytes there and at later offsets."""
    step, names = window // 5, grams[at]
    for offset in range(step, size - step, step):
        names = mix(names * BASE + grams[at + offset])
    return mix(names * BASE + grams[at + size - step])


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """Every window that lies within one text, in runs of at most a quarter of its length.

    The smallest bucket of q bytes in a window marks a place; stepping back from there by the longest run allowed leads
    to the part of the window that names its bucket. That part is most of the window, and neighbours share it.
    """
    grams, reach = gram_buckets(data, window // 5), (window - window // 5 + 1) // 3
    if len(data) < window:
        return Runs(*[np.zeros(0, np.int64)] * 4, grams)
    room = np.uint64(len(data).bit_length())
    placed = (grams >> room << room) | np.arange(len(grams), dtype=np.uint64)  # among equal buckets the first one counts
    lowest = (sliding(np.minimum, placed, window - window // 5 + 1) & ((np.uint64(1) << room) - np.uint64(1))).astype(np.int64)
    at = np.arange(len(lowest))
    part = at + (lowest - at) % reach
    whole = np.repeat(offsets[1:], np.diff(offsets))[: len(at)] - at >= window
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (part[1:] != part[:-1]) | ~whole[:-1] | ~whole[1:]
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:] - 1
    start, end = start[whole[start]], end[whole[start]]
    bucket = refine(grams, part[start], window - reach + 1, window) >> np.uint64(64 - BUCKET_BITS)
    return Runs(bucket, start, end, np.searchsorted(offsets, start, side="right") - 1, grams)


def first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Indices of the first row of each combination of keys, in order of rows."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    return np.sort(order[new])  # lexsort is stable, so a group starts with its first row


def position_lists(name: str, chosen: Column | None = None) -> list[Column]:
    """Lists of the chosen positions: ``name`` has those below 2**15, in half the space, and ``far_<name>`` the others."""
    start, chosen = F.col("start"), F.lit(True) if chosen is None else chosen
    near = start < 1 << 15
    return [F.collect_list(F.when(chosen & near, start.cast("short"))).alias(name), F.collect_list(F.when(chosen & ~near, start)).alias(f"far_{name}")]


def listed(batch: pa.RecordBatch, name: str, offsets: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Positions in a slice that the rows' :func:`position_lists` name, marked in an array; a NULL list names none."""
    marked = np.zeros(offsets[-1] + 1, bool)
    for column in (batch[name], batch[f"far_{name}"]):
        lists = column.slice(begin, end - begin)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        at = np.repeat(offsets[:-1], sizes) + lists.flatten().to_numpy(zero_copy_only=False)
        marked[at[at < np.repeat(offsets[1:], sizes)]] = True
    return marked


def windows_of(runs: Runs, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the chosen runs, and the run of each."""
    sizes = (runs.end - runs.start + 1)[chosen]
    first = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) - np.repeat(first - runs.start[chosen], sizes), np.repeat(chosen, sizes)


Batches = Iterable[pa.RecordBatch]


def packed_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
    """``doc_id``, the text's ``size`` in bytes and the compressed text; a NULL text is empty."""
    for batch in batches:
        for begin, end, data, offsets in byte_slices(batch["text"], SLICE_BYTES):
            packed = [pa.compress(data[a:b].tobytes(), CODEC, asbytes=True) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = {"doc_id": batch["doc_id"].slice(begin, end - begin), "size": pa.array(np.diff(offsets)), "packed": pa.array(packed, pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)


def unpacked_slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """What :func:`byte_slices` gives for the texts of a batch of :func:`packed_texts`; one slice is unpacked at a time."""
    sizes = batch["size"].to_numpy(zero_copy_only=False)
    offsets, begin = np.concatenate([[0], np.cumsum(sizes)]), 0
    while begin < len(sizes):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1)
        texts = [pa.decompress(batch["packed"][i].as_buffer(), int(sizes[i]), CODEC, asbytes=True) for i in range(begin, end) if sizes[i]]
        yield begin, end, np.frombuffer(b"".join(texts), np.uint8), offsets[begin : end + 1] - offsets[begin]
        begin = end


def each_slice(window: int, work: Callable[..., pa.RecordBatch]) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Apply ``work(batch, begin, end, data, offsets, runs)`` to slices of bounded size, of texts as they are or packed."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in unpacked_slices(batch) if "packed" in batch.schema.names else byte_slices(batch["text"], SLICE_BYTES):
                yield work(batch, begin, end, data, offsets, window_runs(data, offsets, window))

    return run


def places(batch: pa.RecordBatch, begin: int, offsets: np.ndarray, text: np.ndarray, at: np.ndarray, **names: np.ndarray) -> pa.RecordBatch:
    """Rows of hashes with ``doc_id`` and the position ``at`` in its text."""
    columns = {k: pa.array(v.view(f"i{v.itemsize}")) for k, v in names.items()}
    return pa.RecordBatch.from_pydict(columns | {"doc_id": batch["doc_id"].take(pa.array(text + begin)), "start": pa.array((at - offsets[text]).astype(np.int32))})


def all_runs(batch, begin, end, data, offsets, runs: Runs) -> pa.RecordBatch:
    return places(batch, begin, offsets, runs.text, runs.start, bucket=runs.bucket)


def unsettled_runs(window: int) -> Callable[..., pa.RecordBatch]:
    def find(batch, begin, end, data, offsets, runs: Runs) -> pa.RecordBatch:
        at = np.flatnonzero(~listed(batch, "single", offsets, begin, end)[runs.start])
        ends = [refine(runs.grams, x[at], window, window) for x in (runs.start, runs.end)]
        name = mix(ends[0] * BASE + ends[1] * INVERSE + (runs.end - runs.start)[at].astype(np.uint64))
        first = first_of_each(runs.text[at], runs.bucket[at], name)
        at = at[first]
        return places(batch, begin, offsets, runs.text[at], runs.start[at], bucket=runs.bucket[at], name=name[first])

    return find


def contested_windows(window: int) -> Callable[..., pa.RecordBatch]:
    def find(batch, begin, end, data, offsets, runs: Runs) -> pa.RecordBatch:
        at, run = windows_of(runs, np.flatnonzero(listed(batch, "contested", offsets, begin, end)[runs.start]))
        name = refine(runs.grams, at, window, window)
        first = first_of_each(runs.text[run], runs.bucket[run], name)
        at, run = at[first], run[first]
        # Equal windows have one bucket, so here it only makes the name longer.
        return places(batch, begin, offsets, runs.text[run], at, bucket=runs.bucket[run].astype(np.uint16), name=name[first])

    return find


def cut_repeats(window: int, with_bytes: bool) -> Callable[..., pa.RecordBatch]:
    def cut(batch, begin, end, data, offsets, runs: Runs) -> pa.RecordBatch:
        lists = {c: listed(batch, c, offsets, begin, end) for c in ("single", "firsts", "contested", "windows")}
        settled = lists["single"][runs.start] | lists["firsts"][runs.start]
        known = batch["doc_id"].slice(begin, end - begin).is_valid().to_numpy(zero_copy_only=False)[runs.text]
        at, run = windows_of(runs, np.flatnonzero(~settled & known))
        at = at[~(lists["contested"][runs.start[run]] & lists["windows"][at])]
        change = np.zeros(len(data) + 1, np.int32)
        change[at] += 1
        change[at + window] -= 1
        removed = np.cumsum(change[:-1]) > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        opens[offsets[:-1][np.diff(offsets) > 0]] |= removed[offsets[:-1][np.diff(offsets) > 0]]
        gone, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (removed, opens))
        kept, ends = data[~removed], offsets - gone
        texts = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        columns = {"doc_id": batch["doc_id"].slice(begin, end - begin), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(gone)),
                   "n_spans": pa.array(np.diff(spans)), "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts])}
        return pa.RecordBatch.from_pydict(columns | ({"kept": pa.array(texts, pa.binary())} if with_bytes else {}))

    return cut


def remove_repeated_bytes(docs: DataFrame, window: int = 100, with_bytes: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and the remaining bytes (``kept``) per row of ``docs`` (doc_id, text).

    A byte goes if a string of ``window`` bytes of its document covers it that also starts earlier: in a document of
    smaller doc_id, or before in the same one. ``n_spans`` counts the stretches removed. Strings are judged on the input.
    What stays can end within a character. A NULL text is empty. Rows with one doc_id are one document listed more than
    once; rows without doc_id stay whole and are not compared. Other columns are ignored. ``window`` is 10 at least.
    """
    if window < 10:
        raise ValueError("windows of fewer than 10 bytes are not supported")
    texts, kind = docs.select("doc_id", "text"), docs.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {kind}, start int"

    def starts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("doc_id").agg(*position_lists(name))

    def firsts(rows: DataFrame) -> DataFrame:
        return rows.filter("doc_id is not null and bucket is not null").groupBy("bucket", "name").agg(F.min_by("start", "doc_id").alias("start"), F.min("doc_id").alias("doc_id"))

    buckets = texts.mapInArrow(each_slice(window, all_runs), f"bucket long, {place}").filter("doc_id is not null").groupBy("bucket")
    texts = texts.mapInArrow(packed_texts, f"doc_id {kind}, size long, packed binary")
    single = buckets.agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start")).filter("n = 1")
    texts = texts.join(starts(single, "single"), "doc_id", "left")
    runs = firsts(texts.mapInArrow(each_slice(window, unsettled_runs(window)), f"bucket long, name long, {place}"))
    # The count reads the same columns in the same order (and no bucket is NULL), so that Spark compares runs once for both uses.
    shared = runs.groupBy("bucket").agg((F.count_if((F.col("start") >= 0) & F.col("doc_id").isNotNull()) > 1).alias("shared"))
    runs = runs.join(shared, "bucket").groupBy("doc_id").agg(*position_lists("firsts", ~F.col("shared")), *position_lists("contested", F.col("shared")))
    texts = texts.join(runs, "doc_id", "left")
    windows = firsts(texts.mapInArrow(each_slice(window, contested_windows(window)), f"bucket short, name long, {place}"))
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_bytes
    return texts.join(starts(windows, "windows"), "doc_id", "left").mapInArrow(each_slice(window, cut_repeats(window, with_bytes)), schema)
