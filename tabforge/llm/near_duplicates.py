"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text is the multiset of its five-word shingles. Two texts are as similar as their
probability Jaccard index: the chance that a shingle drawn for one, in proportion to
its count, is the one drawn for the other by the same randomness. Each shingle is a
Poisson process whose rate is its count; its arrivals fall into random slots, and a
slot keeps the earliest. Once a shingle's next arrival comes after every slot's
earliest one, it is done; most shingles need one or two.

Texts that agree on all slots of a band become candidates. They are not compared
pair by pair across the cluster: each band links its texts to the smallest one,
linked texts form clusters, and within a cluster the true similarities are computed
from the shingles. Equal texts are one from the start. What leaves a task are links
that connect, at most one per text, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.words import Words, mix, run_hashes, text_slices
from tabforge.session import materialize

SHINGLE, SIMILAR = 5, 0.8
BANDS, ROWS = 25, 5  # a pair of similarity 0.8 shares a band with a chance of 0.9999
SLOTS = BANDS * ROWS
TEXT_BITS = 22  # texts of a slice of words, at most
TEXTS_AT_ONCE = 4096
CLUSTER_BYTES = 16 << 20  # text of a cluster that one task compares; larger ones are compared part by part


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, shingle, count)`` by text; a text of fewer than five words is one shingle."""
    hashes, whole = run_hashes(words, SHINGLE)
    at = np.flatnonzero(whole)
    found = [hashes[at]]
    sizes = np.diff(words.first)
    for size in range(1, SHINGLE):
        short = words.first[:-1][sizes == size]
        found.append(run_hashes(words, size)[0][short])
        at = np.concatenate([at, short])
    text = np.searchsorted(words.first, at, side="right") - 1
    used, text = np.unique(text, return_inverse=True)
    key = (text.astype(np.uint64) << np.uint64(64 - TEXT_BITS)) | (np.concatenate(found) >> np.uint64(TEXT_BITS))
    key, count = np.unique(key, return_counts=True)
    return used[(key >> np.uint64(64 - TEXT_BITS)).astype(np.int64)], key << np.uint64(TEXT_BITS), count


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """The shingle with the earliest arrival in each slot, per text; every text must have shingles."""
    earliest, kept = np.full(texts * SLOTS, np.inf), np.zeros(texts * SLOTS, np.uint64)
    state, time = shingle, np.zeros(len(shingle))
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(12)) + 0.5) * 2.0**-52) / count
        slot = text * SLOTS + (mix(state) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        kept[slot[won]] = shingle[won]
        # A shingle goes on while its next arrival could still be the earliest of some slot.
        on = time < earliest.reshape(texts, SLOTS).max(1)[text]
        text, shingle, count, state, time = text[on], shingle[on], count[on], state[on], time[on]
    return kept.reshape(texts, SLOTS)


def band_hashes(kept: np.ndarray) -> np.ndarray:
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(kept), 1))
    for k in range(ROWS):
        bands = mix(bands + kept[:, k::ROWS])
    return bands.view(np.int64)


def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, digest, size, bands`` per document; no bands without words."""
    for batch in batches:
        for begin, end, words in text_slices(batch["text"]):
            text, shingle, count = shingles(words)
            sizes, bands = np.zeros(end - begin, np.int32), [np.zeros((0, BANDS), np.int64)]
            used, number = np.unique(text, return_inverse=True)
            sizes[used] = BANDS
            for first in range(0, len(used), TEXTS_AT_ONCE):
                a, b = np.searchsorted(number, [first, first + TEXTS_AT_ONCE])
                bands.append(band_hashes(signatures(number[a:b] - first, shingle[a:b], count[a:b], min(TEXTS_AT_ONCE, len(used) - first))))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(bands).ravel()))
            rows = batch.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["digest"], pa.array(np.diff(words.offsets)), lists], ["doc_id", "digest", "size", "bands"])


def probability_jaccard(p: np.ndarray, q: np.ndarray) -> float:
    """Chance of equal draws for two distributions over the same shingles."""
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = q / p
    order = np.argsort(ratio, kind="stable")
    p, q, ratio = p[order], q[order], ratio[order]
    last = np.searchsorted(ratio, ratio, side="right")
    below, above = np.concatenate([[0], np.cumsum(p)])[last], (q.sum() - np.concatenate([[0], np.cumsum(q)]))[last]
    shared = (p > 0) & (q > 0)
    return float((p[shared] / (below[shared] + above[shared] / ratio[shared])).sum())


def linked_texts(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the first one that similar texts connect it to.

    The overlap of two distributions bounds their probability Jaccard index from both sides; the index itself is
    computed only where the bounds don't decide. Texts that are connected already aren't compared again.
    """
    names, shingle = np.unique(shingle, return_inverse=True)
    bounds = np.searchsorted(text, np.arange(texts + 1))
    share = count / np.maximum(1, np.bincount(text, count, texts))[text]
    group, own = np.arange(texts), np.zeros(len(names))
    for x in range(texts - 1):
        a, b = bounds[x], bounds[x + 1]
        other = np.flatnonzero((group[x + 1 :] != group[x]) & (bounds[x + 2 :] > bounds[x + 1 : -1])) + x + 1
        if a == b or not len(other):
            continue
        own[shingle[a:b]] = share[a:b]
        rest = slice(bounds[other[0]], bounds[other[-1] + 1])
        overlap = np.bincount(text[rest] - other[0], np.minimum(own[shingle[rest]], share[rest]), other[-1] - other[0] + 1)[other - other[0]]
        for y, most in zip(other[overlap >= SIMILAR - 1e-9], overlap[overlap >= SIMILAR - 1e-9]):
            if group[y] == group[x]:
                continue
            if most / (2 - most) < SIMILAR:
                c, d = bounds[y], bounds[y + 1]
                union = np.union1d(shingle[a:b], shingle[c:d])
                p, q = own[union], np.zeros(len(union))
                q[np.searchsorted(union, shingle[c:d])] = share[c:d]
                if probability_jaccard(p, q) < SIMILAR - 1e-9:
                    continue
            low, high = sorted((group[x], group[y]))
            group[group == high] = low
        own[shingle[a:b]] = 0
    return group


def verified_links(rows: pa.Table) -> pa.Table:
    """Links (a, b) that connect the similar texts of a cluster, at most one per text."""
    rows = rows.sort_by("doc_id")
    parts = []
    for first, _, words in text_slices(rows["text"]):
        text, shingle, count = shingles(words)
        parts.append((text + first, shingle, count))
    group = linked_texts(*[np.concatenate(p) for p in zip(*parts)], rows.num_rows)
    linked = np.flatnonzero(group != np.arange(len(group)))
    ids = rows["doc_id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(group[linked]))})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id`` per row of ``docs`` (doc_id, text): documents with one group_id are near duplicates.

    A group is named by its smallest doc_id and connects texts of a similarity of 0.8 or more. Equal texts are always
    in one group, empty ones too; a NULL text is a group of its own. Rows with one doc_id are one document listed more
    than once. Rows without doc_id are grouped only with equal texts. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    signed = texts.withColumn("digest", F.md5("text")).mapInArrow(sign, f"doc_id {kind}, digest string, size long, bands array<long>")
    signed = materialize(signed)
    same = signed.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    bands = signed.join(same, "digest").filter("doc_id = first").select("first", F.explode("bands").alias("band")).distinct()
    hubs = bands.groupBy("band").agg(F.min("first").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("band", "hub")
    clusters = materialize(connected_components(bands.join(hubs, "band").select(F.col("first").alias("a"), F.col("hub").alias("b"))))
    # Clusters too large for one task are dealt into parts, and every two parts meet in one task.
    members = clusters.join(signed.select(F.col("doc_id").alias("node"), "size").dropDuplicates(["node"]), "node")
    parts = members.groupBy("component").agg(F.ceil(F.sum("size") / CLUSTER_BYTES).alias("parts"))
    members = members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    members = members.select("node", "component", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))).alias("pair"))
    compared = texts.join(members, F.col("doc_id") == F.col("node")).select("component", "pair", "doc_id", "text")
    links = compared.groupBy("component", "pair").applyInArrow(verified_links, f"a {kind}, b {kind}")
    groups = connected_components(links)
    found = signed.select("doc_id", "digest").join(same, "digest", "left").join(groups, F.col("first") == F.col("node"), "left")
    return found.select("doc_id", F.coalesce("component", "first", "doc_id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its group, with all their columns."""
    others = near_duplicate_groups(docs).filter("doc_id <> group_id").select(F.col("doc_id").alias("other")).distinct()
    return docs.join(others, docs["doc_id"] == F.col("other"), "left_anti")
