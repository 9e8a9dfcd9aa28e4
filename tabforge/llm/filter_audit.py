"""What quality filters remove together, alone and in any order, from sorted lists of the documents that fail them.

Every filter keeps a posting list per part of the corpus: the ids that fail it, in order. What a filter removes after
others is the difference between its list and the union of theirs. Lists are kept per range of ids, so none grows with
the corpus, and the sizes of all ranges add up. Two lists are merged by searching the shorter one in the longer one.

Each text is read once. Documents travel as one narrow row; all 120 orders of five filters come from 80 sizes per part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.words import byte_slices, split_words
from tabforge.session import materialize

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
RANGE_ROWS = 1 << 18


def failed_by_text(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of the filters A to D that each text fails: few words, repeated words, capitals, symbols."""
    words = split_words(data, offsets)
    n_words, text = np.diff(words.first), np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    order = np.lexsort((words.hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(n_words))

    def count(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])

    capitals, characters = count((data >= 65) & (data <= 90)), count((data & 0xC0) != 0x80)
    symbols = count(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    fails = (n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n_words, 100 * capitals > MAX_CAPITAL_PERCENT * characters, symbols > 0)
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(fails))


def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, offsets in byte_slices(batch["text"]):
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            ids, parts = (batch[c].slice(begin, end - begin) for c in ("doc_id", "part"))
            yield pa.RecordBatch.from_arrays([ids, parts, pa.array(failed_by_text(data, offsets)), pa.array(digests, pa.binary())], ["doc_id", "part", "fails", "digest"])


def found_in(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted ``others``; the shorter list is searched in the longer one."""
    found = np.zeros(len(ids), bool)
    if len(ids) <= len(others):
        found[:] = np.take(others, np.searchsorted(others, ids), mode="clip") == ids if len(others) else False
    elif len(others):
        at = np.searchsorted(ids, others)
        inside = at < len(ids)
        found[at[inside][ids[at[inside]] == others[inside]]] = True
    return found


def list_sizes(lists: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple[int, int, int, int, int, int, int]]:
    """``filter, earlier, failing, removed, together, good_lost, toxic_lost`` for each filter after each set of earlier ones."""
    unions = {0: np.zeros(0, np.int64)}
    for earlier in range(1 << len(lists)):
        for number, ids in enumerate(lists):
            if not earlier >> number & 1:
                new = ids[~found_in(ids, unions[earlier])]
                both = earlier | 1 << number
                if both not in unions:
                    unions[both] = np.sort(np.concatenate([unions[earlier], new]), kind="stable")  # merges two sorted runs
                yield number, earlier, len(ids), len(new), len(unions[both]), int(found_in(new, good).sum()), int(found_in(new, toxic).sum())


SIZES = ["filter", "earlier", "failing", "removed", "together", "good_lost", "toxic_lost"]


def range_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of all unions and differences, per part and range of ids. Rows come in order of ids."""

    def sizes(rows: pa.Table) -> pa.RecordBatch:
        coded = rows["part"].combine_chunks().dictionary_encode()
        part, out = coded.indices.to_numpy(), []
        fails, good, toxic = (rows[c].to_numpy() for c in ("fails", "good", "toxic"))
        for number, name in enumerate(coded.dictionary.to_pylist()):
            own = part == number  # places in the range stand for ids, so that a repeated id counts as often as it is there
            lists = [np.flatnonzero(own & (fails >> bit & 1 == 1)) for bit in range(len(FILTERS))]
            out += [(name, int(own.sum()), *row) for row in list_sizes(lists, np.flatnonzero(own & good), np.flatnonzero(own & toxic))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["part", "documents", *SIZES])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= RANGE_ROWS:
            yield sizes(pa.Table.from_batches(held))
            held = []
    if sum(b.num_rows for b in held):
        yield sizes(pa.Table.from_batches(held))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents.

    Filters: A fails texts of under 200 words, B those with fewer than half of their words distinct, C those with over
    2 % capitals A-Z, D those with one of ``#$%&*|``, E those equal to the text of a smaller doc_id anywhere. ``kept``:
    left after this step; ``removed``: removed by it; ``redundant``: failing its filter, but removed before;
    ``unique_fails``: failing only its filter; ``good_lost``, ``toxic_lost``: removed by it and labelled so;
    ``shapley``: what its filter removes, summed over all orders.

    A NULL text is empty, a NULL part the empty string. Each row counts as a document, repeated ids included; rows
    without doc_id are never copies and have no label. A document labelled more than once is good or toxic if any label says so.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    rows = materialize(texts.mapInArrow(judge, f"doc_id {kind}, part string, fails int, digest binary"))
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    judged = rows.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("fails"),
        *[(F.coalesce(F.col(c), F.lit(0)) == 1).alias(c) for c in ("good", "toxic")])
    ordered = judged.sortWithinPartitions("doc_id").drop("doc_id")
    sizes = ordered.mapInArrow(range_sizes, "part string, documents long, filter long, earlier long, " + ", ".join(f"{c} long" for c in SIZES[2:]))
    sizes = materialize(sizes.groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in ["documents", *SIZES[2:]]]))

    last = len(FILTERS) - 1
    orders = F.element_at(F.array(*[F.lit(math.factorial(k) * math.factorial(last - k)) for k in range(last + 1)]), F.bit_count("earlier") + 1)
    alone = F.bit_count("earlier") == last
    totals = sizes.groupBy("part", "filter").agg(F.sum(F.col("removed") * orders).alias("shapley"), F.max(F.when(alone, F.col("removed"))).alias("unique_fails"))
    steps = [("".join(order), k + 1, FILTERS.index(f), sum(1 << FILTERS.index(e) for e in order[:k])) for order in permutations(FILTERS) for k, f in enumerate(order)]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, earlier long")
    return steps.join(sizes, ["filter", "earlier"]).join(totals, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("together")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")
