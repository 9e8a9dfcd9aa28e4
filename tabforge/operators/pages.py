"""Record lookups in pages of limited size.

A page ends where the next record would exceed the limit, so where a page begins depends on all
pages before it. Still no task reads a whole history. The ordered records are cut into blocks of
bounded size, and each block works out how it would end for every place where its first page
could begin; those few numbers are enough to follow an id's pages from block to block. Then all
blocks write their pages at once, and pages that cross a border are put together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.operators.lookup import record_json
from tabforge.session import materialize, ship_package

PAGE_CHARS = 65_536
BLOCK_BITS = 13  # at most 2**13 records a block: a task holds a block's texts several times


def page_after(sizes: np.ndarray, room: int) -> np.ndarray:
    """For a page that begins at each record, the first record of the next page (``len(sizes)`` if the block ends first)."""
    ends = np.cumsum(sizes)
    return np.maximum(np.arange(len(sizes)) + 1, np.searchsorted(ends, ends - sizes + room, side="right"))


def block_endings(sizes: np.ndarray, room: int) -> pd.DataFrame:
    """How the block ends for each first page: ``top, used, pages``.

    A line holds if the open page has less than ``top`` left when the block begins, and none before it holds; then
    ``pages`` begin in the block, and the last one has ``used`` characters at its end.
    """
    n, ends = len(sizes), np.cumsum(sizes)
    after, last, pages = page_after(sizes, room), np.arange(n), np.ones(n, np.int64)
    while (open_ := np.flatnonzero(after < n)).size:  # follow twice as many pages each time
        then = after[open_]
        pages[open_], last[open_], after[open_] = pages[open_] + pages[then], last[then], after[then]
    first = np.arange(min(n, int(np.searchsorted(ends, room, side="right")) + 1))
    out = pd.DataFrame({"top": ends[first], "used": ends[-1] - (ends - sizes)[last[first]], "pages": pages[first]})
    return out[(out[["used", "pages"]] != out[["used", "pages"]].shift(-1)).any(axis=1)]


def follow_pages(blocks: pd.DataFrame, room: int) -> pd.DataFrame:
    """For each block of one id in order, what the pages before it leave behind: ``used, page_no, n_before, n_all``."""
    used, page_no, lines = room, 0, []
    blocks = blocks.sort_values("block")
    for size, top, then_used, pages in zip(blocks["size"], blocks["top"], blocks["used"], blocks["pages"]):
        lines.append((used, page_no))
        k = int(np.searchsorted(top, room - used, side="right"))
        used, page_no = (then_used[k], page_no + pages[k]) if k < len(top) else (used + size, page_no)
    state = pd.DataFrame(lines, columns=["used", "page_no"], index=blocks.index)
    return state.assign(block=blocks["block"], n_before=blocks["n"].cumsum() - blocks["n"], n_all=blocks["n"].sum())


def block_pages(rows: pd.DataFrame, state: pd.Series, room: int) -> pd.DataFrame:
    """The block's share of each page: ``page_no, first, n, body``; ``first`` is 0 for a page that began before."""
    rows = rows.sort_values("at")
    sizes, records = rows["size"].to_numpy(), rows["record"].tolist()
    after, begin = page_after(sizes, room), int(np.searchsorted(np.cumsum(sizes), room - state["used"], side="right"))
    begins = []
    while begin < len(sizes):
        begins.append(begin)
        begin = int(after[begin])
    parts = [(state["page_no"], 0, 0, begins[0] if begins else len(sizes))]
    for k, (a, b) in enumerate(zip(begins, [*begins[1:], len(sizes)]), start=1):
        parts.append((state["page_no"] + k, state["n_before"] + a + 1, a, b))
    return pd.DataFrame([(no, first, b - a, ",".join(records[a:b])) for no, first, a, b in parts if b > a], columns=["page_no", "first", "n", "body"])


def record_pages(records: DataFrame, ids: DataFrame, order: list[str], key: str = "customer_key", limit: int = PAGE_CHARS,
                 block_bits: int = BLOCK_BITS) -> DataFrame:
    """All ``records`` of each of ``ids`` as numbered pages: ``key, page_no, n_records, records, next_record``.

    ``records`` is a JSON array of at most ``limit`` characters; only a single longer record exceeds it. ``next_record``
    is the position of the next page's first record in the id's history, NULL on the last page. Records are in the given
    ``order``, NULLs first; stored copies count. An id without records has one empty page.
    """
    ship_package(records.sparkSession)
    room = limit - 1  # every record comes with a comma or the closing bracket
    found = records.join(ids, key, "left_semi").select(F.col(key).alias("id"), *[F.col(c).alias(f"by_{k}") for k, c in enumerate(order)], record_json(records).alias("record"))
    by = ["id", *[f"by_{k}" for k in range(len(order))], "record"]
    # Copies have different places, so that a record stored many times can fill several partitions.
    ordered = found.withColumn("copy", F.monotonically_increasing_id())
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, *by, "copy").sortWithinPartitions(*by, "copy").select("id", "record", F.monotonically_increasing_id().alias("at"))
    ordered = materialize(ordered).select("*", F.shiftright("at", block_bits).alias("block"), (F.length("record") + 1).cast("long").alias("size"))

    def endings(place: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows.sort_values("at")["size"].to_numpy()
        ends = block_endings(sizes, room)
        return pd.DataFrame([(*place, len(sizes), sizes.sum(), *[ends[c].to_numpy() for c in ("top", "used", "pages")])],
                            columns=["id", "block", "n", "size", "top", "used", "pages"])

    def states(place: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        return follow_pages(blocks, room).assign(id=place[0])

    def pages(place: tuple, rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        return block_pages(rows, state.iloc[0], room).assign(id=place[0], block=place[1], n_all=state["n_all"].iloc[0])

    key_type = records.schema[key].dataType.simpleString()
    blocks = ordered.select("id", "block", "at", "size").groupBy("id", "block").applyInPandas(
        endings, f"id {key_type}, block long, n long, size long, top array<long>, used array<long>, pages array<long>")
    begun = blocks.groupBy("id").applyInPandas(states, f"id {key_type}, block long, used long, page_no long, n_before long, n_all long")
    shares = ordered.groupBy("id", "block").cogroup(begun.groupBy("id", "block")).applyInPandas(
        pages, f"id {key_type}, block long, page_no int, first long, n long, body string, n_all long")
    whole = shares.groupBy("id", "page_no").agg(
        F.sum("n").alias("n_records"), F.max("first").alias("first"), F.max("n_all").alias("n_all"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "body"))), lambda s: s["body"]), ",").alias("body"))
    following = F.col("first") + F.col("n_records")
    filled = whole.select(F.col("id").alias(key), "page_no", "n_records", F.concat(F.lit("["), "body", F.lit("]")).alias("records"),
                          F.when(following <= F.col("n_all"), following).alias("next_record"))
    empty = ids.join(records.select(key), key, "left_anti").select(
        key, F.lit(1).alias("page_no"), F.lit(0).cast("long").alias("n_records"), F.lit("[]").alias("records"), F.lit(None).cast("long").alias("next_record"))
    return filled.unionByName(empty)
