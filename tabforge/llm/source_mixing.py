"""Order of training documents in which every source keeps its target share throughout.

Documents of a source are dealt into blocks of equal size. Blocks are then scheduled
like periodic tasks on one processor: with a target share ``w``, the ``j``-th block of
a source is released at slot ``(j-1)/w`` and due at ``j/w``, and of the released blocks
the one due first comes next. Every block meets its deadline, so after any number of
blocks each source is less than one block away from its share.

The schedule follows the weights exactly, without rounding them to a period. It is planned for at most a million
blocks, which grow with the corpus beyond that. When a source runs out, the
others go on in their relative shares. No document is dropped or repeated: whoever
wants the exact mixture reads up to the end of the first phase.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
BUCKET_BYTES = 16 << 20  # text of a source whose documents are numbered in one task
MAX_BLOCKS = 1_000_000
UNIT = 1 << 60  # weights are whole numbers of this share


def schedule_blocks(blocks: list[int], weights: list[float]) -> list[tuple[int, int, int]]:
    """``(source, block, phase)`` by slot until all ``blocks`` of all sources are placed.

    Of the released blocks the one due first comes next. When a source runs out, a new phase starts with the others.
    """
    order, done, phase = [], [0] * len(blocks), 0
    while active := [s for s, n in enumerate(blocks) if done[s] < n]:
        total = sum(weights[s] for s in active)
        shares = {s: max(1, int(weights[s] / total * UNIT)) for s in active}
        whole, first, start = sum(shares.values()), done.copy(), len(order)
        waiting = [(0, s) for s in active]  # by release
        heapify(waiting)
        due: list[tuple[int, int]] = []
        while all(done[s] < blocks[s] for s in active):
            while waiting and waiting[0][0] <= len(order) - start:
                _, s = heappop(waiting)
                heappush(due, (-(-(done[s] - first[s] + 1) * whole // shares[s]), s))
            _, s = heappop(due)
            order.append((s, done[s], phase))
            done[s] += 1
            heappush(waiting, ((done[s] - first[s]) * whole // shares[s], s))
            active = active if done[s] < blocks[s] else [s]
        phase += 1
    return order


def number_blocks(rows: DataFrame, total_bytes: int, block_bytes: int) -> DataFrame:
    """Add ``block``: documents of a source in the order of ``shuffle``, cut into blocks by running size.

    ``shuffle`` is a random number, so equal ranges of it are equal shares of a source. Each range is summed up in its
    own task and shifted by what the ranges before it hold.
    """
    buckets = max(1, total_bytes // BUCKET_BYTES)
    rows = rows.withColumn("bucket", F.floor((F.col("shuffle") / 2.0**64 + 0.5) * buckets))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    offsets = offsets.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("shuffle", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("reached", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    return rows.withColumn("block", F.floor((F.col("offset") + F.col("reached")) / block_bytes)).drop("bucket", "reached", "s", "b", "offset")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, power: float = 0.5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row, block, phase, slot, shuffle`` per row of ``docs``: the row as a struct and its place in the mixture.

    Reading by slot, then ``shuffle``, gives the mixture. ``weights`` maps each ``source`` to its target weight; sources
    that it lacks are weighed like its smallest. Without ``weights``, a source weighs its size to the power ``power``,
    which lifts small sources. Sources are few: their sizes and the order of at most a million blocks are planned on the driver. A NULL source is a
    source of its own; NULL and empty texts count one byte; repeated rows are placed one by one.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = docs.select(F.struct("*").alias("row"), "source", size.cast("long").alias("size"), F.xxhash64("doc_id", F.lit("mixture")).alias("shuffle"))
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    least = min(weights.values()) if weights else 0
    target = [weights.get(s, least) if weights else sizes[s] ** power for s in sources]
    total = sum(sizes.values())
    block_bytes = max(block_bytes, -(-total // MAX_BLOCKS))
    order = schedule_blocks([-(-sizes[s] // block_bytes) for s in sources], target)
    columns = list(zip(*order)) or [[], [], []]
    plan = pa.table({"s": pa.array([sources[s] for s in columns[0]], pa.string()), "k": pa.array(columns[1], pa.int64()),
                     "phase": pa.array(columns[2], pa.int32()), "slot": pa.array(range(len(order)), pa.int64())})
    slots = docs.sparkSession.createDataFrame(plan)
    placed = number_blocks(rows, total, block_bytes)
    return placed.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("k"))).select("row", "block", "phase", "slot", "shuffle")


def in_mixture_order(mixed: DataFrame) -> DataFrame:
    """The documents with all their columns, sorted so that reading the files in order gives the mixture."""
    order: list[str | Column] = ["slot", "shuffle"]
    return mixed.orderBy(*order).select("row.*")
