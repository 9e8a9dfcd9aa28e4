"""Repeatable, exact class-stratified splits, folds and class quotas.

Rows are put in a pseudo-random order by a seeded hash of their key, then of their
other values. A quota is the first rows of a class in that order, so all it takes is
the hash value at the quota's rank. That value is found by counting rows per range of
hash values and looking closer at the range that holds the rank, a few times; then
every row's side follows from its own hash. No row is sorted or sent to another task.
The order depends only on the row values and the seed, so the same input gives the
same split on every run and under any partitioning.

* holdout: ``ceil(share * N)`` rows, divided between classes by largest remainder
  (ties to the smaller class label), the first rows of each class;
* folds: the train rows of a class in consecutive parts whose sizes differ by at most one;
* downsampling: the first ``quota`` rows of each class.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from functools import reduce
from itertools import accumulate
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.session import materialize

DEFAULT_SEED = 1928
STEP_BITS = 12  # a pass tells apart 2**12 parts of a range of hash values
KEY_BITS = -1 << 32  # half of the order comes from the key


def _scalar_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))]


def key_order(key: str, seed: int = DEFAULT_SEED) -> Column:
    """A number that orders the keys at random."""
    return F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(KEY_BITS))


def row_order(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> Column:
    """A number that orders the rows at random: by key, then by all other values. Only copies of a row share theirs."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    others = [F.col(c) for c in _scalar_columns(df) if c != key] + [F.array_sort(F.map_entries(c)) for c in maps]
    return key_order(key, seed).bitwiseOR(F.xxhash64(F.lit(seed), *others).bitwiseAND(F.lit(~KEY_BITS)))


def values_at_ranks(rows: DataFrame, ranks: dict[object, list[int]]) -> dict[tuple, tuple[int, int, int]]:
    """The value at each rank (from 1) of each class of ``rows`` (class, value), how many rows are below it and how many have it.

    Ranks beyond a class have no entry. A pass counts the rows in 4,096 parts of each range that still holds a wanted
    rank, so what is collected doesn't grow with the rows.
    """
    found = {}
    ranges = {(c, -1 << 63, (1 << 63) - 1): [(rank, 0) for rank in set(own) if rank > 0] for c, own in ranks.items()}
    for shift in [*range(64 - STEP_BITS, 0, -STEP_BITS), 0]:
        ranges = {place: wanted for place, wanted in ranges.items() if wanted}
        if not ranges:
            break
        inside = [F.col("class").eqNullSafe(F.lit(c)) & F.col("value").between(low, high) for c, low, high in ranges]
        parts = rows.filter(reduce(or_, inside)).groupBy("class", F.shiftright("value", shift)).agg(
            F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("n"))
        parts, closer = sorted(parts.collect(), key=lambda part: part["low"]), defaultdict(list)
        for (c, low, high), wanted in ranges.items():
            own = [part for part in parts if part["class"] == c and low <= part["low"] <= high]
            ends = list(accumulate(part["n"] for part in own))
            for rank, below in wanted:
                k = bisect_left(ends, rank - below)
                if k == len(own):
                    continue
                below += ends[k] - own[k]["n"]
                if own[k]["low"] == own[k]["high"]:
                    found[c, rank] = (own[k]["low"], below, own[k]["n"])
                else:
                    closer[c, own[k]["low"], own[k]["high"]].append((rank, below))
        ranges = closer
    return found


def in_parts(df: DataFrame, label: str, key: str, sizes: dict[object, list[int]], seed: int = DEFAULT_SEED, out: str = "part") -> DataFrame:
    """Add the part (from 0) that each row belongs to when its class is dealt out in parts of the given ``sizes``.

    Rows left over belong to the part after the last one, and so do classes without sizes.
    """
    ends, order = {c: list(accumulate(own)) for c, own in sizes.items()}, row_order(df, key, seed)
    ordered = df.withColumn("_key_order", key_order(key, seed))
    found = values_at_ranks(materialize(ordered.select(F.col(label).alias("class"), F.col("_key_order").alias("value"))), ends)
    # Other values than the key are looked at only where a part ends among the rows of one key.
    within = {(c, end): at for (c, end), at in found.items() if end < at[1] + at[2]}
    inside = {}
    for c, value, below in {(c, *at[:2]) for (c, _), at in within.items()}:
        own = ordered.filter(F.col(label).eqNullSafe(F.lit(c)) & (F.col("_key_order") == value))
        ranks = [end - below for (k, end), at in within.items() if k == c and at[0] == value]
        places = values_at_ranks(materialize(own.select(F.col(label).alias("class"), order.alias("value"))), {c: ranks})
        inside |= {(c, rank + below): (at[0], below + at[1], at[2]) for (_, rank), at in places.items()}

    def passed(c: object, end: int) -> Column:
        if end <= 0:
            return F.lit(1)
        if (c, end) not in found:
            return F.lit(0)
        value = found[c, end][0]
        beyond = F.col("_key_order") > value
        if (c, end) in inside:
            beyond = F.when(F.col("_key_order") == value, order > inside[c, end][0]).otherwise(beyond)
        return beyond.cast("int")

    part = F.lit(max(map(len, ends.values()), default=0))
    for c, own in ends.items():
        part = F.when(F.col(label).eqNullSafe(F.lit(c)), reduce(add, [passed(c, end) for end in own], F.lit(0))).otherwise(part)
    dealt = ordered.withColumn(out, part)
    # Copies of one row share their place in the order; where a part ends among them, they are numbered.
    cut = defaultdict(list)
    for (c, end), (value, below, n) in inside.items():
        if end < below + n:
            cut[c, value].append(end - below)
    for (c, value), inner in cut.items():
        among = F.when(F.col(label).eqNullSafe(F.lit(c)) & (F.col("_key_order") == (value & KEY_BITS)), order == value).otherwise(False)
        copies = materialize(dealt.filter(among).withColumn("_copy", F.monotonically_increasing_id()))
        last = values_at_ranks(copies.select(F.col(label).alias("class"), F.col("_copy").alias("value")), {c: inner})
        more = reduce(add, [(F.col("_copy") > last[c, k][0]).cast("int") for k in inner])
        dealt = dealt.filter(~among).unionByName(copies.withColumn(out, F.col(out) + more).drop("_copy"))
    return dealt.drop("_key_order")


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class value (bounded by the number of classes)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def holdout_quotas(counts: dict, share: float = 0.1) -> dict:
    """Holdout rows per class: ceil(share * N) split by largest remainder, ties to the smaller label."""
    n = sum(counts.values())
    h = math.ceil(round(share * n, 9))
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: h * counts[c] / n for c in counts}
    quota = {c: math.floor(exact[c]) for c in counts}
    left = h - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str, key: str, share: float = 0.1, seed: int = DEFAULT_SEED,
                     n_folds: int = 3) -> DataFrame:
    """Add ``split`` ('holdout' / 'train') and ``fold`` (0..n_folds-1 for train rows, NULL for holdout)."""
    counts = class_counts(df, label)
    quota = holdout_quotas(counts, share)
    sizes = {c: [quota[c], *[(n - quota[c] + k) // n_folds for k in range(n_folds - 1)]] for c, n in counts.items()}
    held_out = F.col("_part") == 0
    dealt = in_parts(df, label, key, sizes, seed, "_part").withColumn("split", F.when(held_out, "holdout").otherwise("train"))
    return dealt.withColumn("fold", F.when(~held_out, F.col("_part") - 1)).drop("_part")


def downsample(df: DataFrame, label: str, key: str, quotas: dict, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(quota, available) rows of each class, drawn without replacement by seeded hash order."""
    return in_parts(df, label, key, {c: [n] for c, n in quotas.items()}, seed, "_part").filter("_part = 0").drop("_part")


def sample_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """About ``n`` rows: every row when there are at most ``n``, else those with a low seeded hash.

    A row's hash decides with probability n / N, whatever the partitioning (one counting pass), so the output size is
    within a few standard deviations of n and the same rows are kept on every run. Repeated rows go together.
    """
    total = df.count()
    if total <= n:
        return df
    row = F.xxhash64(F.lit(seed), *[F.col(c) for c in _scalar_columns(df)])
    return df.filter(row / 2.0**64 + 0.5 < n / total)


def class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Weight positives by (rows of class 0) / (rows of class 1); negatives weigh 1."""
    counts = class_counts(df, label)
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    ratio = n0 / n1 if n1 else 1.0
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(ratio))).otherwise(F.lit(1.0)))
