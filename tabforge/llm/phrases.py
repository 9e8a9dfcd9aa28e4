"""Collocations: phrases whose words occur together far more often than apart, per language.

Phrases are counted in suffix trees cut off at four words, built in parts that fit in memory:

1. Words and pairs of words are counted. No phrase is more frequent than a pair inside it, so a suffix is followed only
   as far as its pairs are frequent. Frequent pairs are marked in a bitmap of fixed size; other pairs that share a mark
   only cost work.
2. Suffixes that begin with the same two words belong to one subtree. Subtrees are dealt to as many tasks as keep each
   within a number of suffixes. A beginning too frequent for that is spread over tasks by the words that follow.
3. Each task sorts its suffixes and reads the count of every phrase from the totals of the leaves below it.

Equal suffixes are added up before they are sent. Words are 64-bit hashes that depend on the language; only the words
of frequent phrases are looked up again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.words import BASE, LOWER, Words, byte_slices, mix, split_words
from tabforge.session import materialize

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
SCALE = 2_000_000
SUFFIXES_PER_TASK = 1_000_000
BITMAP_BITS = 27  # 16 MB
SLICE_BYTES = 1 << 20
PIECE_END = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
WORD_BYTE = ~PIECE_END & ~np.isin(np.arange(256), [0x20, 0x09])


def language_words(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, list[str], np.ndarray]]:
    """Per slice of texts: words, their keys, whether the next word follows in the same piece, languages and each text's."""
    for begin, end, data, offsets in byte_slices(batch["text"], SLICE_BYTES):
        words = split_words(LOWER[data], offsets, word_byte=WORD_BYTE)
        coded = batch["lang"].slice(begin, end - begin).dictionary_encode()
        languages, language = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        salts = np.array([int.from_bytes(hashlib.md5(name.encode()).digest()[:8], "little") for name in languages], np.uint64)
        sizes = np.diff(words.first)
        ends = np.cumsum(PIECE_END[data])
        follows = np.zeros(len(words.hashes), bool)
        follows[:-1] = ends[words.ends[:-1] - 1] == ends[words.starts[1:]]
        follows[words.first[1:][sizes > 0] - 1] = False
        yield words, mix(words.hashes ^ np.repeat(salts[language], sizes)), follows, languages, np.repeat(language, sizes)


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """Key of each word and the next one."""
    return mix(keys[:-1] * BASE + keys[1:])


def count_short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, n, lang, word``: pairs (without word), words, and per language all words together (the empty word)."""
    for batch in batches:
        for words, keys, follows, languages, language in language_words(batch):
            pairs, n_pairs = np.unique(pair_keys(keys)[follows[:-1]], return_counts=True)
            singles, at, n = np.unique(keys, return_index=True, return_counts=True)
            names = [words.data[a:b].tobytes() for a, b in zip(words.starts[at], words.ends[at])]
            none = pa.nulls(len(pairs), pa.string())
            for key, count, lang, word in (
                    (pairs, n_pairs, none, none),
                    (singles, n, pa.array(languages, pa.string()).take(pa.array(language[at])), pa.array(names, pa.binary()).cast(pa.string())),
                    (np.zeros(len(languages), np.uint64), np.bincount(language, minlength=len(languages)), pa.array(languages, pa.string()), pa.array([""] * len(languages)))):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count), lang, word], ["key", "n", "lang", "word"])


def marked_pairs(pairs: DataFrame) -> np.ndarray:
    """Bitmap of the keys of frequent pairs. Tasks set the bits; the driver gets a table of bounded size."""
    place = F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1)
    cells = pairs.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
    found = cells.toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def frequent_suffixes(bitmap, hot: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``w1..w4, n, spread``: suffixes of two words or more, followed while their pairs are marked; 0 stands for no word."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = bitmap.value
        for batch in batches:
            for _, keys, follows, _, _ in language_words(batch):
                if len(keys) < 2:
                    continue
                pairs = pair_keys(keys)
                place = pairs & np.uint64((1 << BITMAP_BITS) - 1)
                goes_on = follows[:-1] & (marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1)
                goes_on = np.concatenate([goes_on, np.zeros(MAX_WORDS, bool)])
                at = np.flatnonzero(goes_on)
                columns, alive = [keys[at], keys[at + 1]], np.ones(len(at), bool)
                for k in range(2, MAX_WORDS):
                    alive &= goes_on[at + k - 1]
                    columns.append(np.where(alive, keys[np.minimum(at + k, len(keys) - 1)], 0).astype(np.uint64))
                name = columns[0]
                for c in columns[1:]:
                    name = mix(name * BASE + c)
                order = np.argsort(name)
                new = np.ones(len(order) + 1, bool)
                new[1:-1] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
                edges = np.flatnonzero(new)
                first = order[edges[:-1]]
                spread = np.where(np.isin(pairs[at[first]], hot), (name[first] >> np.uint64(33)).astype(np.int64) + 1, 0)
                yield pa.RecordBatch.from_arrays([*[pa.array(c[first].view(np.int64)) for c in columns], pa.array(np.diff(edges)), pa.array(spread)],
                                                 [*[f"w{k + 1}" for k in range(MAX_WORDS)], "n", "spread"])

    return find


def subtree_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``words, a`` of the phrases in a task's subtrees; rare ones are left out where the whole subtree is here."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    leaves = pa.Table.from_batches(held)
    columns = [leaves[f"w{k + 1}"].to_numpy() for k in range(MAX_WORDS)]
    order = np.lexsort(columns[::-1])
    columns, n, spread = [c[order] for c in columns], leaves["n"].to_numpy()[order], leaves["spread"].to_numpy()[order]
    new = np.zeros(len(order), bool)
    new[0] = True
    for depth, column in enumerate(columns, 1):
        new[1:] |= column[1:] != column[:-1]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(n, starts)
        keep = (column[starts] != 0) & ((totals >= MIN_COUNT) | (spread[starts] != 0))
        if depth > 1 and keep.any():
            phrases = np.stack([c[starts[keep]] for c in columns[:depth]], axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(phrases) + 1, dtype=np.int32) * depth), pa.array(phrases.ravel()))
            yield pa.RecordBatch.from_arrays([lists, pa.array(totals[keep])], ["words", "a"])


def count_phrases(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``words, a`` of all phrases of one to four words that occur often enough, and ``key, lang, word, n`` of words."""
    rows = "key long, n long, lang string, word string"
    short = texts.mapInArrow(count_short, rows).groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
    short = materialize(short.filter((F.col("n") >= MIN_COUNT) | (F.col("word") == "")))
    pairs, words = short.filter("word is null"), short.filter("word is not null")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most 10,000 pairs hold more than a ten-thousandth of all suffixes each.
    hot = pairs.filter(F.col("n") > max(SUFFIXES_PER_TASK // 4, total // 10_000)).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    bitmap = texts.sparkSession.sparkContext.broadcast(marked_pairs(pairs))
    columns = [f"w{k + 1}" for k in range(MAX_WORDS)]
    suffixes = texts.mapInArrow(frequent_suffixes(bitmap, hot), ", ".join(f"{c} long" for c in [*columns, "n", "spread"]))
    subtrees = suffixes.repartition(max(8, math.ceil(total / SUFFIXES_PER_TASK)), "w1", "w2", "spread")
    counted = subtrees.mapInArrow(subtree_counts, "words array<long>, a long").groupBy("words").agg(F.sum("a").alias("a")).filter(F.col("a") >= MIN_COUNT)
    return materialize(counted.union(words.filter("word <> ''").select(F.array("key"), "n"))), words


def collocations(docs: DataFrame) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of two to four words of each language.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends; words are parted by blanks, and phrases lie within
    a piece. ``a`` counts a phrase. Cut in two, its parts occur ``l`` and ``r`` times; the score 2,000,000 a / (l + r),
    rounded down, is that of the worst cut. ``n`` counts all words of the language. A phrase goes if a longer one holds
    it and occurs at least 80 % as often. Ties go to the more frequent, then the smaller phrase.

    A NULL text has no words, a NULL language is ``und``. Repeated rows count each time. Other columns are ignored.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    phrases, words = count_phrases(texts)
    long = phrases.filter(F.size("words") > 1)

    def part(name: str, begin, size) -> tuple[DataFrame, F.Column]:
        return phrases.select(F.col("words").alias(f"{name}_words"), F.col("a").alias(name)), F.slice("words", begin, size)

    cut = long.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for name, begin, size in (("l", F.lit(1), F.col("k")), ("r", F.col("k") + 1, F.size("words") - F.col("k"))):
        parts, words_of_part = part(name, begin, size)
        cut = cut.join(parts, words_of_part == F.col(f"{name}_words")).drop(f"{name}_words")
    score = F.expr(f"cast({SCALE} * cast(a as decimal(28, 0)) as decimal(38, 0)) div cast(l + r as decimal(20, 0))")
    scored = cut.withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst")).select("words", "a", "worst.*")

    spans = F.array(*[F.struct(F.lit(b).alias("begin"), F.lit(s).alias("size")) for s in range(2, MAX_WORDS) for b in range(1, MAX_WORDS - s + 2)])
    inside = long.select("words", "a", F.explode(spans).alias("span")).filter("span.size < size(words) and span.begin + span.size - 1 <= size(words)")
    longest = inside.groupBy(F.slice("words", F.col("span.begin"), F.col("span.size")).alias("words")).agg(F.max("a").alias("longer"))
    left = scored.join(longest, "words", "left").filter("longer is null or 100 * longer < 80 * a")

    # Every phrase that could be among the best gets its text; the first word tells its language.
    named = left.select("words", "a", "l", "r", "score", F.posexplode("words").alias("at", "key")).join(
        words.select("key", "lang", "word"), "key").groupBy("words", "a", "l", "r", "score").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    # The best of each share of a language first, then the best of those: no task sees all phrases of a language.
    best = named.withColumn("share", F.pmod(F.xxhash64("words"), F.lit(256)))
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)
    totals = words.filter("word = ''").select("lang", F.col("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
