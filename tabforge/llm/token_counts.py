"""Exact token counts of a byte-pair vocabulary without making token ids.

A text's token count is the number of its symbols less the number of merges, so
only merges are counted: a heap yields the adjacent pair of lowest rank, a linked
list joins it, and the two new neighbour pairs enter the heap. A word costs
``n log n`` however long it is. The vocabulary's own normalizer and splitter cut
text into words; a worker merges each distinct word once and looks it up after.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 1_000_000  # distinct words whose counts a worker keeps; the store is emptied when full
# Blanks for str.split that the vocabulary's splitter takes for symbols.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left once every mergeable pair is merged, lowest rank first and leftmost first within a rank."""
    left, right = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    symbols, n = [*symbols], len(symbols)
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    count = n
    while heap:
        _, i, pair = heappop(heap)
        j = right[i]
        if symbols[i] is None or j >= n or (symbols[i], symbols[j]) != pair:
            continue  # one side was merged away since
        symbols[i], symbols[j] = symbols[i] + symbols[j], None
        count -= 1
        right[i] = k = right[j]
        if k < n:
            left[k] = i
        for a, b in ((left[i], i), (i, k)):
            if a >= 0 and b < n and (new := (symbols[a], symbols[b])) in ranks:
                heappush(heap, (ranks[new], a, new))
    return count


class TokenCounter:
    """Counts tokens of texts for a byte-pair vocabulary stored as a tokenizer's JSON."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.cutter = Tokenizer.from_str(vocabulary)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> int:
        """Tokens of a text without special strings, cut by the vocabulary's own rules."""
        total = 0
        for piece, _ in self.cutter.pre_tokenizer.pre_tokenize_str(self.cutter.normalizer.normalize_str(text)):
            symbols = list(piece)
            symbols[-1] += self.word_end
            total += merged_length(symbols, self.ranks)
        return total

    def plain(self, text: str) -> int:
        """As :meth:`pieces`, by blank-separated words: no piece and no normalization spans a blank."""
        if any(c in text for c in SEPARATORS):
            return self.pieces(text)
        known, words = self.known, text.split()
        try:
            return sum([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            new = {w: self.pieces(w) for w in set(words).difference(known)}
            known.update(new)
            return sum([known[w] for w in words])

    def __call__(self, text: str) -> int:
        """Tokens of the text; each special string in it is one token."""
        if self.special is None or not self.special.search(text):
            return self.plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.plain(p) for p in parts)


@lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    """A worker's counter, kept from task to task with the words it knows."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, max_tokens: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the tokenizer's JSON text. A NULL text counts as empty: 0 bytes, 0 tokens. Repeated rows are
    each counted; other columns are ignored. One pass without a shuffle.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            counts = [counter(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")).alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
