"""Token counts against the library that the vocabulary belongs to."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tabforge.llm.token_counts import TokenCounter, count_tokens, merged_length

ALPHABET = ["a", "B", "Σ", "İ", "é", "e\u0301", " ", "\n", "\x1c", "\x85", "\u00a0", "²", "五", "'s", "'LL", "<|endoftext|>", "<|", "!", "😀", "\x00", "the", "ing", "_", "가"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(path):
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    library, rng = Tokenizer.from_file(path), random.Random(5)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(3000)] + ["ab" * 5000, "thequickbrownfox" * 200]
    assert [counter(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_lowest_rank_merges_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2}
    assert merged_length(list("abc"), ranks) == 1
    assert merged_length(list("ab"), ranks) == 1
    assert merged_length(list("aaa"), {("a", "a"): 0}) == 2
    assert merged_length([], ranks) == 0


def test_odd_rows(spark, path):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, "é two", 7), (3, "é two", 7), (None, "x", 7)], "doc_id long, text string, n_tokens int")
    with open(path, encoding="utf-8") as file:
        got = sorted(map(tuple, count_tokens(docs, file.read(), max_tokens=1).collect()), key=str)
    assert got == [(1, 0, 0, False), (2, 0, 0, False), (3, 6, 2, True), (3, 6, 2, True), (None, 1, 1, False)]
