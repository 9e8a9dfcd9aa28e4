"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter

import pytest

from tabforge.llm import phrases
from tabforge.llm.phrases import collocations


def brute_force(rows, top=2000):
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        f, n = Counter(), 0
        for text in (t for t, l in rows if (l or "und") == lang):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\n-\r]", lower):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        kept = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            holders = [b for q, b in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * b >= 80 * a for b in holders):
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    fixed = ["new york city", "New york", "in the end", "of the", "São Paulo", "z\U0001F600", "a b c d e"]
    out = []
    for _ in range(700):
        words = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice("abcdefgh") for _ in range(rng.randint(0, 25))]
        out.append(("".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for w in words), rng.choice(["en", "fr", None])))
    return out + [(None, "en"), ("", "xx"), ("a", "yy"), ("a a " * 3000, "zz")]


def test_equals_plain_counting(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    assert sorted(tuple(r) for r in collocations(docs).collect()) == brute_force(rows)


def test_hot_beginnings_are_spread_without_changing_counts(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "SUFFIXES_PER_TASK", 400)
    monkeypatch.setattr(phrases, "BITMAP_BITS", 6)  # every pair shares its mark with many others
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(tuple(r) for r in collocations(docs).collect()) == brute_force(rows)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
