"""Repeated passages, line chunks and benchmark leaks against plain Python on small texts."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabforge.llm.decontamination import MASKS, STRETCH, drop_leaks, find_leaks
from tabforge.llm.line_chunks import drop_repeated_chunks, passages, without_repeated_chunks
from tabforge.llm.repeated_passages import remove_repeats, sliding
from tabforge.llm.words import text_slices

VOCABULARY = [f"w{i}" for i in range(4)] + ["é", "x.", " y"]


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


def test_repeats_equal_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for i in range(150):
        words = [rng.choice(VOCABULARY) for _ in range(rng.randint(0, 40))]
        if rows and rng.random() < 0.5:
            words += (rng.choice(rows)[1] or "").split()
        rows.append((i, "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words)))
    rows += [(200, None), (201, ""), (202, " \n "), (203, "w0 " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).withColumn("unique", F.lit("clash"))
    for window in (6, 7, 20):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.text) for r in remove_repeats(docs, window).collect()}
        assert got == brute_force(rows, window)


def test_rows_without_id_and_repeated_rows_stay_whole(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(docs).collect()) == [("5", 0), ("5", 0), ("9", 30), ("None", 0)]


def test_sliding_extremes():
    values = np.random.default_rng(0).integers(0, 50, 40)
    for length in (1, 2, 5, 11, 40):
        assert sliding(np.minimum, values, length).tolist() == [values[i : i + length].min() for i in range(41 - length)]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    texts = pa.array(["one two  one", None, "", "\none", "two\t"])
    (_, _, words), = text_slices(texts)
    one, two = words.hashes[0], words.hashes[1]
    assert one != two and words.hashes.tolist() == [one, two, one, one, two] and words.first.tolist() == [0, 3, 3, 3, 4, 5]


def lines(*names):
    return "\n".join(f"line {n}" for n in names)


def test_shared_lines_go_but_for_the_first_copy(spark):
    shared = [f"s{i}" for i in range(40)]
    rows = [(1, lines("a", "b", *shared, "c")), (2, lines("d", *shared, "e", "f", "g")), (3, lines("u", "v", "w")), (4, lines("u", "v", "w")), (5, "one"), (6, "one"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit("clash"))
    got = {r.row.doc_id: r.kept for r in without_repeated_chunks(docs).collect()}
    texts = dict(rows)
    assert all(got[i].text == texts[i] and got[i].n_removed == 0 for i in (1, 3, 5, 6, 7, 8))
    # Boundaries inside the shared lines are the same in both documents; only its edges can differ.
    assert got[2].n_removed >= 30 and got[2].text.startswith("line d") and got[2].text.endswith("line g")
    assert set(got[2].text.split("\n")) <= set(texts[2].split("\n")) and got[4].text == ""
    kept = drop_repeated_chunks(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 6, 7, 8]


def test_pairs_inside_later_copies_of_a_chunk_are_not_looked_up(spark):
    shared = [f"s{i}" for i in range(40)]
    rows = [(1, lines("a", "b", *shared, "c")), (2, lines("d", *shared, "e")), (3, lines(*[f"own {i}" for i in range(40)]))]
    keyed = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", F.xxhash64("text").alias("tag"), F.struct("*").alias("row"))
    pairs = {r["doc_id"]: r["n"] for r in passages(keyed).select("doc_id", "start", "end").distinct().filter("end - start = 2").groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert pairs[1] == 42 and pairs[3] == 39 and pairs[2] < 30


def test_repeats_within_a_text_and_repeated_rows(spark):
    block = [f"b{i}" for i in range(30)]
    text = lines(*block, "x", "y", *block)
    docs = spark.createDataFrame([(1, text), (1, text), (None, lines("p", "q"))], "doc_id long, text string")
    got = sorted((str(r.row.doc_id), r.kept.n_removed) for r in without_repeated_chunks(docs).collect())
    assert got[0] == got[1] and got[0][1] >= 20 and got[2] == ("None", 0)


def test_short_shared_passages_go_from_the_middle_of_texts(spark):
    rows = []
    for n in range(2, 9):
        for copy in range(12):
            shared = [f"s{n} {i}" for i in range(n)]
            rows.append((100 * n + copy, lines(*[f"{n} {copy} a{i}" for i in range(copy)], "before", *shared, "after", *[f"{n} {copy} b{i}" for i in range(5)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.row.doc_id: r.kept for r in without_repeated_chunks(docs).collect()}
    for doc_id, text in rows:
        own = text.split("\n")
        left = [line for line in own if doc_id % 100 == 0 or not line.startswith("line s")]
        # The lines beside the passage are the same in all copies, so they belong to it.
        left = [line for line in left if doc_id % 100 == 0 or line not in ("line before", "line after")]
        assert got[doc_id].text == "\n".join(left) and got[doc_id].n_removed == len(own) - len(left)


def test_first_copy_stays_where_copies_overlap_and_blank_lines_are_no_passage(spark):
    rows = [(1, "a\na\na\na\nb"), (2, "c\n\n\nd\n\n\ne"), (3, "x\nc\n\n\nd\ny"), (4, "z\n\ne\n\nv")]
    got = {r.row.doc_id: r.kept.text for r in without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "a\na\nb", 2: rows[1][1], 3: "x\ny", 4: rows[3][1]}


def test_masks_fit_around_any_two_substitutions():
    for a in range(STRETCH):
        for b in range(a):
            assert any(all(m == "0" or start + k not in (a, b) for k, m in enumerate(mask)) for mask in MASKS for start in range(STRETCH - len(mask) + 1))


def test_leaks_with_substituted_words(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    item = [word() for _ in range(30)]
    near, far = item.copy(), item.copy()
    for k in range(3, 30, 7):
        near[k] = word()
    for k in range(0, 30, 3):
        far[k] = word()
    around = [word() for _ in range(50)]
    texts = {1: around + item, 2: near + around, 3: far, 4: around, 5: item[:13], 6: item[:8]}
    rows = [(i, " ".join(w)) for i, w in texts.items()] + [(7, " ".join(item).upper() + "!"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    tests = spark.createDataFrame([("t", " ".join(item)), ("u", None), (None, ""), ("v", " ".join(word() for _ in range(20)))], "item_id string, text string")
    got = {r.doc_id: (r.item_id, r.equal_words, r.item_words) for r in find_leaks(docs, tests).collect()}
    assert got == {1: ("t", 30, 30), 2: ("t", 26, 30), 5: ("t", 13, 30), 7: ("t", 30, 30)}
    clean = drop_leaks(docs, tests)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 6, 8, 9]
    assert find_leaks(docs, tests.filter(F.lit(False))).count() == 0 and drop_leaks(docs, tests.filter(F.lit(False))).count() == 9


def test_short_items_are_found_with_any_substitutions_allowed(spark):
    items, texts, expected = [], [], set()
    for size in range(1, 13):
        words, wrong = [f"i{size}x{k}" for k in range(size)], size // 5
        items.append((size, " ".join(words)))
        for n in (wrong, wrong + 1):
            for gone in combinations(range(size), n):
                if n == wrong:
                    expected.add((len(texts), size, size - n, size))
                texts.append((len(texts), " ".join(["before", *("other" if k in gone else w for k, w in enumerate(words)), "after"])))
    docs = spark.createDataFrame([*texts, (-1, items[6][1]), (-2, "none")], "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame([*items, (99, "!")], "item_id long, text string")
    assert {tuple(r) for r in find_leaks(docs, tests).collect()} == expected | {(-1, 7, 7, 7)}
