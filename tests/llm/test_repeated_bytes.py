"""Removal of repeated byte strings against plain Python on small texts."""

import hashlib
import random

import pyarrow as pa
import pytest

from tabforge.llm.repeated_bytes import packed_texts, remove_repeated_bytes, unpacked_slices


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - window + 1):
            if data[k : k + window] in seen:
                gone.update(range(k, k + window))
            seen.add(data[k : k + window])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        spans = sum(k in gone and k - 1 not in gone for k in range(len(data)))
        out[doc_id] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    return out


def result(spark, rows, window):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return {r["doc_id"]: tuple(r)[1:4] + (r["kept_sha256"], bytes(r["kept"])) for r in remove_repeated_bytes(docs, window).collect()}


@pytest.mark.parametrize("window", [10, 100])
def test_equals_brute_force(spark, window):
    rng, rows = random.Random(window), []
    for i in range(160):
        text = "".join(rng.choice("ab é") for _ in range(rng.randint(0, 4 * window)))
        for _ in range(rng.randint(0, 3)):  # passages of earlier texts, cut at any place
            other = rng.choice(rows)[1] if rows else ""
            a = rng.randint(0, len(other))
            text = text[: rng.randint(0, len(text))] + other[a : a + rng.randint(0, 3 * window)] + text[rng.randint(0, len(text)) :]
        rows.append((i * 7 - 300, text))
    # Texts that repeat themselves at short distance, exact copies, and texts of just a window or less.
    rows += [(2000, "x" * 5 * window), (2001, "xy" * 3 * window), (2002, "x" * 7 * window), (2003, rows[50][1]), (2004, rows[50][1]),
             (2005, "q" * (window - 1)), (2006, "q" * window), (2007, "q" * window), (2008, None), (2009, "")]
    assert result(spark, rows, window) == brute_force(rows, window)


def test_odd_rows(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text, "a", 0), (1, text, "b", 0), (None, text, "c", 0), (2, text + "!", "d", 0)], "doc_id long, text string, kept string, start int")
    rows = sorted((r["doc_id"] or 0, r["n_removed"], r["n_spans"]) for r in remove_repeated_bytes(docs).collect())
    assert rows == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, len(text), 1)]
    assert remove_repeated_bytes(docs.limit(0)).collect() == []
    long = spark.createDataFrame([(1, "".join(map(str, range(300_000))))], "doc_id long, text string")
    assert remove_repeated_bytes(long, with_bytes=False).first()["n_removed"] == 0
    with pytest.raises(ValueError):
        remove_repeated_bytes(docs, 9)


def test_texts_travel_compressed_and_far_positions_count(spark):
    # Made-up texts of a few words; the last one is longer than a slice.
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["reed", "Öl", "stone", "harbour", "of"], k=n)) for n in (300, 0, 900, 400_000)] + [None]
    (batch,) = packed_texts([pa.RecordBatch.from_pydict({"doc_id": pa.array(range(4)), "text": pa.array(texts[:3] + [None])})])
    assert batch.nbytes < sum(len(t) for t in texts[:3]) / 2
    whole = pa.Table.from_batches(packed_texts([pa.RecordBatch.from_pydict({"doc_id": pa.array(range(5)), "text": pa.array(texts)})])).combine_chunks().to_batches()[0]
    found = [bytes(data[a:b]) for _, _, data, at in unpacked_slices(whole) for a, b in zip(at[:-1], at[1:])]
    assert found == [(t or "").encode() for t in texts]
    # Passages that repeat before and after the positions that fit two bytes.
    digits = "".join(map(str, range(20_000)))
    rows = [(1, digits), (2, digits[:500] + "x" * 40_000 + digits[60_000:60_500]), (3, "y" + digits[70_000:70_300])]
    assert result(spark, rows, 100) == brute_force(rows, 100)
