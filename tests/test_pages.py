"""Pages of a customer's history against a plain loop over its records."""

import json
import random
from tabforge.operators.pages import BLOCK_BITS, record_pages


def pages_one_by_one(records: list[str], limit: int) -> list[list[str]]:
    pages = [[]]
    for record in records:
        if pages[-1] and len(",".join([*pages[-1], record])) + 2 > limit:
            pages.append([])
        pages[-1].append(record)
    return pages


def test_pages_equal_a_plain_loop(spark):
    rng = random.Random(7)
    rows = [(k, rng.randrange(50), "x" * rng.choice([0, 5, 30, 90, 400])) for k in (1, 2, 2, 2, 2, 2, 2, 3, None) for _ in range(60)]
    rows += [(4, 1, "same")] * 40 + [(5, None, None), (6, 1, "y" * 1000)]
    records = spark.createDataFrame(rows, "customer_key long, t int, record string").repartition(5)
    ids = spark.createDataFrame([(k,) for k in (1, 2, 4, 5, 6, 9)], "customer_key long")
    for limit, bits in ((200, 3), (1000, 2), (50, 17)):
        got = record_pages(records, ids, ["t"], limit=limit, block_bits=bits).orderBy("customer_key", "page_no").collect()
        for k in (1, 2, 4, 5, 6):
            own = [r for r in got if r["customer_key"] == k]
            history = [json.dumps(r, separators=(",", ":")) for p in own for r in json.loads(p["records"])]
            texts = [json.dumps(dict(zip(records.columns, r)), separators=(",", ":")) for r in rows if r[0] == k]
            assert sorted(history) == sorted(texts) and [r["page_no"] for r in own] == list(range(1, len(own) + 1))
            times = [json.loads(r)["t"] or 0 for r in history]
            expected = pages_one_by_one(history, limit)
            assert times == sorted(times) and [r["records"] for r in own] == ["[" + ",".join(p) + "]" for p in expected]
            position = 1
            for page, content in zip(own, expected):
                position += len(content)
                assert page["n_records"] == len(content) and page["next_record"] == (position if page is not own[-1] else None)
        assert [tuple(r) for r in got if r["customer_key"] == 9] == [(9, 1, 0, "[]", None)]


def test_a_block_of_wide_records_is_small():
    assert 2**BLOCK_BITS * 2000 <= 16 << 20  # characters that one task holds at a time
