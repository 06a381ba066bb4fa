"""Ranked search, against scoring every document with every item."""

import math
import re
from collections import Counter

from flowlens.llm import lexical_search, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def best(docs, items):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for d, c in counts:
            m = 10 + (90 * c.total() * n_docs) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0 and d is not None:
                scored.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:10], 1)]
    return out


def test_ranks_equal_brute_force(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    want = best([(d.doc_id, d.text) for d in docs], [(i.item_id, i.text) for i in items])
    assert sorted(map(str, map(tuple, queries.benchmark_search(spark, odd).collect()))) == sorted(map(str, want))


def test_odd_documents_and_small_segments(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 60)
    monkeypatch.setattr(lexical_search, "ITEMS_IN_BUNDLE", 2)
    docs = [(i, f"common Word{i % 3} été {'rare' if i == 17 else ''} x_y") for i in range(40)]
    docs += [(50, "common " * 5000), (50, "common " * 5000), (60, None), (61, ""), (62, " .\n"), (None, "rare rare"), (63, "İ ÉTÉ")]
    items = [(1, "Common rare"), (1, "Common rare"), (2, "word1, ÉTÉ été"), (3, None), (4, "--"), (5, "unknown"), (6, "X word2"), (None, "y")]
    left, right = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(left, right)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, best(docs, items)))
    assert lexical_search.search(left.limit(0), right).count() == lexical_search.search(left, right.limit(0)).count() == 0
