"""Hard negatives and their exact scores, against brute force."""

import numpy as np
import pytest

from flowlens.llm import hard_negatives

ROWS = "vec_id long, embedding array<double>, label int, score string, row string"


def mined(rows, anchors, positives=5, negatives=3):
    """The same result by comparing every anchor with every row."""
    usable = [(k, [int(np.floor(256 * x)) for x in v], y) for k, v, y, *_ in rows if y is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, (anchor, v, y) in enumerate(usable):
        if anchor is None or not anchors(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(v, w)), k is None, k, z) for j, (k, w, z) in enumerate(usable) if j != i and len(w) == len(v)]
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        for positive, _, p, z in [s for s in scored if s[3] == y][:positives]:
            hard = [(-n, k) for n, _, k, z in scored if z != y and 50 * -positive <= 100 * -n <= 95 * -positive][:negatives]
            out += [(anchor, p, rank, k, -positive, n) for rank, (n, k) in enumerate(hard, 1)]
    return out


def test_products_are_exact_for_any_size_of_number():
    rng = np.random.default_rng(5)
    for length, size in ((3, 10), (64, 2**20), (9000, 2**9)):
        a, b = (rng.integers(-size, size, (7, length)) for _ in range(2))
        want = a.astype(object) @ b.astype(object).T
        assert (hard_negatives.exact_products(a, b) == want).all()
    with pytest.raises(ValueError):
        hard_negatives.exact_products(np.array([[2**40]]), np.array([[2**40]]))


def test_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) * 0.8).round(1).tolist(), int(rng.integers(0, 3)), "s", "r") for i in range(220)]
    # Copies under other keys and one key twice; then vectors that take no part or have another length.
    rows += [(300 + i, *rows[5][1:]) for i in range(9)] + [rows[7], rows[10]]
    rows += [(400, None, 1, None, None), (410, [1.0, None] * 3, 1, "", ""), (420, [float("nan")] * 6, 0, "", ""), (430, rows[0][1], None, "", ""), (440, [], 1, "", "")]
    rows += [(450, [1.0, 2.0], 1, "", ""), (451, [1.0, 2.5], 1, "", ""), (452, [1.0, 1.0], 2, "", ""), (None, rows[3][1], 2, "", "")]
    # Small blocks, so that anchors and rows are spread over many groups.
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 6 * 16)
    df = spark.createDataFrame(rows, ROWS)
    got = hard_negatives.mine(df, df["vec_id"] % 10 == 0)
    want = mined(rows, lambda k: k % 10 == 0)
    assert len(want) > 100
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert hard_negatives.mine(df.limit(0), df["vec_id"] % 10 == 0).count() == 0
