"""Compact text fingerprints: one-permutation MinHash over five-word shingles.

Every shingle is hashed once. The hash's top bits choose one of `BINS` bins and each bin keeps its
smallest hash. An empty bin borrows from a full one chosen by hashing the two bins' numbers, the same
choice for every text, which keeps the estimate unbiased (optimal densification). Only the low
`BITS` bits of each bin are stored; chance agreement of those bits is corrected in `likeness`.

Defined cases: a null text counts as empty; a text of fewer than five words is one shingle; an empty
text equals only empty texts; texts that split into the same words have the same fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import fresh_name

WORDS = 5
BINS = 128
BITS = 8
_BIN_SHIFT = 57
DOCS_PER_RANGE = 4000


def add_fingerprint(docs: DataFrame, text: str, out: str) -> DataFrame:
    """`docs` with an array column `out` of `BINS` numbers below 2 ** BITS."""
    a, b = fresh_name(docs, "stage_a"), fresh_name(docs, "stage_b")
    keep = [F.col(f"`{c}`") for c in docs.columns]
    low = F.lit(2**BITS - 1).cast("long")
    words = F.split(F.trim(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+")
    step = docs.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias(a))
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(a) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(F.col(a), i + j) for j in range(WORDS))),
    )
    step = step.select(*keep, F.sort_array(shingles).alias(b))
    # In sorted order the hashes of a bin stand together, smallest first.
    number = lambda h: F.shiftrightunsigned(h, _BIN_SHIFT)
    opens = lambda h, i: (i == 0) | (number(h) != number(F.get(F.col(b), i - 1)))
    step = step.select(*keep, F.filter(b, opens).alias(a))
    step = step.select(*keep, a, F.map_from_arrays(F.transform(a, number), F.col(a)).alias(b))

    def bits(bin_: Column) -> Column:
        # The lowest of the random priorities wins; its own low bits carry the borrowed value.
        borrowed = F.array_min(F.transform(a, lambda h: F.xxhash64(bin_, number(h)).bitwiseAND(F.lit(-(2**BITS)).cast("long")).bitwiseOR(h.bitwiseAND(low))))
        return F.coalesce(F.element_at(F.col(b), bin_), borrowed).bitwiseAND(low)

    bins = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), bits)
    return step.select(*keep, bins.cast("array<smallint>").alias(out))


def packed(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text, `BITS` bits a bin."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v.cast("long")), BITS // 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1, corrected for chance agreement."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e)) / F.lit(float(BINS))
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """`docs` with `next_<column>` for each of `columns`, from the row that follows by `key`.

    The last row is followed by the first. Rows are dealt into ranges of the key, and the first row
    of each range is copied to the end of the range before it, so no task sees more than a range.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    n = max(1, docs.count() // DOCS_PER_RANGE)
    cuts = docs.select(order.alias("k")).agg(
        F.percentile_approx("k", [i / n for i in range(1, n)] or [0.5], 20 * n + 1000).alias("cuts"), F.min("k").alias("first")
    )
    found = cuts.collect()[0]
    first = found["first"]
    starts = sorted({first, *(found["cuts"] or [])[: n - 1]} - {None})
    # Starts are searched in two steps, so a row is compared with twice the root of their number.
    width = max(1, int(len(starts) ** 0.5))
    groups = [starts[i : i + width] for i in range(0, len(starts), width)] or [[0]]
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    k, g, at, role, places = (fresh_name(docs, c) for c in ("order_key", "range_group", "range", "role", "places"))
    keep = [F.col(f"`{c}`") for c in docs.columns]
    count = lambda values: F.size(F.filter(values, lambda s: s <= F.col(k)))
    rows = docs.withColumn(k, order).withColumn(g, count(longs([x[0] for x in groups])) - 1)
    fine = F.get(F.array(*map(longs, groups)), F.col(g))
    opens = F.array_contains(fine, F.col(k))
    own = F.col(g) * width + count(fine) - 1
    rows = rows.withColumn(places, F.array_compact(F.array(
        F.struct(own.alias("at"), F.lit(0).alias("role")),
        F.when(opens & (F.col(k) != F.lit(first)), F.struct((own - 1).alias("at"), F.lit(1).alias("role"))),
        F.when(F.col(k) == F.lit(first), F.struct(F.lit(len(starts) - 1).alias("at"), F.lit(2).alias("role"))),
    )))
    rows = rows.select(*keep, k, F.explode(places).alias(at)).select(*keep, k, F.col(f"{at}.role").alias(role), F.col(f"{at}.at").alias(at))
    follow = Window.partitionBy(at).orderBy(role, k, *(F.col(f"`{c}`") for c in columns))
    led = rows.select(*keep, role, *(F.lead(f"`{c}`").over(follow).alias(f"next_{c}") for c in columns))
    return led.where(F.col(role) == 0).drop(role)
