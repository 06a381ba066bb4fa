"""Hard negatives for contrastive training: rows of another label that score nearly as high as a true match.

Vectors become whole numbers, `floor(scale * x)`, and scores are their exact inner products. An anchor's
positives are its best-scoring other rows of the same label. For each positive, the best rows of other
labels are taken whose score lies between two shares of the positive's score: hard, but not so close that
they are likely unlabelled matches.

Exact products come from float32 matrix multiplication in a residue number system: both matrices are
multiplied modulo several small primes, few enough in size that float32 adds them up without rounding, and
the Chinese remainder theorem gives back the signed score.

Anchors and rows are dealt into blocks of bounded size, and each pair of blocks is one group, so no task
holds more than two blocks. Each group reports its best few rows per anchor, and a window picks the final ones.

Defined cases: rows with a null label, a null vector, or a null or non-finite component take no part; only
vectors of one length are compared; equal scores are ordered by key, null keys last; repeated rows count one by
one; an anchor without positives, or an empty table, gives no rows. Scores that need more than 62 bits are an error.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import saved

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Components in a block of rows, and rows scored at a time against a block of anchors.
BLOCK_VALUES = 1 << 20
ANCHORS_AT_ONCE = 256
# Longer vectors are multiplied in parts, so that the primes stay large enough.
SUMMED_AT_ONCE = 4096
NO_KEY = 2**63 - 1
LOWEST = np.iinfo(np.int64).min


def primes_for(length: int, bound: int) -> list[int]:
    """The largest odd primes below which sums of `length` products of residues are exact in float32, until they cover +-`bound`."""
    found, product, p = [], 1, 2 * math.isqrt((1 << 24) // length) + 1
    while product <= 2 * bound:
        if all(p % q for q in range(3, math.isqrt(p) + 1, 2)):
            found.append(p)
            product *= p
        p -= 2
    return found


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of whole numbers, as exact 64-bit integers."""
    norms = [math.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)) for m in (a, b)]
    bound = math.ceil(norms[0] * norms[1] * 1.001) + 1
    if bound >= 1 << 61:
        raise ValueError("scores need more than 62 bits; use a smaller scale")
    value, product = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes_for(min(a.shape[1], SUMMED_AT_ONCE), bound):
        # Residues lie around zero, which halves them; so do the digits below, which gives signed values.
        left, right = (((m + p // 2) % p - p // 2).astype(np.float32) for m in (a, b))
        parts = range(0, a.shape[1], SUMMED_AT_ONCE)
        rest = sum((left[:, i : i + SUMMED_AT_ONCE] @ right[:, i : i + SUMMED_AT_ONCE].T).astype(np.int64) for i in parts)
        # The next digit in mixed radix makes the value right modulo p as well.
        digit = (rest - value) % p * pow(product, -1, p)
        value += product * ((digit + p // 2) % p - p // 2)
        product *= p
    return value


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the `k` highest scores of each row above LOWEST; equal ones from the left."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    a, b = np.nonzero((scores >= least[:, None]) & (scores > LOWEST))
    order = np.lexsort((b, -scores[a, b], a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    return a[place < k], b[place < k]


def _blocks(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Exact scores of all rows, in key order, against a few anchors at a time."""
    rows = rows.sort_values(["key", "row"], ignore_index=True)
    vectors = np.stack(rows["vector"]).astype(np.int64)
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.iloc[start : start + ANCHORS_AT_ONCE]
        same = some["label"].to_numpy()[:, None] == rows["label"].to_numpy()
        yield some, rows, same, exact_products(np.stack(some["vector"]).astype(np.int64), vectors)


def _near(count: int):
    def near(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best other rows of each anchor's label."""
        out = [pd.DataFrame({"anchor": [], "key": [], "row": [], "score": []})]
        if len(anchors) and len(rows):
            for some, ordered, same, scores in _blocks(anchors, rows):
                other = some["row"].to_numpy()[:, None] != ordered["row"].to_numpy()
                a, b = _best(np.where(same & other, scores, LOWEST), count)
                out.append(pd.DataFrame({"anchor": some["row"].to_numpy()[a], "key": ordered["key"].to_numpy()[b], "row": ordered["row"].to_numpy()[b], "score": scores[a, b]}))
        return pd.concat(out[1:] or out)

    return near


def _hard(count: int, least: int, most: int):
    def hard(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Per anchor and positive, the best rows of other labels within the positive's score range."""
        out = [pd.DataFrame({"anchor": [], "place": [], "key": [], "row": [], "score": []})]
        if len(anchors) and len(rows):
            for some, ordered, same, scores in _blocks(anchors, rows):
                for place in range(int(some["positives"].map(len).max())):
                    has = some["positives"].map(len).to_numpy() > place
                    score = np.array([p[place] for p in some["positives"][has]], np.int64)
                    # Bounds in whole numbers: least * score <= 100 * negative <= most * score, without overflow.
                    whole, rest = np.divmod(score, 100)
                    low, high = least * whole - (-least * rest // 100), most * whole + most * rest // 100
                    own = scores[has]
                    a, b = _best(np.where(~same[has] & (own >= low[:, None]) & (own <= high[:, None]), own, LOWEST), count)
                    out.append(pd.DataFrame({"anchor": some["row"].to_numpy()[has][a], "place": place, "key": ordered["key"].to_numpy()[b], "row": ordered["row"].to_numpy()[b], "score": own[a, b]}))
        return pd.concat(out[1:] or out)

    return hard


def mine(
    rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = SCALE,
    positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST_PERCENT, most: int = MOST_PERCENT,
) -> DataFrame:
    """Per anchor and positive, up to `negatives` hard negatives: anchor_id, positive_id, rank, negative_id and both scores.

    `anchor` says which rows are anchors; `key` is a whole-number column.
    """
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    table = rows.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(label).alias("label"),
        F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where(usable)
    whole = F.transform("vector", lambda v: F.floor(scale * v.cast("double")))
    table = saved(table.withColumn("vector", whole).withColumn("length", F.size("vector")).where("length > 0"), "whole-vectors")
    seen = table.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max("length").alias("length")).first()
    size = max(1, BLOCK_VALUES // (seen["length"] or 1))
    row_blocks, anchor_blocks = (max(1, math.ceil(n / size)) for n in (seen["rows"], seen["anchors"]))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """`df` in `blocks` blocks, copied to each of the `others` blocks it meets."""
        placed = df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(blocks)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    cell = ["length", "row_block", "anchor_block"]
    against = dealt(table.drop("anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*cell)

    def scored(anchors: DataFrame, search, schema: str) -> DataFrame:
        copies = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
        # Renaming keeps Spark from taking both sides' columns for the same ones.
        return copies.toDF(*copies.columns).groupBy(*cell).cogroup(against).applyInPandas(search, schema)

    def ranked(found: DataFrame, count: int, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "key", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = table.where("anchor").drop("anchor")
    matches = scored(anchors, _near(positives), "anchor long, key long, row long, score long")
    matches = saved(ranked(matches, positives, "anchor"), "positives")
    scores = matches.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    scores = scores.select(F.col("anchor").alias("row"), F.col("found.score").alias("positives"))
    hard = scored(anchors.join(scores, "row"), _hard(negatives, least, most), "anchor long, place int, key long, row long, score long")
    hard = ranked(hard, negatives, "anchor", "place").select(
        "anchor", (F.col("place") + 1).alias("of"), "rank", F.col("key").alias("negative_id"), F.col("score").alias("negative_score")
    )
    pairs = matches.select("anchor", F.col("rank").alias("of"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    named = anchors.select(F.col("row").alias("anchor"), F.col("key").alias("anchor_id"))
    ids = [F.nullif(F.col(c), F.lit(NO_KEY)).alias(c) for c in ("anchor_id", "positive_id", "negative_id")]
    found = hard.join(pairs, ["anchor", "of"]).join(named, "anchor")
    return found.select(ids[0], ids[1], "rank", ids[2], "positive_score", "negative_score")
