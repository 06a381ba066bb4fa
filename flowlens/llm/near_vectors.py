"""Near-duplicate embeddings by sign buckets.

Each pass puts the vectors with the same signs of their projections on random directions into one
bucket, where all of them are compared, in pairs of blocks of about `WINDOW` rows. Vectors at a small
angle agree on the signs of some pass: signs and passes follow from the table's size so that buckets of
evenly spread vectors fit a block and a pair at the threshold is missed with a chance of `MISSED` at
most. A dense cluster fills larger buckets; it takes more comparisons and loses no links. A pair counts
in the first pass that brings it together, so links are summed up per vector and never listed.

Defined cases: vectors that are null, zero, or hold null or non-finite components link with nothing;
nor do vectors of different lengths; equal vectors count as links of one another; an empty table gives
an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import saved
from flowlens.llm.components import components

COSINE = 0.9
WINDOW = 1024
MISSED = 1e-3


def plan_for(rows: int, cosine: float = COSINE) -> tuple[int, int]:
    """Signs of a bucket, and passes after which a pair at the threshold has met but for a chance of `MISSED`."""
    signs = max(0, math.ceil(math.log2(max(rows, 1) / WINDOW)))
    meet = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log(1 - meet)) if meet < 1 else 1


def _keys(signs: int, passes: int):
    def keys(vectors: pd.Series) -> pd.Series:
        out = np.zeros((len(vectors), passes), np.int64)
        lengths = vectors.map(len)
        bits = np.int64(1) << np.arange(signs, dtype=np.int64)
        for length in lengths.unique():
            own = np.flatnonzero(lengths == length)
            planes = np.random.default_rng(int(length)).standard_normal((length, passes * signs))
            above = np.stack(vectors.iloc[own]).astype(float) @ planes > 0
            out[own] = above.reshape(len(own), passes, signs) @ bits
        return pd.Series(list(out))

    return F.pandas_udf(keys, "array<long>")


def _compare(cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Per vector linked between two blocks: the rows it is linked with, and the first vector (`root`) it reaches."""
        x = np.stack(rows["vector"]).astype(float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
        left, right = (np.flatnonzero(block == rows[side].iloc[0]) for side in ("left", "right"))
        a, b = np.nonzero(x[left] @ x[right].T >= cosine)
        a, b = left[a], right[b]
        fresh = a < b if rows["left"].iloc[0] == rows["right"].iloc[0] else np.ones(len(a), bool)
        for earlier in np.stack(rows["keys"]).T[: rows["pass"].iloc[0]]:
            fresh &= earlier[a] != earlier[b]
        a, b = a[fresh], b[fresh]
        others = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root, before = np.arange(len(rows)), None
        while before is None or (root != before).any():
            before, root = root, root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
        linked = others > 0
        return pd.DataFrame({"node": node[linked], "others": others[linked].astype(np.int64), "root": node[root[linked]]})

    return compare


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Per row: its key, `n_links` (other rows linked directly), `component_id` (smallest key reachable) and `kept`."""
    usable = F.col("vector").isNotNull() & F.coalesce(
        F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0), F.lit(False)
    )
    table = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.monotonically_increasing_id().alias("row"))
    table = saved(table.withColumn("usable", usable), "vectors")
    # Equal vectors are one node; it stands for all their rows.
    grouped = table.where("usable").withColumn("digest", F.md5(F.to_json("vector")))
    equal = grouped.groupBy("digest").agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.min("key").alias("least"))
    members = grouped.select("row", "key", "digest").join(equal, "digest").select("row", "key", "node", "copies", "least")
    members = saved(members, "vector-nodes")
    nodes = saved(table.join(members.where("row = node").select("row", "node"), "row").select("node", "vector"), "distinct-vectors")

    weights = members.where("row = node").select("node", "copies", "least")
    keys = _keys(*plan_for(nodes.count(), cosine))
    keyed = saved(nodes.join(weights.select("node", "copies"), "node").withColumn("keys", keys("vector")), "keyed-vectors")
    bucket = ["length", "pass", "key"]
    spots = keyed.select("node", F.size("vector").alias("length"), F.posexplode("keys").alias("pass", "key"))
    sizes = spots.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").select(*bucket, F.ceil(F.col("n") / WINDOW).alias("blocks"))
    placed = spots.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # A row goes to every pair of blocks that has its own.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("node", *bucket, "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    pairs = placed.join(keyed, "node").groupBy(*bucket, "left", "right")
    links = saved(pairs.applyInPandas(_compare(cosine), "node long, others long, root long"), "vector-links")

    degree = links.groupBy("node").agg(F.sum("others").alias("others"))
    reached = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = weights.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    judged = joined.join(least, "component").join(degree, "node", "left").select("node", "component_id", F.coalesce("others", F.lit(0)).alias("others"))
    linked = members.join(judged, "node").select("row", (F.col("others") + F.col("copies") - 1).alias("n_links"), "component_id")
    out = table.select("row", "key").join(linked, "row", "left")
    component = F.coalesce("component_id", "key")
    return out.select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"),
    )
