"""Near-duplicate texts by weighted MinHash signatures made from darts.

A text is its five-word runs, each weighted by how often it occurs. Every unit of weight is a region
at which hashing throws darts, on average one per step of depth, and each dart falls on one of the
signature's coordinates at some depth. Equal regions get equal darts, so two texts agree on a
coordinate, the least deep dart on it, with the probability of their weighted Jaccard similarity.
The darts needed grow with the signature and not with the product of signature and text.

Groups of agreeing coordinates are joined as bands. In each bucket the rows are first compared with two
leaders: the most connected row, which is the original where copies were made from one text, and one
chosen by hash. That joins most classes at a cost linear in the bucket. Rows of a bucket that are then
still in different classes are compared with one another, in blocks bounded in rows and in bytes of text:
first by signature alone, then, for the rows that may link, by text. The signatures only choose what to
compare: a link needs an exact similarity of `SIMILARITY`.

Defined cases: texts without words (null ones too) are alone in their class; equal texts share a
class; a text of fewer than five words is one run; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import fresh_name, mix64, saved, shingles
from flowlens.llm.components import components

WORDS = 5
SIMILARITY = 0.8
LIKELY = 0.7
"""Estimate from which a pair is compared exactly: four standard errors below `SIMILARITY`."""
BLOCK = 256
BLOCK_BYTES = 2 << 20
"""A block holds about `BLOCK` rows and `BLOCK_BYTES` of text at most, or one longer text."""
BAND_ROWS = 7
BANDS = 36
COORDINATES = BAND_ROWS * BANDS
_DARTS = COORDINATES * (math.log(COORDINATES) + 2)
# Darts in a region of area one, by the top 16 bits of its hash: the Poisson law with mean 1.
_LAW = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_THROWN = np.searchsorted(_LAW, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int64)
_SALT = np.uint64(0x9E3779B97F4A7C15)
_DEPTH_BITS = np.uint64(40)


def regions_of(runs: np.ndarray) -> np.ndarray:
    """One hash per unit of weight: the nth repeat of a run is a region of its own."""
    order = np.sort(runs)
    opens = np.concatenate([[True], order[1:] != order[:-1]])
    places = np.arange(len(order))
    nth = places - np.maximum.accumulate(np.where(opens, places, 0))
    return mix64(order + nth.astype(np.uint64) * _SALT)


def signature(runs: np.ndarray) -> np.ndarray:
    """Depth of the least deep dart on each coordinate, for runs with repeats; `runs` must not be empty."""
    regions = regions_of(runs)
    kept = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    start, steps = 0, math.ceil(_DARTS / len(regions))
    while True:
        levels = np.arange(start, start + steps, dtype=np.uint64)
        cells = mix64(regions[:, None] ^ (levels * np.uint64(0xD6E8FEB86659FD93))).ravel()
        thrown = _THROWN[cells >> np.uint64(48)]
        owner = np.repeat(np.arange(len(cells)), thrown)
        nth = np.arange(len(owner)) - (np.cumsum(thrown) - thrown)[owner]
        darts = mix64(cells[owner] + (nth + 1).astype(np.uint64) * _SALT)
        # Coordinate, level and depth within the level as one number, so that one sort finds every minimum.
        at = (darts >> _DEPTH_BITS) % np.uint64(COORDINATES)
        depth = (levels[owner % steps] << _DEPTH_BITS) | (darts & np.uint64((1 << 40) - 1))
        darts = np.sort((at << np.uint64(56)) | depth)
        first = np.searchsorted(darts, np.arange(COORDINATES, dtype=np.uint64) << np.uint64(56))
        darts = np.append(darts, np.uint64(0))[first]
        hit = (darts >> np.uint64(56) == np.arange(COORDINATES)) & (first < len(owner))
        kept[hit] = np.minimum(kept[hit], darts[hit])
        if (kept != np.iinfo(np.uint64).max).all():
            return kept
        start, steps = start + steps, steps * 2


def _sign(texts: pd.Series) -> pd.DataFrame:
    signs, bands = [], []
    for text in texts:
        runs = shingles(text, WORDS)
        if not len(runs):
            signs.append(None)
            bands.append(None)
            continue
        kept = mix64(signature(runs))
        signs.append((kept & np.uint64(0xFF)).astype(np.uint8).tobytes())
        total = np.arange(BANDS, dtype=np.uint64)
        for row in kept.reshape(BANDS, BAND_ROWS).T:
            total = mix64(total * _SALT + row)
        bands.append(total.view(np.int64))
    return pd.DataFrame({"sign": signs, "bands": bands})


def _agreement(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Estimated similarity from the stored low bytes, corrected for chance agreement."""
    return ((x == y).mean(axis=1) - 1 / 256) / (1 - 1 / 256)


def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), COORDINATES) for s in (a, b))
    return pd.Series(_agreement(x, y))


def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    """Exact weighted Jaccard similarity of the texts' runs."""
    out = []
    for pair in zip(a, b):
        x, y = (regions_of(shingles(text, WORDS)) for text in pair)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / (len(x) + len(y) - both))
    return pd.Series(out, dtype=float)


def _sides(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the rows of a pair of blocks, and the places of the rows of each block."""
    signs = np.frombuffer(b"".join(rows["sign"]), np.uint8).reshape(len(rows), -1)
    block = rows["block"].to_numpy()
    return signs, np.flatnonzero(block == rows["left"].iloc[0]), np.flatnonzero(block == rows["right"].iloc[0])


def _promising(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of a pair of blocks whose signature is near that of a row of another class across the pair."""
    signs, first, second = _sides(rows)
    component, near = rows["component"].to_numpy(), np.zeros(len(rows), bool)
    for i in first:
        others = second[component[second] != component[i]]
        others = others[_agreement(signs[others], signs[i]) >= LIKELY]
        near[others] = True
        near[i] |= len(others) > 0
    return rows[near]


def _promising_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches come sorted by bucket and pair of blocks; a pair's rows are held until the next pair begins."""
    held = None
    for batch in itertools.chain(batches, [None]):
        rows = batch if held is None else held if batch is None else pd.concat([held, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        places = rows[["bucket", "left", "right"]].to_numpy()
        opens = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]).any(axis=1)])).tolist()
        ends = [*opens[1:], len(rows)] if batch is None else opens[1:]
        for start, end in zip(opens, ends):
            found = _promising(rows.iloc[start:end])
            if len(found):
                yield found
        held = rows.iloc[opens[-1] :]


def _join(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join the classes of two blocks of one bucket, or of one block with itself."""
    signs, first, second = _sides(rows)
    node, component = rows["node"].to_numpy(), rows["component"].to_numpy().copy()
    own = [regions_of(shingles(text, WORDS)) for text in rows["body"]]
    sizes = np.array([len(r) for r in own])
    regions = np.unique(np.concatenate(own), return_inverse=True)[1]
    starts, marks, found = np.cumsum(sizes) - sizes, np.zeros(len(regions), np.int64), []
    for i in first:
        others = second[component[second] != component[i]]
        others = others[_agreement(signs[others], signs[i]) >= LIKELY]
        if not len(others):
            continue
        mine = regions[starts[i] : starts[i] + sizes[i]]
        marks[mine] = 1
        both = np.add.reduceat(marks[regions], starts)[others]
        marks[mine] = 0
        for j in others[both / (sizes[others] + sizes[i] - both) >= SIMILARITY]:
            if component[j] != component[i]:
                found.append((node[i], node[j]))
                component[component == component[j]] = component[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _unmet(rows: DataFrame, leaders: DataFrame, found: DataFrame) -> DataFrame:
    """Where rows of different classes share a bucket and no leader of it: the pairs of blocks to compare.

    A row stands once in each pair (bucket, left, right) of its block. The bucket's largest class has blocks of its
    own, which are not compared with one another, so a large class costs no more than its size times the other rows.
    """
    rest = rows.join(leaders, "bucket").where("node != top and node != any").select("bucket", "node", "bytes")
    rest = rest.join(found, "node", "left").select("bucket", "node", "bytes", F.coalesce("component", "node").alias("component"))
    rest = saved(rest, "unmet-rows")
    classes = rest.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("mark")
    )
    buckets = classes.groupBy("bucket").agg(
        F.count("*").alias("classes"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.sum("mark").alias("mark"),
        F.max(F.struct("n", "component", "bytes")).alias("main"),
    )
    # Texts that share several buckets with the same others are compared in one of them.
    buckets = buckets.where("classes > 1").groupBy("n", "mark").agg(F.min(F.struct("bucket", "main", "bytes")).alias("b")).select("n", "b.*")
    blocks_of = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_BYTES))
    blocks = buckets.select(
        "bucket", F.col("main.component").alias("main"),
        blocks_of(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("small"),
        blocks_of(F.col("main.n"), F.col("main.bytes")).alias("large"),
    )
    spot = F.xxhash64("node", F.lit(1))
    block = F.when(F.col("component") == F.col("main"), F.col("small") + F.pmod(spot, "large")).otherwise(F.pmod(spot, "small"))
    placed = rest.join(blocks, "bucket").withColumn("block", block)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("small") + F.col("large") - 1)))
    placed = placed.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    return placed.where("left < small").select("bucket", "left", "right", "block", "node", "component")


def _classes(nodes: DataFrame) -> DataFrame:
    """(node, component) for the near-duplicates among `nodes` (node, bytes, sign, bands, body)."""
    rows = nodes.select("node", "bytes", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    rows = saved(rows.join(shared, "bucket"), "shared-buckets")
    weight = rows.groupBy("node").agg(F.sum("members").alias("weight"))
    leaders = rows.join(weight, "node").groupBy("bucket").agg(
        F.max(F.struct("weight", (-F.col("node")).alias("node"))).alias("top"),
        F.min(F.struct(F.xxhash64("bucket", "node").alias("order"), "node")).alias("any"),
    )
    leaders = saved(leaders.select("bucket", (-F.col("top.node")).alias("top"), F.col("any.node").alias("any")), "leaders")
    pairs = rows.join(leaders.select("bucket", F.explode(F.array("top", "any")).alias("leader")), "bucket").where("node != leader")
    pairs = pairs.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct()

    def beside(pairs: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    likely = beside(pairs, "sign").where(F.pandas_udf(_alike, "double")("sign_a", "sign_b") >= LIKELY).select("a", "b")
    links = beside(saved(likely, "likely-pairs"), "body").where(F.pandas_udf(_similar, "double")("body_a", "body_b") >= SIMILARITY)
    found = saved(components(links.select("a", "b")), "led-classes")

    place = ["bucket", "left", "right"]
    unmet = _unmet(rows, leaders, found).join(nodes.select("node", "sign"), "node")
    near = saved(unmet.repartition(*place).sortWithinPartitions(*place).mapInPandas(_promising_rows, unmet.schema), "promising-rows")
    more = near.join(nodes.select("node", "body"), "node").groupBy(*place).applyInPandas(_join, "a long, b long")
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def classify(docs: DataFrame, out: str, text: str = "text", key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of `docs` (all by default) and a struct column `out`: class_id and first.

    `class_id` is the smallest key among the near-duplicates of the row; `first` holds for exactly one row of
    each class, one with that key.
    """
    keep = docs.columns if keep is None else keep
    body = F.coalesce(F.col(text), F.lit(""))
    sign = F.pandas_udf(_sign, "sign binary, bands array<long>")
    # The text is stored once, as one of the kept columns if it is among them.
    texts = f"keep{keep.index(text)}" if text in keep else "body"
    signed = docs.select(
        *(F.col(f"`{c}`").alias(f"keep{i}") for i, c in enumerate(keep)), *([] if text in keep else [body.alias("body")]),
        F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.md5(body).alias("digest"),
        F.octet_length(body).cast("long").alias("bytes"), sign(body).alias("s"),
    )
    signed = saved(signed, "signed-texts")
    worded = signed.where("s.sign is not null")
    # Equal texts are one node, so a text copied a million times is compared once.
    equal = worded.groupBy("digest").agg(F.min("row").alias("node"))
    nodes = signed.join(equal.select(F.col("node").alias("row")), "row").select(F.col("row").alias("node"), "bytes", "s.*", F.col(texts).alias("body"))
    found = _classes(nodes)
    member = worded.select("row", "key", "digest").join(equal, "digest").join(found, "node", "left")
    member = saved(member.select("row", "key", F.coalesce("component", "node").alias("component")), "classes")
    # Null keys sort last here: a class has no key only if none of its rows has one.
    heads = member.groupBy("component").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row")).alias("head"))
    placed = member.join(heads, "component").select("row", F.col("head.key").alias("class_id"), (F.col("row") == F.col("head.row")).alias("first"))
    joined = signed.join(placed, "row", "left")
    first = F.coalesce("first", F.lit(True))
    class_id = F.when(F.col("first").isNull(), F.col("key")).otherwise(F.col("class_id"))
    return joined.select(*(F.col(f"keep{i}").alias(c) for i, c in enumerate(keep)), F.struct(class_id.alias("class_id"), first.alias("first")).alias(out))


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` with one row of each class of near-duplicates, the one with the smallest key."""
    out = fresh_name(docs, "near")
    return classify(docs, out, text, key).where(F.col(f"{out}.first")).drop(out)
