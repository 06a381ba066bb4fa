"""Ranked lexical search for a set of items, by pipelined term partitioning.

Documents are read once into an inverted index: per segment of documents, one posting list for each term that
some item asks for. A fixed-size bitmap of the asked terms keeps the others from being written; it may let a
few pass, which the join with the items' terms removes.

Terms belong to owners, rare terms to the first and frequent ones to the last. Bundles of items visit the owners
one after another. A bundle carries, per item, the scores of the documents found so far; an owner's postings meet it in a
cogroup by segment and add their whole-number contributions. As rare terms come first, bundles stay light on the way, and the
scores of the many documents that only share frequent words exist in the last stage alone, which keeps the best few.
A term in a third of all documents is spread over all segments, so no group holds its whole list.

Scores follow BM25 in whole numbers, see `weight_of` and `contributions`. Terms are told apart by 64-bit hashes.

Defined cases: null and empty texts have no terms and are never found; items without terms find nothing; equal scores are
ordered by document key; documents with a null key count in the statistics but cannot be named, so they are not
listed; repeated documents are listed one by one; an item given twice is answered once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.common import counted, saved, span_hashes, spans_of

TOP = 10
# Letters and digits; bytes over 127 belong to non-ASCII characters, which all count as letters.
TERM_BYTES = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
BITMAP_BITS = 22
SEGMENT_BYTES = 16 << 20
ITEMS_IN_BUNDLE = 256
# Segments that the copy of a bundle is sent to from one join key.
SEGMENTS_AT_ONCE = 1024
NO_KEY = 2**63 - 1
# Terms held by more than these shares of all documents go to the second and the third owner.
OWNER_SHARES = (0.002, 0.05)


def terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term of all texts, and the place of the text it stands in."""
    coded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" ".join(coded), np.uint8)
    starts, ends = spans_of(data, TERM_BYTES)
    stops = np.cumsum([len(c) + 1 for c in coded])
    return span_hashes(data, starts, ends), np.searchsorted(stops, starts, "right")


def _slot(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def weight_of(held: Column, documents: int) -> Column:
    """Whole-number weight of a term that `held` of the `documents` hold."""
    return F.floor(1000 * F.log((2 * F.lit(documents) + 2).cast("double") / (2 * held + 1))).cast("long")


def contributions(times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term of weight 1 adds to documents of so many terms that hold it so many `times`."""
    m = 10 + 90 * lengths * documents // total
    return 1_000_000_000 * times // (1000 * times + 8 * m)


def _in_segments(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Rows in key order, in pieces of about `size` characters."""
    for batch in batches:
        part_of = batch["text"].map(lambda t: len(t) if t else 0).cumsum() // size
        for _, part in batch.groupby(part_of.to_numpy()):
            yield part.sort_values("key", ignore_index=True)


def _index(asked: np.ndarray, size: int):
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per segment: a row with its documents' keys and lengths, then a posting list for each asked term."""
        task = TaskContext.get().partitionId() << 32
        for number, docs in enumerate(_in_segments(batches, size)):
            terms, doc = terms_of(docs["text"].tolist())
            lengths = np.bincount(doc, minlength=len(docs))
            yield pd.DataFrame({"segment": [task + number], "head": [True], "term": [0], "docs": [docs["key"].to_numpy("<i8").tobytes()], "counts": [lengths.astype("<i8").tobytes()], "held": [int((lengths > 0).sum())], "total": [len(terms)]})
            keep = asked[_slot(terms)]
            terms, doc = terms[keep], doc[keep]
            order = np.lexsort((doc, terms))
            terms, doc = terms[order], doc[order]
            # One entry for each document of a term, then one list for each term.
            entry = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1])])) if len(terms) else np.zeros(0, int)
            times = np.diff(np.append(entry, len(terms))).astype("<i4")
            terms, doc = terms[entry], doc[entry].astype("<i4")
            listed, held = counted(terms)
            stops = np.cumsum(held)
            yield pd.DataFrame({
                "segment": task + number, "head": False, "term": listed.view(np.int64),
                "docs": [doc[a:b].tobytes() for a, b in zip(stops - held, stops)], "counts": [times[a:b].tobytes() for a, b in zip(stops - held, stops)],
                "held": held, "total": 0,
            })

    return index


INDEX = "segment long, head boolean, term long, docs binary, counts binary, held long, total long"
BUNDLE = "bundle long, segment long, item long, terms array<long>, weights array<long>, docs binary, scores binary"


def _visit(documents: int, total: int, last: bool):
    """One owner's stage: add its postings to the scores that a bundle's items carry."""

    def visit(items: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        if not len(items) or not len(postings):
            return items.iloc[:0]
        head = postings["head"].to_numpy()
        keys, lengths = (np.frombuffer(postings[c][head].iloc[0], "<i8") for c in ("docs", "counts"))
        lists = {}
        for term, docs, times in zip(postings["term"][~head], postings["docs"][~head], postings["counts"][~head]):
            docs = np.frombuffer(docs, "<i4")
            lists[term] = docs, contributions(np.frombuffer(times, "<i4").astype(np.int64), lengths[docs], documents, total)
        carried, scored = [], []
        for terms, weights, docs, scores in zip(items["terms"], items["weights"], items["docs"], items["scores"]):
            sums = np.zeros(len(keys), np.int64)
            sums[np.frombuffer(docs, "<i4")] = np.frombuffer(scores, "<i8")
            for term, weight in zip(terms, weights):
                if term in lists:
                    held, added = lists[term]
                    sums[held] += weight * added
            found = np.flatnonzero(sums)
            if last:
                # Documents stand in key order, so a stable sort puts equal scores in that order too.
                found = found[keys[found] != NO_KEY]
                found = found[np.argsort(-sums[found], kind="stable")[:TOP]]
                carried.append(keys[found].tobytes())
            else:
                carried.append(found.astype("<i4").tobytes())
            scored.append(sums[found].tobytes())
        return items.assign(docs=carried, scores=scored)

    return visit


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        keys, scores = (np.frombuffer(b"".join(rows[c]), "<i8") for c in ("docs", "scores"))
        yield pd.DataFrame({"item": np.repeat(rows["item"].to_numpy(), rows["docs"].map(len) // 8), "doc_id": keys, "score": scores})


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The `TOP` best documents of each item: item_id, rank, doc_id and score. `key` is a whole-number column."""
    asked = items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).distinct()
    asked = asked.select(F.monotonically_increasing_id().alias("item"), "item_id", "text")

    @F.pandas_udf("array<long>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: counted(terms_of([t])[0])[0].view(np.int64))

    asked = saved(asked.withColumn("terms", terms("text")).drop("text"), "search-items")
    wanted = asked.select("item", F.explode("terms").alias("term"))
    # The bitmap has a fixed size, however many terms are asked for.
    slots = wanted.select(F.shiftrightunsigned("term", 64 - BITMAP_BITS).cast("int").alias("slot")).distinct()
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[slots.toPandas()["slot"].to_numpy(np.int64)] = True

    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    index = saved(texts.mapInPandas(_index(bitmap, SEGMENT_BYTES), INDEX), "term-index")
    heads, lists = index.where("head"), index.where("not head")
    seen = heads.agg(F.count("*").alias("segments"), F.coalesce(F.sum("held"), F.lit(0)).alias("documents"), F.coalesce(F.sum("total"), F.lit(0)).alias("total")).first()

    # Weight and owner of each term; terms that only share a slot of the bitmap with an asked one are left out.
    held = lists.groupBy("term").agg(F.sum("held").alias("held")).join(wanted.select("term").distinct(), "term")
    owner = sum((F.col("held") > s * F.lit(seen["documents"])).cast("int") for s in OWNER_SHARES)
    held = saved(held.select("term", weight_of(F.col("held"), seen["documents"]).alias("weight"), owner.alias("owner")), "term-weights")
    weighted = wanted.join(held, "term").groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("t"))
    bundles = max(1, math.ceil(asked.count() / ITEMS_IN_BUNDLE))
    weighted = weighted.select("item", F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"), F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))

    def to_bundles(df: DataFrame) -> DataFrame:
        return df.withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))))

    # Every bundle starts its way once for each segment.
    lanes = math.ceil(max(seen["segments"], 1) / SEGMENTS_AT_ONCE)
    lane = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))
    starts = to_bundles(heads.select("segment")).withColumn("lane", F.pmod(F.xxhash64("segment"), F.lit(lanes)))
    empty = F.lit(b"")
    carried = starts.join(weighted.withColumn("lane", lane), ["bundle", "lane"]).select(
        "bundle", "segment", "item", "terms", "weights", empty.alias("docs"), empty.alias("scores")
    )
    owned = lists.join(held.select("term", "owner"), "term").select(*index.columns, "owner")
    for stage in range(len(OWNER_SHARES) + 1):
        postings = to_bundles(heads.unionByName(owned.where(F.col("owner") == stage).drop("owner")))
        visit = _visit(seen["documents"], seen["total"], last=stage == len(OWNER_SHARES))
        cell = ["bundle", "segment"]
        carried = carried.groupBy(*cell).cogroup(postings.toDF(*postings.columns).groupBy(*cell)).applyInPandas(visit, BUNDLE)

    best = carried.select("item", "docs", "scores").mapInPandas(_unpack, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return best.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
