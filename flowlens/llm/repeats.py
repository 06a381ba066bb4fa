"""Remove every long string that already stood earlier in the corpus, keeping its first copy.

A byte goes if a string of `LENGTH` bytes that covers it also starts at an earlier place. In suffix
order, with ties by place, that is where the longest previous factor reaches `LENGTH`: the previous
smaller place of a repeated string is then its neighbour. Sorting every suffix of a corpus would move
each byte a hundred times, so the sort is cut down to suffixes that can repeat at all:

1. Each string of `LENGTH` bytes has an anchor, the run of `GRAM` bytes in it with the least hash.
   Equal strings have equal anchors, so an anchor that occurs once settles all its strings.
2. The strings of one anchor cover one stretch of text. Where the whole stretch stood earlier, it goes.
3. What is left are first copies of stretches whose anchor also stands in another stretch, mostly the
   edges of copied passages. Their suffixes are sorted, an anchor's together in one task. An anchor with
   more than `WIDE` stretches has its strings matched by hash instead, which no task needs to hold.

Defined cases: a null text counts as empty; texts shorter than `LENGTH` bytes stay whole; rows without
a key come first, and rows that repeat a key follow one another by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import SpanHasher, mix64, saved

LENGTH = 100
GRAM = 32
WIDE = 4096
_OWNED = LENGTH - GRAM + 1
_SORTED_ROWS = 1000
_STRETCHES = "anchor array<long>, stretch array<long>, start array<int>, extra array<int>"
_PIECES = "array<struct<anchor:long,start:int,body:binary>>"


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, hash of the whole stretch, first string's start and number of further strings, by anchor."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32))
    spans = SpanHasher(data)
    grams = spans.windows(GRAM)
    # The least of each `_OWNED` neighbours, by doubling; equal hashes are told apart by place, first wins.
    least, width = np.arange(len(grams)), 1
    while width < _OWNED:
        step = min(width, _OWNED - width)
        left, right = least[:-step], least[step:]
        least = np.where(grams[right] < grams[left], right, left)
        width += step
    opens = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    closes = np.append(opens[1:], len(least)) - 1
    at = least[opens]
    whole = mix64(spans(opens, closes + LENGTH) + (at - opens).astype(np.uint64) * np.uint64(1 << 20) + (closes - opens).astype(np.uint64))
    return grams[at].view(np.int64), whole.view(np.int64), opens.astype(np.int32), (closes - opens).astype(np.int32)


def _stretches(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([stretches(_bytes(t)) for t in texts], columns=["anchor", "stretch", "start", "extra"])


def _pack(texts: pd.Series) -> pd.Series:
    packer = zstandard.ZstdCompressor(level=3)
    return texts.map(lambda t: packer.compress(t.encode("utf-8", "surrogatepass")))


def _cut(packed: pd.Series, spots: pd.Series) -> pd.Series:
    """The bytes of each wanted stretch, or the hash of each of its strings where its anchor is wide."""
    reader, out = zstandard.ZstdDecompressor(), []
    for body, wanted in zip(packed, spots):
        body = reader.decompress(body)
        found, wide = [], None
        for spot in wanted:
            start, extra = spot["start"], spot["extra"]
            if not spot["wide"]:
                found.append({"anchor": spot["anchor"], "start": start, "body": body[start : start + extra + LENGTH]})
                continue
            wide = SpanHasher(np.frombuffer(body, np.uint8)) if wide is None else wide
            starts = np.arange(start, start + extra + 1)
            hashes = wide(starts, starts + LENGTH).view(np.int64).tolist()
            found += [{"anchor": h, "start": s, "body": None} for h, s in zip(hashes, starts.tolist())]
        out.append(found)
    return pd.Series(out)


def repeated(bodies: list[bytes], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """(doc, start) of every string of `LENGTH` bytes in `bodies` whose previous factor is as long.

    `doc` and `start` say where each body stands.
    """
    sizes = np.array([len(b) for b in bodies])
    counts = sizes - LENGTH + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    doc, start = np.repeat(doc, counts), np.repeat(start, counts) + within
    by_place = np.lexsort((start, doc))
    text = np.frombuffer(b"".join(bodies), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[places[by_place]]
    suffixes = np.ascontiguousarray(suffixes).view(f"S{LENGTH}").ravel()
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    reaches = np.concatenate([[False], suffixes[1:] == suffixes[:-1]])
    hits = by_place[order[reaches]]
    return np.stack([doc[hits], start[hits]], axis=1)


def _sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches come sorted by anchor; an anchor's rows are held until the next anchor begins."""

    def solve(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        # About `_SORTED_ROWS` rows at a time, never part of an anchor: every suffix takes LENGTH bytes of memory.
        anchors, at = rows["anchor"].to_numpy(), 0
        while at < len(rows):
            end = int(np.searchsorted(anchors, anchors[min(at + _SORTED_ROWS, len(rows)) - 1], side="right"))
            part, at = rows.iloc[at:end], end
            hits = repeated(part["body"].tolist(), part["doc"].to_numpy(np.int64), part["start"].to_numpy(np.int64))
            yield pd.DataFrame({"doc": hits[:, 0], "start": hits[:, 1], "extra": 0})

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        anchors = held["anchor"].to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if cut:
            yield from solve(held.iloc[:cut])
            held = held.iloc[cut:]
    if held is not None and len(held):
        yield from solve(held)


def _remove(packed: pd.Series, spans: pd.Series) -> pd.DataFrame:
    reader, out = zstandard.ZstdDecompressor(), []
    for body, found in zip(packed, spans):
        body, kept, at, runs = reader.decompress(body), [], 0, 0
        end = -1
        for span in sorted((s["start"], s["start"] + s["extra"] + LENGTH) for s in (found if found is not None else [])):
            if span[0] > end:
                kept.append(body[at : span[0]])
                runs += 1
            end = max(end, span[1])
            at = end
        text = b"".join([*kept, body[at:]])
        out.append((len(body), len(body) - len(text), runs, hashlib.sha256(text).hexdigest(), text))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _ordered(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc, key, text) with `doc` rising by key; the key itself where it tells rows apart."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keys = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1 or key is null")
    if keys.isEmpty():
        return rows.withColumn("doc", F.col("key"))
    ranged = rows.repartitionByRange("key", "text").sortWithinPartitions("key", "text")
    return saved(ranged.withColumn("doc", F.monotonically_increasing_id()), "ordered-documents")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and `kept`, the bytes left."""
    rows = _ordered(docs, key, text)
    cut = F.pandas_udf(_stretches, _STRETCHES)
    found = rows.select("doc", cut("text").alias("s"))
    found = found.select("doc", F.explode(F.arrays_zip("s.anchor", "s.stretch", "s.start", "s.extra")).alias("s")).select("doc", "s.*")
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = saved(found.join(again, "anchor", "left_semi"), "repeated-anchors")

    firsts = saved(found.groupBy("anchor", "stretch").agg(F.min(F.struct("doc", "start", "extra")).alias("first")), "first-stretches")
    copies = found.join(firsts, ["anchor", "stretch"]).where("doc != first.doc or start != first.start").select("doc", "start", "extra")

    several = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    spots = firsts.join(several, "anchor").select("first.*", F.struct("anchor", "first.start", "first.extra", (F.col("n") > WIDE).alias("wide")).alias("spot"))
    spots = spots.groupBy("doc").agg(F.collect_list("spot").alias("spots"))
    packed = rows.select("doc", F.pandas_udf(_pack, "binary")("text").alias("packed"))
    pieces = packed.join(spots, "doc").select("doc", F.explode(F.pandas_udf(_cut, _PIECES)("packed", "spots")).alias("p")).select("doc", "p.*")
    pieces = saved(pieces, "edge-stretches")
    edges = pieces.where("body is not null").repartition("anchor").sortWithinPartitions("anchor")
    edges = edges.mapInPandas(_sort_suffixes, "doc long, start int, extra int")
    strings = pieces.where("body is null").select("anchor", "doc", "start")
    earliest = strings.groupBy("anchor").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first")).where("n > 1")
    wide = strings.join(earliest, "anchor").where("doc != first.doc or start != first.start").select("doc", "start", F.lit(0).alias("extra"))

    spans = copies.union(edges).union(wide).groupBy("doc").agg(F.collect_list(F.struct("start", "extra")).alias("spans"))
    whole = rows.select("doc", "key", F.pandas_udf(_pack, "binary")("text").alias("packed")).join(spans, "doc", "left")
    remove = F.pandas_udf(_remove, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return whole.select(F.col("key").alias(key), remove("packed", "spans").alias("r")).select(key, "r.*")
