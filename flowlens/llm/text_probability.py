"""How probable texts are under language models learnt from part of a corpus.

Two models are counted over all learning texts:

* words: each token's share, with one added to every count;
* bytes: prediction by partial matching. A byte is predicted from the `ORDER` bytes before it; where that
  context never had this byte, the model escapes to the context without its first byte, and so on. An escape
  is as probable as the number of different bytes seen in a context suggests, and bytes that a longer context
  has already offered are excluded from shorter ones.

The trie of contexts is a table of (context, byte) runs with their counts. It is never held whole: a branch, the runs
whose context ends in the same two bytes, is scored in one task, as the contexts of a branch only fall back on each other
and on pairs of bytes, of which there are 65,536 at most. What documents need of both models is found per chunk of
documents: a chunk asks once for each distinct word and run, and the answers meet its texts again.

Words and runs are known by 64-bit keys; words by their hash. A byte that never occurs in UTF-8 marks both ends of
a text, so the probabilities of all texts add up to one.

Defined cases: null and empty texts have one token, the end; repeated rows count one by one; without learning
texts every token and byte is equally probable; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import counted, saved, span_hashes, spans_of

ORDER = 4
_EDGE = b"\xff" * ORDER
WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 and b != 255 for b in range(256)])
# Rows of a chunk; texts from LONG_BYTES on are chunks of their own.
CHUNK_BITS = 12
LONG_BYTES = 1 << 16
_WINDOW = 1 << 20
_SYMBOL = np.uint64(8 * ORDER)


class Texts:
    """Lower-cased texts in one array, with edge bytes around each."""

    def __init__(self, texts: list[str | None]):
        coded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
        self.data = np.frombuffer(_EDGE + b"".join(c + _EDGE for c in coded), np.uint8)
        sizes = np.array([len(c) for c in coded], np.int64)
        self.ends = np.cumsum(sizes + ORDER)  # of each text; the byte there is its end mark
        self.starts = self.ends - sizes

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Key of each word and the place of the text it stands in."""
        starts, ends = spans_of(self.data, WORD_BYTES)
        return span_hashes(self.data, starts, ends), np.searchsorted(self.ends, starts, "right")

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Keys of runs of ORDER + 1 bytes, a window at a time, with their number from each text and the texts' places.

        The last byte of a run is the predicted one. In a key, earlier bytes take lower bits.
        """
        padded = self.data.tobytes() + bytes(8)
        # Stretches of runs alternate: those of a text, then those that predict edge bytes after its end mark.
        bounds = np.stack([self.starts, self.ends + 1], axis=1).ravel() - ORDER
        for at in range(0, len(self.data) - ORDER, _WINDOW):
            n = min(_WINDOW, len(self.data) - ORDER - at)
            keys = np.ndarray((n,), "<u8", padded, at, (1,)) & np.uint64((1 << 8 * (ORDER + 1)) - 1)
            first = np.searchsorted(bounds, at, "right") - 1
            sizes = np.diff(np.concatenate([[at], bounds[first + 1 : np.searchsorted(bounds, at + n)], [at + n]]))
            stretch = first + np.arange(len(sizes))
            own = stretch % 2 == 0
            if own.any():
                yield keys[np.repeat(own, sizes)], sizes[own], stretch[own] // 2


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their numbers."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _tallies(texts: Texts) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Distinct words and runs with their counts."""
    parts = [counted(np.zeros(0, np.uint64)), *(counted(keys) for keys, _, _ in texts.runs())]
    return counted(texts.words()[0]), _summed(*(np.concatenate(side) for side in zip(*parts)))


def log_probabilities(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each run's last byte after the others.

    `runs` are distinct keys of one branch, with all that were learnt (count over 0); `pairs[a, b]` counts byte b after a.
    """
    symbol = (runs >> _SYMBOL).astype(np.int64)
    result, searching = np.zeros(len(runs)), np.ones(len(runs), bool)

    def offer(seen, total, symbols):
        """Let a context predict the bytes still searched for: counts of the byte, of all bytes and of different ones."""
        nonlocal searching
        with np.errstate(divide="ignore", invalid="ignore"):
            found, missed = np.log10(seen / (total + symbols)), np.log10(symbols / (total + symbols))
        hit = searching & (seen > 0)
        result[hit] += found[hit]
        searching = searching & ~hit
        # A context that offers nothing new is passed over.
        escape = searching & (symbols > 0)
        result[escape] += missed[escape]

    levels = []
    for order in range(ORDER, 1, -1):
        _, first, pair = np.unique(runs >> np.uint64(8 * (ORDER - order)), return_index=True, return_inverse=True)
        seen = np.bincount(pair, counts)
        context = (runs[first] >> np.uint64(8 * (ORDER - order))) & np.uint64((1 << 8 * order) - 1)
        context = np.unique(context, return_inverse=True)[1]
        levels.append((first, pair, seen, context))

    def over(level, values: np.ndarray) -> np.ndarray:
        """Per run, the sum of `values` (per run) over the different bytes seen in its context."""
        first, pair, seen, context = level
        return np.bincount(context, np.where(seen > 0, values[first], 0))[context][pair]

    last = int(runs[0] >> np.uint64(8 * (ORDER - 1)) & np.uint64(255))
    followers, every = pairs[last].astype(float), pairs.sum(axis=0).astype(float)
    longer, offered = None, 0.0
    for level in levels:
        seen = level[2][level[1]]
        total, symbols = over(level, seen), over(level, np.ones(len(runs)))
        offer(seen, total - (over(longer, seen) if longer else 0), symbols - offered)
        longer, offered = level, symbols
    seen = followers[symbol]
    offer(seen, followers.sum() - over(longer, seen), (followers > 0).sum() - offered)
    offer(every[symbol], np.full(len(runs), every[followers == 0].sum()), np.full(len(runs), (every[followers == 0] > 0).sum()))
    result[searching] -= math.log10(256 - (every > 0).sum()) if searching.any() else 0
    return result


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte: the lowest bytes of all, then the next ones. Ordered keys and small counts compress well so."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(packed: Iterable[bytes], kind: str) -> np.ndarray:
    """The numbers of all packed pieces, one piece after the other."""
    pieces = [np.frombuffer(p, np.uint8).reshape(8, -1).T for p in packed]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, 8), np.uint8), *pieces])).view(kind).ravel()


TALLY = "part long, chunk long, word boolean, keys binary, counts binary"


def _tally(parts: int):
    def packed(chunk: int, word: bool, keys: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        """A chunk's keys, dealt to parts by their value."""
        part = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        keys, n = keys[order].astype("<u8"), n[order].astype("<i8")
        own, held = np.unique(part, return_counts=True)
        spans = [slice(b - h, b) for b, h in zip(np.cumsum(held), held)]
        return pd.DataFrame({"part": own.astype(np.int64), "chunk": chunk, "word": word, "keys": [_packed(keys[s]) for s in spans], "counts": [_packed(n[s]) for s in spans]})

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, docs in batch.groupby("chunk"):
                learn = docs["learn"].to_numpy()
                learnt, others = (_tallies(Texts(docs["text"][own].tolist())) for own in (learn, ~learn))
                for word, own, other in zip((True, False), learnt, others):
                    keys, n = _summed(np.concatenate([own[0], other[0]]), np.concatenate([own[1], np.zeros(len(other[1]), np.int64)]))
                    yield packed(chunk, word, keys, n)

    return tally


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts over all chunks of the keys of one part."""
    keys, n = _summed(_numbers(rows["keys"], "<u8"), _numbers(rows["counts"], "<i8"))
    return pd.DataFrame({"part": rows["part"].iloc[0], "word": rows["word"].iloc[0], "key": keys.view(np.int64), "n": n})


def _branch(pairs: np.ndarray) -> Callable:
    def branch(runs: pd.DataFrame) -> pd.DataFrame:
        values = log_probabilities(runs["key"].to_numpy().view(np.uint64), runs["n"].to_numpy(float), pairs)
        return runs[["part", "word", "key"]].assign(value=values)

    return branch


def _answer(asked: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
    """The values of the keys that each chunk asked for."""
    values = values.assign(key=values["key"].to_numpy().view(np.uint64)).sort_values("key")
    known, value = values["key"].to_numpy(), values["value"].to_numpy("<f8")
    found = [_packed(value[np.searchsorted(known, _numbers([k], "<u8"))]) for k in asked["keys"]]
    return asked[["chunk", "word", "keys"]].assign(found=found)


class _Values:
    """Values by key; all keys that are looked up are there."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(8, (8 * len(keys)).bit_length()))
        self.places = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.places[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = self.places[self._slot(keys)]
        # Where two keys share a slot, the first one is searched for.
        other = np.flatnonzero(self.keys[place] != keys)
        place[other] = np.searchsorted(self.keys, keys[other])
        return self.values[place]


SCORES = "row long, n_tokens long, n_known long, base_score double, score double"


def _score(tokens: int, distinct: int, ends: int) -> Callable:
    spread = tokens + distinct + 1

    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts, word = Texts(docs["text"].tolist()), answers["word"].to_numpy()
        counts, probabilities = (_Values(_numbers(a["keys"], "<u8"), _numbers(a["found"], "<f8")) for a in (answers[word], answers[~word]))
        keys, doc = texts.words()
        held = counts(keys) if len(keys) else np.zeros(0)
        base = np.bincount(doc, np.log10((held + 1) / spread), len(docs)) + math.log10((ends + 1) / spread)
        total = np.zeros(len(docs))
        for keys, sizes, places in texts.runs():
            total[places] += np.add.reduceat(probabilities(keys), np.cumsum(sizes) - sizes)
        return pd.DataFrame({
            "row": docs["row"], "n_tokens": np.bincount(doc, minlength=len(docs)) + 1,
            "n_known": np.bincount(doc, held > 0, len(docs)).astype(np.int64) + (ends > 0), "base_score": base, "score": total,
        })

    return score


def score(docs: DataFrame, learn: Column, out: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with a struct `out`: tokens, those known, tokens learnt from, and log10 probabilities by words and by bytes.

    `learn` says which rows the models learn from; `keep` lists the columns to carry along, all by default.
    """
    kept = F.struct(*[F.col(c) for c in (docs.columns if keep is None else keep)]).alias("kept")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"), kept)
    rows = saved(rows, "scored-texts")
    long = F.coalesce(F.octet_length("text") >= LONG_BYTES, F.lit(False))
    chunk = F.when(long, F.col("row") * 2 + 1).otherwise(F.shiftright("row", CHUNK_BITS) * 2)
    texts = rows.select("row", "learn", "text", chunk.alias("chunk"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("learn").alias("ends")).first()
    parts = max(1, math.ceil(size["rows"] / (1 << CHUNK_BITS)))

    asked = saved(texts.mapInPandas(_tally(parts), TALLY), "chunk-tallies")
    merged = saved(asked.groupBy("part", "word").applyInPandas(_merge, "part long, word boolean, key long, n long"), "corpus-tallies")
    seen = merged.where("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, distinct = seen["tokens"] + size["ends"], seen["distinct"] + (size["ends"] > 0)

    runs = merged.where("not word")
    # Pairs of bytes: 65,536 at most.
    pair = F.shiftrightunsigned("key", 8 * (ORDER - 1)).bitwiseAND(F.lit(0xFFFF))
    counts = runs.groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(1 << 16, np.int64)
    pairs[counts["pair"].to_numpy(np.int64)] = counts["n"]
    branch = F.shiftrightunsigned("key", 8 * (ORDER - 2)).bitwiseAND(F.lit(0xFFFF))
    values = "part long, word boolean, key long, value double"
    scored = runs.groupBy(branch).applyInPandas(_branch(pairs.reshape(256, 256).T), values)
    values = merged.where("word").select("part", "word", "key", F.col("n").cast("double").alias("value")).unionByName(scored)
    answers = asked.drop("counts").groupBy("part", "word").cogroup(values.groupBy("part", "word")).applyInPandas(_answer, "chunk long, word boolean, keys binary, found binary")
    found = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_score(tokens, distinct, size["ends"]), SCORES)
    result = F.struct("n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
    return rows.select("row", "kept").join(found, "row").select("kept.*", result.alias(out))
