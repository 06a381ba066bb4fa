"""Token-id shards with keyed access.

A shard is one row of a Parquet table: the raw little-endian ids of consecutive documents in key
order, and a minimal perfect hash index from document key to the ids' place in the shard. The index
stores a 32-bit fingerprint per key, so a key that is not in the shard is refused but for one in
four thousand million.

Defined cases: a null text has no ids but the end id; documents without a key come first and are
read by scans only; rows that repeat a key are stored one after another and a lookup returns all of
them; an empty table gives no shards.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.common import mix64

SHARD_IDS = 4_000_000
"""A shard is closed once it holds this many ids, which bounds the memory that writing and reading take."""
_CACHED_WORDS = 1_000_000
_FINGERPRINT_SEED = np.uint64(0x9E3779B97F4A7C15)

_SHARD_SCHEMA = (
    "part int, seq int, n_docs long, n_ids long, width int, first_key long, last_key long, n_keyless long, "
    "ids binary, lengths binary, keys binary, level_bits binary, level_sizes array<long>, fingerprints binary, entries binary"
)
_READ_SCHEMA = "key long, part int, seq int, offset long, n_ids long, ids_crc32 long"


class WordEncoder:
    """Encodes texts piece by piece between spaces, remembering the ids of pieces seen before.

    This equals encoding the whole text for tokenizers whose tokens never span a space, which is
    checked on construction.
    """

    # A run of Latin letters with closing marks: two tokens' worth of text at most, without contractions.
    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|]*)")
    _PROBE = "The Straße, été;  naïve\tword:\nÜber it's 42 don't [x] ÉTÉ! Ñandú... | |, thereof?! \n\n end."

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.width = 2 if self._tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self._code = "H" if self.width == 2 else "I"
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        whole = self._library(self._PROBE)
        pieces = self._PROBE.split(" ")
        self._known: dict[str, bytes] = {}
        self._by_piece = b"".join(map(self._library, pieces)) == whole
        self._by_model = self._by_piece and b"".join(map(self._piece, pieces)) == whole

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def _library(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        plain = self._PLAIN.fullmatch(piece)
        if not plain:
            return self._library(piece)
        if plain[2]:
            # The word alone may be known, and is worth knowing.
            word = self._known.get(plain[1]) or self._known.setdefault(plain[1], self._piece(plain[1]))
            return word + self._pack([t.id for t in self._model.tokenize(plain[2])])
        return self._pack([t.id for t in self._model.tokenize(plain[1].lower().translate(self._letters))])

    def encode(self, text: str) -> bytes:
        """The ids of `text` as packed little-endian integers of `width` bytes."""
        if not self._by_piece:
            return self._library(text)
        known, pieces = self._known, text.split(" ")
        try:
            return b"".join([known[p] for p in pieces])
        except KeyError:
            pass
        if len(known) > _CACHED_WORDS:
            known.clear()
        encode = self._piece if self._by_model else self._library
        out = []
        for p in pieces:
            ids = known.get(p)
            if ids is None:
                ids = encode(p)
                if len(p) <= 64:
                    known[p] = ids
            out.append(ids)
        return b"".join(out)


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that its tasks share the words they know."""
    return WordEncoder(path)


def _level_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64) + np.uint64((level + 1) * int(_FINGERPRINT_SEED) % (1 << 64))) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys.view(np.uint64) ^ _FINGERPRINT_SEED) >> np.uint64(32)).astype("<u4")


class KeyIndex:
    """A minimal perfect hash of distinct 64-bit keys to the numbers 0 to n-1.

    Each level hashes the keys left over by the level before into twice as many bits; a key that has
    a bit to itself is settled there, and its number is the count of set bits before it.
    """

    def __init__(self, bits: np.ndarray, sizes: list[int], fingerprints: np.ndarray):
        self.bits, self.sizes, self.fingerprints = bits, [int(s) for s in sizes], fingerprints
        self._rank = np.cumsum(bits, dtype=np.int64) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        left, bits, sizes = keys, [np.zeros(0, bool)], []
        while len(left):
            size = 2 * len(left)
            slots = _level_slots(left, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            bits.append(alone)
            sizes.append(size)
            left = left[~alone[slots]]
        index = cls(np.concatenate(bits), sizes, np.zeros(len(keys), "<u4"))
        index.fingerprints[index._numbers(keys)] = _fingerprints(keys)
        return index

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out, start = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            at = start + _level_slots(keys, level, size)
            settled = (out < 0) & self.bits[at]
            out[settled] = self._rank[at[settled]]
            start += size
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 where its fingerprint is not the stored one."""
        out = self._numbers(keys)
        if len(self.fingerprints):
            out[(out >= 0) & (self.fingerprints[out] != _fingerprints(keys))] = -1
        return out


def _shard(part: int, seq: int, width: int, keys: list[int | None], ids: list[bytes]) -> dict:
    keyless = sum(k is None for k in keys)
    own = np.array(keys[keyless:], np.int64)
    distinct, first, copies = np.unique(own, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    entries = np.zeros((len(distinct), 2), "<u4")
    entries[index.find(distinct)] = np.stack([first + keyless, copies], axis=1)
    lengths = np.array([len(x) // width for x in ids], "<u4")
    return {
        "part": part, "seq": seq, "n_docs": len(keys), "n_ids": int(lengths.sum(dtype=np.int64)), "width": width,
        "first_key": int(own[0]) if len(own) else None, "last_key": int(own[-1]) if len(own) else None, "n_keyless": keyless,
        "ids": b"".join(ids), "lengths": lengths.tobytes(), "keys": own.astype("<i8").tobytes(),
        "level_bits": np.packbits(index.bits).tobytes(), "level_sizes": index.sizes,
        "fingerprints": index.fingerprints.tobytes(), "entries": entries.tobytes(),
    }


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append `end_id`, and write the ids to shards at `path` in ascending key order."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        end = encoder._pack([end_id])
        part, seq, held, keys, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for k, t in zip(batch["key"], batch["text"]):
                keys.append(None if k is None else int(k))
                ids.append(encoder.encode(t) + end)
                held += len(ids[-1])
                if held >= SHARD_IDS * encoder.width:
                    yield pd.DataFrame([_shard(part, seq, encoder.width, keys, ids)])
                    seq, held, keys, ids = seq + 1, 0, [], []
        if keys:
            yield pd.DataFrame([_shard(part, seq, encoder.width, keys, ids)])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    # As text, keys keep nulls apart from numbers on their way through pandas.
    ordered.select(F.col("key").cast("string").alias("key"), "text").mapInPandas(encode, _SHARD_SCHEMA).write.parquet(path)


def _open(row) -> tuple[KeyIndex, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's index, entries, id counts and the place of each document's first id."""
    sizes = list(row.level_sizes)
    bits = np.unpackbits(np.frombuffer(row.level_bits, np.uint8), count=int(sum(sizes))).astype(bool)
    index = KeyIndex(bits, sizes, np.frombuffer(row.fingerprints, "<u4"))
    lengths = np.frombuffer(row.lengths, "<u4").astype(np.int64)
    return index, np.frombuffer(row.entries, "<u4").reshape(-1, 2).astype(np.int64), lengths, np.cumsum(lengths) - lengths


def _ids(row, offset: int, count: int) -> np.ndarray:
    return np.frombuffer(row.ids, f"<u{row.width}", count=count, offset=offset * row.width).astype("<u4")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: key, `start` (ids of all documents before it), n_ids and the ids' CRC-32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers, fetched through the index.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                index, entries, lengths, offsets = _open(row)
                distinct = np.unique(np.frombuffer(row.keys, "<i8"))
                spans = entries[index.find(distinct)]
                numbers = [range(row.n_keyless), *(range(a, a + n) for a, n in spans)]
                keys = [None] * row.n_keyless + np.repeat(distinct, spans[:, 1]).tolist()
                at = np.array([i for r in numbers for i in r], np.int64)
                yield pd.DataFrame({
                    "key": pd.array(keys, "Int64"), "part": row.part, "seq": row.seq, "offset": offsets[at], "n_ids": lengths[at],
                    "ids_crc32": [zlib.crc32(_ids(row, offsets[i], lengths[i]).tobytes()) for i in at],
                })

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "seq", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    read_back = shards.mapInPandas(read, _READ_SCHEMA).join(starts, ["part", "seq"])
    return read_back.select("key", (F.col("before") + F.col("offset")).alias("start"), "n_ids", "ids_crc32")


def lookup(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The ids of the documents with these keys: (key, ids), one row per stored document.

    Only shards whose key range holds a wanted key are read.
    """
    wanted = np.unique(np.array(keys, np.int64))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                index, entries, lengths, offsets = _open(row)
                numbers = index.find(wanted)
                found = [
                    (int(k), _ids(row, offsets[i], lengths[i]).tolist())
                    for k, n in zip(wanted[numbers >= 0], numbers[numbers >= 0])
                    for i in range(entries[n, 0], entries[n].sum())
                ]
                yield pd.DataFrame(found, columns=["key", "ids"])

    holds = F.exists(F.array(*map(F.lit, wanted.tolist())), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    return (shards.where(holds) if len(wanted) else shards.limit(0)).mapInPandas(find, "key long, ids array<long>")
