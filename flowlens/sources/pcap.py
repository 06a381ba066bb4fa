"""Classic packet-capture files to packet rows.

Files arrive as a binary-file listing (path, modification_time, length, content), for example from
``spark.read.format("binaryFile")``. Each file is decoded inside one task by ``mapInPandas``: one walk
finds the records, then the headers of a bounded chunk of records are read at once. Flows are grouped
only after decoding, so a conversation may continue across rotated files. Parallelism is one task per
file.

Format: a 24-byte global header whose magic gives the byte order, then records of a 16-byte header
(seconds, microseconds, captured length, original length) and the captured bytes. Frames are
Ethernet with at most one 802.1Q tag, carrying IPv4 or IPv6; other frames are skipped, as is a
last record cut short. A file that is not classic pcap is an error.
"""

from __future__ import annotations

import ipaddress
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.schema import PACKET_SCHEMA

# Classic pcap magic numbers with microsecond timestamps, as read little-endian.
MAGIC_LITTLE = 0xA1B2C3D4
MAGIC_BIG = 0xD4C3B2A1
ETH_IPV4 = 0x0800
ETH_IPV6 = 0x86DD
ETH_VLAN = 0x8100
LINKTYPE_ETHERNET = 1
FILE_STRIDE = 4294967296  # packet_id = file rank * 2**32 + record number
CHUNK_ROWS = 65536

AUDIT_SCHEMA = (
    "path string, byte_order string, snap_length bigint, records bigint, ip_packets bigint, "
    "skipped bigint, truncated boolean, first_ts_ms bigint, last_ts_ms bigint"
)


def _byte_order(content: bytes, path: str) -> str:
    if len(content) < 24:
        raise ValueError(f"{path}: not a classic pcap file (shorter than its header)")
    magic = struct.unpack("<I", content[:4])[0]
    if magic == MAGIC_LITTLE:
        return "<"
    if magic == MAGIC_BIG:
        return ">"
    raise ValueError(f"{path}: not a classic pcap file (magic {magic:#010x})")


def _record_starts(content: bytes, path: str) -> tuple[str, np.ndarray, bool]:
    """Byte order, the place of each complete record, and whether bytes of a cut one follow."""
    order = _byte_order(content, path)
    linktype = struct.unpack(order + "I", content[20:24])[0]
    if linktype != LINKTYPE_ETHERNET:
        raise ValueError(f"{path}: link type {linktype} is not Ethernet")
    captured = struct.Struct(order + "I").unpack_from
    starts, at, end = array("q"), 24, len(content)
    while at + 16 <= end:
        after = at + 16 + captured(content, at + 8)[0]
        if after > end:
            break
        starts.append(at)
        at = after
    return order, np.frombuffer(starts, np.int64), at < end


def _address_texts(data: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Dotted IPv4 or compressed lower-case IPv6 text at each place; each distinct address is written once."""
    raw = np.ascontiguousarray(data[places[:, None] + np.arange(width)]).view(f"V{width}").ravel()
    codes, distinct = pd.factorize(pd.Series(raw.tolist(), dtype=object))
    return np.array([str(ipaddress.ip_address(bytes(d))) for d in distinct], object)[codes]


def _decode_records(data: np.ndarray, starts: np.ndarray, order: str) -> tuple[np.ndarray, pd.DataFrame]:
    """Times (ms) of the records at `starts`, and their IP packets, indexed by the record's position."""
    head = np.ascontiguousarray(data[starts[:, None] + np.arange(16)]).view(order + "u4").astype(np.int64)
    ts_ms, captured, frame = head[:, 0] * 1000 + head[:, 1] // 1000, head[:, 2], starts + 16

    def number(offset, width: int) -> np.ndarray:
        """Big-endian number at `offset` of each frame; to be used only where the frame reaches that far."""
        value = np.zeros(len(frame), np.int64)
        for i in range(width):
            value = value << 8 | data[np.minimum(frame + offset + i, len(data) - 1)]
        return value

    tagged = number(12, 2) == ETH_VLAN
    kind = np.where(tagged, number(16, 2), number(12, 2))
    net = np.where(tagged, 18, 14)
    v4 = (kind == ETH_IPV4) & (captured >= net + 20)
    v6 = (kind == ETH_IPV6) & (captured >= net + 40)
    protocol = number(net + np.where(v4, 9, 6), 1)
    transport = net + np.where(v4, (number(net, 1) & 0x0F) * 4, 40)
    ports = np.isin(protocol, (6, 17)) & (captured >= transport + 4)
    flagged = (protocol == 6) & (captured >= transport + 14)
    src, dst = np.full(len(frame), None, object), np.full(len(frame), None, object)
    for own, first, width in ((v4, 12, 4), (v6, 8, 16)):
        if own.any():
            places = (frame + net + first)[own]
            src[own], dst[own] = _address_texts(data, places, width), _address_texts(data, places + width, width)
    packets = pd.DataFrame({
        "ts_ms": ts_ms,
        "src_ip": src,
        "src_port": np.where(ports, number(transport, 2), 0),
        "dst_ip": dst,
        "dst_port": np.where(ports, number(transport + 2, 2), 0),
        "protocol": protocol,
        "vlan_id": np.where(tagged, number(14, 2) & 0x0FFF, 0),
        "size": head[:, 3],
        "tcp_flags": np.where(flagged, number(transport + 13, 1), 0),
    })
    return ts_ms, packets[v4 | v6]


def decode_file(path: str, content: bytes, file_rank: int) -> Iterator[pd.DataFrame]:
    """Packets of one capture file, in chunks of at most CHUNK_ROWS rows."""
    order, starts, _ = _record_starts(content, path)
    data = np.frombuffer(content, np.uint8)
    for first in range(0, len(starts), CHUNK_ROWS):
        _, packets = _decode_records(data, starts[first : first + CHUNK_ROWS], order)
        packets.insert(0, "packet_id", file_rank * FILE_STRIDE + first + packets.index)
        yield packets


def audit_file(path: str, content: bytes) -> dict:
    """Byte order, snap length, record counts, skipped frames and a cut last record of one file."""
    order, starts, truncated = _record_starts(content, path)
    data = np.frombuffer(content, np.uint8)
    ip, times = 0, []
    for first in range(0, len(starts), CHUNK_ROWS):
        ts_ms, packets = _decode_records(data, starts[first : first + CHUNK_ROWS], order)
        ip += len(packets)
        times += [int(ts_ms.min()), int(ts_ms.max())]
    return {
        "path": path,
        "byte_order": "little" if order == "<" else "big",
        "snap_length": struct.unpack(order + "I", content[16:20])[0],
        "records": len(starts),
        "ip_packets": ip,
        "skipped": len(starts) - ip,
        "truncated": truncated,
        "first_ts_ms": min(times, default=None),
        "last_ts_ms": max(times, default=None),
    }


# The per-file rank table is broadcast while the listing has at most this many files.
BROADCAST_FILES = 1_000_000


def _ranked(files: DataFrame) -> DataFrame:
    """Attach each file's rank by ascending path. Only paths meet in the ranking window; file
    contents stay where the scan put them."""
    ranks = files.select("path").distinct().select(
        "path", (F.row_number().over(Window.orderBy("path")) - 1).cast("long").alias("file_rank")
    )
    if files.select("path").limit(BROADCAST_FILES + 1).count() <= BROADCAST_FILES:
        ranks = F.broadcast(ranks)
    return files.select("path", "content").join(ranks, "path")


def pcap_packets(files: DataFrame) -> DataFrame:
    """Decode a binary-file listing of captures into one row per IP packet."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, content, rank in zip(b["path"], b["content"], b["file_rank"]):
                yield from decode_file(path, bytes(content), int(rank))

    return _ranked(files).mapInPandas(run, PACKET_SCHEMA)


def pcap_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of capture files and decode them into packets."""
    return pcap_packets(spark.read.format("binaryFile").load(path))


def capture_audit(files: DataFrame) -> DataFrame:
    """One row per capture file with its byte order, record counts and truncation."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [audit_file(p, bytes(c)) for p, c in zip(b["path"], b["content"])]
            if out:
                yield pd.DataFrame(out)

    return files.select("path", "content").mapInPandas(run, AUDIT_SCHEMA)
