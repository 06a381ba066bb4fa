"""Capture decoding over files built byte by byte."""

import datetime as dt
import struct

import pytest

from flowlens.operators import flows
from flowlens.sources import pcap

MAC = b"\x00\x11\x22\x33\x44\x55" * 2


def ipv4_tcp(src, dst, sport, dport, flags, vlan=None, payload=0):
    ip = bytes([0x45, 0, 0, 40 + payload, 0, 0, 0, 0, 64, 6, 0, 0]) + bytes(src) + bytes(dst)
    tcp = struct.pack(">HHIIBBHHH", sport, dport, 0, 0, 0x50, flags, 0, 0, 0)
    eth = MAC + (struct.pack(">HH", 0x8100, vlan) if vlan is not None else b"") + struct.pack(">H", 0x0800)
    return eth + ip + tcp + b"\x00" * payload


def ipv6_udp(src, dst, sport, dport):
    ip = struct.pack(">IHBB", 6 << 28, 8, 17, 64) + bytes(src) + bytes(dst)
    return MAC + struct.pack(">H", 0x86DD) + ip + struct.pack(">HHHH", sport, dport, 8, 0)


def arp():
    return MAC + struct.pack(">H", 0x0806) + b"\x00" * 28


def capture(order, records, snap=65535, cut_tail=False):
    out = struct.pack(order + "IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, snap, 1)
    for sec, usec, frame, orig in records:
        out += struct.pack(order + "IIII", sec, usec, len(frame), orig) + frame
    if cut_tail:
        out += struct.pack(order + "IIII", 1, 0, 100, 100) + b"\x00" * 10
    return out


A, B = [10, 0, 0, 1], [172, 16, 0, 9]
V6A = [0xFD, 0] + [0] * 13 + [1]
V6B = [0x20, 0x01, 0x0D, 0xB8] + [0] * 11 + [0x0B]


def files(spark):
    f0 = capture(
        "<",
        [
            (100, 1500, ipv4_tcp(A, B, 40000, 443, 2), 60),
            (100, 2999, ipv4_tcp(B, A, 443, 40000, 18, vlan=None), 60),
            (101, 0, arp(), 42),
            (101, 500, ipv4_tcp(A, B, 5000, 80, 24, vlan=10), 300),
            (102, 0, ipv6_udp(V6A, V6B, 5353, 53), 70),
        ],
    )
    f1 = capture(">", [(103, 250000, ipv4_tcp(A, B, 40000, 443, 16), 1514)], snap=96, cut_tail=True)
    now = dt.datetime(2026, 3, 2)
    rows = [("/cap/b.pcap", now, len(f1), bytearray(f1)), ("/cap/a.pcap", now, len(f0), bytearray(f0))]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_decode_packets(spark):
    got = {r.packet_id: r for r in pcap.pcap_packets(files(spark)).collect()}
    assert sorted(got) == [0, 1, 3, 4, 4294967296]
    p0 = got[0]
    assert (p0.ts_ms, p0.src_ip, p0.src_port, p0.dst_ip, p0.dst_port, p0.protocol) == (100001, "10.0.0.1", 40000, "172.16.0.9", 443, 6)
    assert (p0.size, p0.tcp_flags, p0.vlan_id) == (60, 2, 0)
    assert got[1].ts_ms == 100002
    assert (got[3].vlan_id, got[3].tcp_flags, got[3].size) == (10, 24, 300)
    assert (got[4].src_ip, got[4].dst_ip, got[4].protocol, got[4].dst_port, got[4].tcp_flags) == ("fd00::1", "2001:db8::b", 17, 53, 0)
    assert got[4294967296].size == 1514


def test_audit(spark):
    a = {r.path: r for r in pcap.capture_audit(files(spark)).collect()}
    assert (a["/cap/a.pcap"].byte_order, a["/cap/a.pcap"].records, a["/cap/a.pcap"].ip_packets) == ("little", 5, 4)
    assert (a["/cap/a.pcap"].skipped, a["/cap/a.pcap"].truncated) == (1, False)
    assert (a["/cap/b.pcap"].byte_order, a["/cap/b.pcap"].snap_length, a["/cap/b.pcap"].truncated) == ("big", 96, True)
    assert (a["/cap/a.pcap"].first_ts_ms, a["/cap/a.pcap"].last_ts_ms) == (100001, 102000)


def test_flow_spans_files(spark):
    f = flows.flow_table(pcap.pcap_packets(files(spark))).where("dst_port = 443").collect()
    assert len(f) == 1 and (f[0].src2dst_packets, f[0].dst2src_packets) == (2, 1)


def test_not_a_capture_is_an_error(spark):
    bad = spark.createDataFrame(
        [("/cap/x.txt", dt.datetime(2026, 3, 2), 30, bytearray(b"not a capture file at all......"))],
        "path string, modification_time timestamp, length long, content binary",
    )
    with pytest.raises(Exception, match="not a classic pcap"):
        pcap.pcap_packets(bad).collect()


def test_short_frames_and_chunks(spark, monkeypatch):
    """Frames cut by the snap length keep what they hold; chunk borders do not show."""
    monkeypatch.setattr(pcap, "CHUNK_ROWS", 2)
    whole = ipv4_tcp(A, B, 40000, 443, 2)
    frames = [whole, whole[:10], whole[:33], whole[:34], whole[:38], arp(), whole[:47], ipv6_udp(V6A, V6B, 1, 2)[:53]]
    content = capture("<", [(i, 0, f, 90) for i, f in enumerate(frames)])
    got = [r for chunk in pcap.decode_file("x", content, 1) for r in chunk.itertuples(index=False)]
    assert [r.packet_id - pcap.FILE_STRIDE for r in got] == [0, 3, 4, 6]
    assert [(r.src_port, r.dst_port, r.tcp_flags) for r in got] == [(40000, 443, 2), (0, 0, 0), (40000, 443, 0), (40000, 443, 0)]
    audit = pcap.audit_file("x", content)
    assert (audit["records"], audit["ip_packets"], audit["first_ts_ms"], audit["last_ts_ms"]) == (8, 4, 0, 7000)
    assert pcap.audit_file("x", capture("<", []))["first_ts_ms"] is None
    assert list(pcap.decode_file("x", capture("<", []), 0)) == []
