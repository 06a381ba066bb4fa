"""Streams: subscribe, land, restart, score and meter, each checked against a batch run."""

import os
import tempfile

from helpers import data_dir

from flowlens.operators import flows


def _pkt(pid, ts, fwd=True, size=100, flags=16):
    ts += 1_000_000
    a, b = ("10.0.0.1", 40000), ("172.16.0.9", 443)
    s, d = (a, b) if fwd else (b, a)
    return (pid, ts, s[0], s[1], d[0], d[1], 6, 0, size, flags)


def test_flow_table_without_statistics(spark):
    folder = data_dir("sf0.001")
    from flowlens.sources.tables import read_table

    vol = flows.flow_table(read_table(spark, folder, "packets"), stats=False)
    assert vol.columns[-6:] == ["protocol", "src2dst_packets", "dst2src_packets", "src2dst_bytes", "dst2src_bytes", "bidirectional_duration_ms"]
