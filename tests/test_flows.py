"""Flow metering: against the reference SQL, hand-computed cases and properties."""

import random

import pytest
from helpers import assert_same_rows, data_dir, duck
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.operators import flow_sql, flows
from flowlens.schema import PACKET_SCHEMA
from flowlens.sources.tables import read_table


def packets_df(spark, rows):
    """rows: (packet_id, ts_ms, src_ip, src_port, dst_ip, dst_port, size, tcp_flags) over TCP."""
    return spark.createDataFrame(
        [(pid, ts, sip, sp, dip, dp, 6, 0, size, fl) for pid, ts, sip, sp, dip, dp, size, fl in rows],
        PACKET_SCHEMA,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flow_table_matches_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(flows.flow_table(read_table(spark, folder, "packets")), duck(folder, flow_sql.FLOW_TABLE_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_assignment_and_sessions_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    p = read_table(spark, folder, "packets")
    assert_same_rows(flows.packet_flows(p), duck(folder, flow_sql.PACKET_FLOW_ASSIGN_SQL))
    assert_same_rows(flows.idle_sessions(p), duck(folder, flow_sql.IDLE_SESSIONS_SQL))


def test_active_timeout_of_very_long_sessions(spark):
    """Two sessions of up to forty active timeouts, against a walk over their packets."""
    rng = random.Random(5)
    rows, expected = [], {}
    for port, packets in ((1000, 3000), (2000, 700)):
        now, start, starts = 0, 0, {}
        for i in range(packets):
            if now >= start + 1000:
                start = now
            starts[start] = starts.get(start, 0) + 1
            ends = ("10.0.0.1", port, "10.0.0.2", 80)
            ends = ends if rng.random() < 0.5 else ends[2:] + ends[:2]
            rows.append((port * 10_000 + i, now, *ends, 60, 16))
            now += rng.choice([0, 1, 5, 10, 99])
        expected |= {(port, at): n for at, n in starts.items()}
    got = flows.assign_flows(packets_df(spark, rows), idle_ms=100, active_ms=1000, bucket_ms=10)
    client = F.greatest("a_port", "b_port")
    got = got.groupBy(client.alias("client"), "flow_start").count().collect()
    assert len(got) > 60 and {(r.client, r.flow_start): r["count"] for r in got} == expected


def test_basic_flow(spark):
    rows = [
        (1, 0, "10.0.0.1", 1000, "10.0.0.2", 80, 60, 2),
        (2, 10, "10.0.0.2", 80, "10.0.0.1", 1000, 100, 18),
        (3, 30, "10.0.0.1", 1000, "10.0.0.2", 80, 80, 16),
    ]
    f = flows.flow_table(packets_df(spark, rows)).collect()
    assert len(f) == 1
    r = f[0]
    assert (r.src_ip, r.src_port, r.first_seen_ms) == ("10.0.0.1", 1000, 0)
    assert (r.src2dst_packets, r.dst2src_packets, r.src2dst_bytes, r.dst2src_bytes) == (2, 1, 140, 100)
    assert r.bidirectional_duration_ms == 30
    assert r.bidirectional_mean_ps == 80 and r.bidirectional_stddev_ps == pytest.approx(20.0)
    assert r.bidirectional_mean_piat_ms == 15 and r.bidirectional_stddev_piat_ms == pytest.approx(7.0710678)
    assert r.src2dst_mean_piat_ms == 30 and r.src2dst_max_piat_ms == 30
    assert (r.dst2src_mean_piat_ms, r.dst2src_stddev_piat_ms, r.dst2src_max_piat_ms) == (0, 0, 0)
    assert r.bidirectional_syn_packets == 2 and r.bidirectional_ack_packets == 2
    assert r.dst2src_stddev_ps == 0


@pytest.mark.parametrize("gap_ts, expected", [(120_030, 2), (120_029, 1)])
def test_idle_boundary(spark, gap_ts, expected):
    rows = [
        (1, 0, "10.0.0.1", 1000, "10.0.0.2", 80, 60, 0),
        (2, 10, "10.0.0.2", 80, "10.0.0.1", 1000, 100, 0),
        (3, 30, "10.0.0.1", 1000, "10.0.0.2", 80, 80, 0),
        (4, gap_ts, "10.0.0.2", 80, "10.0.0.1", 1000, 90, 0),
    ]
    f = flows.flow_table(packets_df(spark, rows)).orderBy("first_seen_ms").collect()
    assert len(f) == expected
    if expected == 2:
        assert (f[1].src_ip, f[1].src_port) == ("10.0.0.2", 80)


def test_active_timeout_restarts_the_clock(spark):
    rows = [(i, i * 110_000, "10.0.0.1", 1000, "10.0.0.2", 80, 60, 0) for i in range(35)]
    f = flows.flow_table(packets_df(spark, rows)).orderBy("first_seen_ms").collect()
    assert [r.src2dst_packets for r in f] == [17, 17, 1]


def test_tied_timestamps_lower_packet_id_sets_direction(spark):
    rows = [
        (8, 500, "10.0.0.2", 80, "10.0.0.1", 1000, 60, 0),
        (7, 500, "10.0.0.1", 1000, "10.0.0.2", 80, 60, 0),
    ]
    (r,) = flows.flow_table(packets_df(spark, rows)).collect()
    assert (r.src_ip, r.src_port, r.bidirectional_mean_piat_ms) == ("10.0.0.1", 1000, 0)


def test_packets_move_once_to_be_metered(spark):
    """By key and bucket, and not before that to remove copies."""
    p = packets_df(spark, [(1, 0, "10.0.0.1", 1000, "10.0.0.2", 80, 60, 0)])
    plan = flows._bucketed(p, flows.BUCKET_MS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_tasks_that_order_packets_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(flows, "_TASK_PACKETS", 10)
    p = packets_df(spark, [(i, i, "10.0.0.1", i, "10.0.0.2", 80, 60, 0) for i in range(1000)])
    assert flows._bucketed(p, flows.BUCKET_MS).rdd.getNumPartitions() == 101


def test_packets_are_neither_widened_nor_sorted_before_they_move(spark):
    p = packets_df(spark, [(1, 0, "10.0.0.1", 1000, "10.0.0.2", 80, 60, 0)])
    plan = flows._bucketed(p, flows.BUCKET_MS)._jdf.queryExecution().executedPlan().toString()
    assert "struct(" in plan and "struct(" not in plan.split("Exchange ")[1]
    summary = flows._bucket_summary(flows._with_bucket(p, flows.BUCKET_MS), flows.IDLE_MS)
    assert "SortAggregate" not in summary._jdf.queryExecution().executedPlan().toString()


def test_copies_count_once_and_null_ports_are_zero(spark):
    rows = [
        (1, 0, "10.0.0.1", None, "10.0.0.2", None, 6, 0, 100, None),
        (1, 0, "10.0.0.1", None, "10.0.0.2", None, 6, 0, 100, None),
        (2, 5, "10.0.0.2", 0, "10.0.0.1", 0, 6, 0, 50, 4),
    ]
    df = spark.createDataFrame(rows, PACKET_SCHEMA)
    (r,) = flows.flow_table(df).collect()
    assert (r.src_port, r.dst_port, r.src2dst_packets, r.dst2src_packets) == (0, 0, 1, 1)
    assert r.bidirectional_rst_packets == 1


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4_000_000), st.integers(0, 1), st.integers(60, 1514)),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 4),
)
def test_conservation_and_order_independence(spark, pkts, parts):
    rows = []
    for i, (ts, d, size) in enumerate(pkts):
        a, b = ("10.0.0.1", 1000), ("10.0.0.2", 443)
        s, t = (a, b) if d == 0 else (b, a)
        rows.append((i, ts, s[0], s[1], t[0], t[1], size, 0))
    base = flows.flow_table(packets_df(spark, rows))
    random.Random(len(rows)).shuffle(rows)
    shuffled = flows.flow_table(packets_df(spark, rows).repartition(parts))
    tot = base.agg(F.sum(F.col("src2dst_packets") + F.col("dst2src_packets")), F.sum(F.col("src2dst_bytes") + F.col("dst2src_bytes"))).first()
    assert (tot[0], tot[1]) == (len(pkts), sum(p[2] for p in pkts))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, shuffled.collect()))


def test_traffic_reports_match_reference_sql(spark):
    from flowlens.plans import metering, metering_sql

    folder = data_dir("sf0.001")
    assert_same_rows(
        metering.application_traffic_windows(spark, folder), duck(folder, metering_sql.APPLICATION_TRAFFIC_WINDOWS_SQL)
    )
    assert_same_rows(metering.top_talkers(spark, folder), duck(folder, metering_sql.TOP_TALKERS_SQL))
