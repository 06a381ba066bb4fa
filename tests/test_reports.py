"""Host, drift, decoder-audit and live-detector reports, and the choice of the tree's depth."""

import os
import tempfile

import numpy as np
import pytest
from helpers import assert_same_rows, data_dir, duck
from pyspark.sql import functions as F

from flowlens.operators import clean
from flowlens.operators import flows as fl
from flowlens.plans import  exploration, hosts, hosts_sql, metering
from flowlens.schema import BOX_COLUMNS, FLOW_RECORD_SCHEMA, PACKET_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_host_reports_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(hosts.host_activity(spark, folder), duck(folder, hosts_sql.HOST_ACTIVITY_SQL))
    assert_same_rows(hosts.attack_incidents(spark, folder), duck(folder, hosts_sql.ATTACK_INCIDENTS_SQL))


def test_flow_to_itself_counts_on_both_sides(spark):
    packets = [(1, 0, "10.0.0.1", 5, "10.0.0.1", 9, 17, 0, 60, 0), (2, 7, "10.0.0.1", 9, "10.0.0.1", 5, 17, 0, 100, 0)]
    row = hosts.activity(fl.flow_table(spark.createDataFrame(packets, PACKET_SCHEMA), stats=False)).first()
    assert (row.flows_started, row.flows_received, row.peers, row.services_contacted) == (1, 1, 0, 1)
    assert (row.bytes_sent, row.bytes_received, row.first_ms, row.last_ms) == (160, 160, 0, 7)


def test_incidents_split_only_on_quiet_gaps(spark):
    # Made-up flows: (id, source, start, end, label).
    rows = [
        (1, "a", 0, 5_000_000, "DoS"), (2, "b", 10, 20, None), (3, "a", 5_599_999, 5_599_000, "DoS"),
        (3, "a", 5_599_999, 5_599_000, "DoS"), (4, "c", 6_199_999, 6_200_000, "Botnet"), (5, "c", 6_000_000, 6_000_001, "BENIGN"),
    ]
    records = [
        {"flow_id": i, "src_ip": s, "dst_ip": "v", "bidirectional_first_seen_ms": a, "bidirectional_last_seen_ms": b, "label": label, "src2dst_packets": 1}
        for i, s, a, b, label in rows
    ]
    found = hosts.incidents(spark.createDataFrame(records, FLOW_RECORD_SCHEMA)).orderBy("start_ms").collect()
    assert [(r.start_ms, r.end_ms, r.flows, r.sources, r.packets, r.labels) for r in found] == [
        (0, 5_599_999, 3, 2, 3, ["DoS"]),
        (6_199_999, 6_200_000, 1, 1, 1, ["Botnet"]),
    ]


def test_meter_agreement_names_what_differs(spark):
    def packets(rows):
        return spark.createDataFrame([(i, t, a, 1, b, 2, 6, 0, size, 0) for i, t, a, b, size in rows], PACKET_SCHEMA)

    same, only_here = (1, 0, "a", "b", 60), (2, 0, "a", "c", 60)
    captured = packets([same, only_here, (3, 0, "a", "d", 60), (4, 5, "a", "d", 60)])
    exported = packets([same, same, (3, 0, "a", "d", 60), (9, 0, "a", "e", 60)])
    found = {r.dst_ip: r for r in metering.meter_agreement(captured, exported).collect()}
    assert {k: r.status for k, r in found.items()} == {"b": "agrees", "c": "capture_only", "d": "differs", "e": "rows_only"}
    assert (found["d"].capture_packet_count, found["d"].row_packet_count, found["c"].row_packet_count) == (2, 1, None)
    assert found["d"].differing_features[:3] == ["src2dst_packets", "src2dst_bytes", "bidirectional_duration_ms"]
    assert found["b"].differing_features == found["c"].differing_features == []


def test_scaled_slots_are_found_by_name(spark):
    folder = data_dir("sf0.001")
    there = exploration.scaled_volume_columns(spark, folder)
    back = exploration.scaled_volume_columns(spark, folder, BOX_COLUMNS[::-1])
    assert there.columns == ["flow_id", *(f"{c}_scaled" for c in BOX_COLUMNS)]
    assert there.exceptAll(back.select(there.columns)).isEmpty()
    deviations = there.agg(*[F.stddev_samp(c) for c in there.columns[1:]]).first()
    assert all(d == pytest.approx(1) for d in deviations)


def test_projections_onto_tables_that_lack_columns(spark):
    df = spark.createDataFrame([(6, 2, "BENIGN")], "protocol int, src2dst_packets int, Label string")
    assert clean.select_available(df).columns == ["protocol", "src2dst_packets", "label"]
    assert clean.pad_features(df, ["src2dst_packets", "dst2src_packets"]).first() == (2, None)
    assert clean.model_frame(df.withColumnRenamed("Label", "label"), "protocol", "label").first() == (6, "BENIGN")
