"""Metering jobs: packets (from the packet table or from capture files) to flow records and messages.

Each function takes a session and the folder holding the project's tables and returns a DataFrame.
Jobs that write (CSV export, publishing) write under the session's shared folder and return the
rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.messages import json_encode
from flowlens.operators import flows as fl
from flowlens.operators.application import flow_application as lookup_application
from flowlens.operators.clean import pad_features
from flowlens.schema import FEATURES, FLOAT_FEATURES, FLOW_IDENTITY, FLOW_KEY, FLOW_TOPIC, VOLUME_FEATURES, feature_type
from flowlens.session import fresh_dir
from flowlens.sources import broker, csv, pcap
from flowlens.sources.tables import landed, read_table

# Columns of an exported flow CSV: identity, protocol, application name, the other 41 features.
FLOW_EXPORT_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in FLOW_IDENTITY]
    + [T.StructField("protocol", T.IntegerType()), T.StructField("application_name", T.StringType())]
    + [T.StructField(f, feature_type(f)) for f in FEATURES[1:]]
)


def packets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "packets")


def flows_of(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flow_table(packets(spark, folder))


def packet_flow_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct packet with its flow identity and direction."""
    return fl.packet_flows(packets(spark, folder))


def packet_idle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each endpoint pair split by idle gaps only."""
    return fl.idle_sessions(packets(spark, folder))


def flow_volume(spark: SparkSession, folder: str) -> DataFrame:
    return fl.aggregate_flows(fl.assign_flows(packets(spark, folder)), stats=False).select(
        *fl.IDENTITY, *VOLUME_FEATURES
    )


def flow_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flow_size_stats(flows_of(spark, folder))


def flow_piat_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flow_piat_stats(flows_of(spark, folder))


def flow_tcp_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fl.flow_tcp_flags(flows_of(spark, folder))


def packet_flow_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full flow record of every flow in the packet table."""
    return flows_of(spark, folder)


def capture_packet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the capture files into packets."""
    return pcap.pcap_packets(read_table(spark, folder, "capture_files"))


def capture_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return pcap.capture_audit(read_table(spark, folder, "capture_files"))


def capture_flow_export(spark: SparkSession, folder: str) -> DataFrame:
    """The collector job: captures to flows with application names, written as headed CSV.

    Captures are decoded once, as the meter scans its packets several times. Returns the rows read back from the
    written folder.
    """
    decoded = landed(capture_packet_scan(spark, folder), "decoded-packets")
    flows = fl.flow_table(decoded)
    named = lookup_application(flows, read_table(spark, folder, "services")).drop("category")
    out = named.select(*[f.name for f in FLOW_EXPORT_SCHEMA.fields])
    path = fresh_dir(spark, "flow-export")
    csv.flow_csv_export(out, path)
    return csv.csv_scan(spark, path, FLOW_EXPORT_SCHEMA)


def meter_agreement(captured: DataFrame, exported: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare the flows of two packet tables that saw the same traffic, one row per flow on either side.

    `status` is agrees, differs, capture_only or rows_only, and `differing_features` names what differs. Fractional
    features may differ by `tolerance`, relative to the greater value where that exceeds 1.
    """
    sides = [
        fl.flow_table(packets).select(*FLOW_KEY, F.struct(*FEATURES).alias(name))
        for packets, name in ((captured, "a"), (exported, "b"))
    ]

    def differs(feature: str):
        a, b = F.col(f"a.{feature}"), F.col(f"b.{feature}")
        if feature in FLOAT_FEATURES:
            return F.abs(a - b) > tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        return a != b

    def packet_count(side: str):
        return F.col(f"{side}.src2dst_packets") + F.col(f"{side}.dst2src_packets")

    both = sides[0].join(sides[1], FLOW_KEY, "full").select(
        *FLOW_KEY,
        packet_count("a").alias("capture_packet_count"),
        packet_count("b").alias("row_packet_count"),
        F.array_compact(F.array(*[F.when(differs(f), F.lit(f)) for f in FEATURES])).alias("differing_features"),
    )
    status = (
        F.when(F.col("row_packet_count").isNull(), "capture_only")
        .when(F.col("capture_packet_count").isNull(), "rows_only")
        .when(F.size("differing_features") > 0, "differs")
        .otherwise("agrees")
    )
    return both.select(*FLOW_KEY, status.alias("status"), "capture_packet_count", "row_packet_count", "differing_features")


def capture_meter_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the capture decoder: its flows against those of the packet rows the sensors exported themselves."""
    decoded = landed(capture_packet_scan(spark, folder), "decoded-packets")
    return meter_agreement(decoded, read_table(spark, folder, "sensor_packets"))


def flow_publishing(spark: SparkSession, folder: str, topic: str = FLOW_TOPIC) -> DataFrame:
    """The producer job: one keyless JSON message of the 42 features per metered flow.

    Messages go to a folder standing in for the topic; returns (topic, value) read back.
    """
    messages = json_encode(flows_of(spark, folder))
    path = fresh_dir(spark, "flow-topic")
    broker.publish_to_folder(messages, path, topic)
    return spark.read.parquet(path).select("topic", F.col("value").cast("string").alias("value"))


def volume_flow_messages(spark: SparkSession, folder: str, topic: str = FLOW_TOPIC) -> DataFrame:
    """Messages as the live meter sends them without statistics: volume features, the rest null."""
    vol = fl.aggregate_flows(fl.assign_flows(packets(spark, folder)), stats=False)
    path = fresh_dir(spark, "volume-topic")
    broker.publish_to_folder(json_encode(pad_features(vol)), path, topic)
    return spark.read.parquet(path).select(F.col("value").cast("string").alias("value"))


def flow_application(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct flow record's application from the service table (dst port, then src port)."""
    flows = read_table(spark, folder, "flow_records").dropDuplicates(["flow_id"])
    named = lookup_application(flows, read_table(spark, folder, "services"))
    return named.select("flow_id", "application_name", "category")


def labelled_packet_flows(flows: DataFrame) -> DataFrame:
    """Flows with bidirectional totals (packets, bytes, rst_packets) for labelling."""
    return flows.select(
        *fl.IDENTITY,
        "protocol",
        (F.col("src2dst_packets") + F.col("dst2src_packets")).alias("packets"),
        (F.col("src2dst_bytes") + F.col("dst2src_bytes")).alias("bytes"),
        F.col("bidirectional_rst_packets").alias("rst_packets"),
    )


def application_anomaly_share(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Flows, packets and bytes per application and the share of its flows that are anomalous.

    `flows` are metered flows with ports, protocol, packets, bytes and a `label` (BENIGN normal).
    """
    named = lookup_application(flows, services)
    return named.groupBy("application_name").agg(
        F.count(F.lit(1)).cast("long").alias("flows"),
        F.sum("packets").cast("long").alias("packets"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.sum(F.when(F.col("label") == "BENIGN", 0).otherwise(1)).cast("long").alias("anomalous_flows"),
    ).select("*", (F.col("anomalous_flows") / F.col("flows")).alias("anomaly_share"))


WINDOW_MS = 300_000


def application_traffic_windows(spark: SparkSession, folder: str, window_ms: int = WINDOW_MS) -> DataFrame:
    """Flows, packets and bytes per application and five-minute window of the flows' first packet.

    The trend behind the exploration's application charts, from the metered packet table.
    """
    flows = lookup_application(flows_of(spark, folder), read_table(spark, folder, "services"))
    return flows.groupBy(
        "application_name", (F.floor(F.col("first_seen_ms") / window_ms) * window_ms).alias("window_start_ms")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("flows"),
        F.sum(F.col("src2dst_packets") + F.col("dst2src_packets")).cast("long").alias("packets"),
        F.sum(F.col("src2dst_bytes") + F.col("dst2src_bytes")).cast("long").alias("bytes"),
    )


def top_talkers(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n flow sources that moved the most bytes (both directions of their flows), with their
    flow and packet counts; ties go to the lower address text."""
    flows = flows_of(spark, folder)
    per_source = flows.groupBy("src_ip").agg(
        F.count(F.lit(1)).cast("long").alias("flows"),
        F.sum(F.col("src2dst_packets") + F.col("dst2src_packets")).cast("long").alias("packets"),
        F.sum(F.col("src2dst_bytes") + F.col("dst2src_bytes")).cast("long").alias("bytes"),
    )
    return per_source.orderBy(F.col("bytes").desc(), F.col("src_ip").asc()).limit(n)
