"""Column definitions shared by every job: the 42 flow features, their vector order and types.

The order of FEATURES fixes the slot of each feature in model vectors, so it is defined once here and
every projection, assembler and JSON message uses it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 flow features in vector order: protocol, volume, duration, packet-size statistics
# (bidirectional min/max/mean/stddev, then src2dst and dst2src max/min/mean/stddev), inter-arrival
# statistics (bidirectional, src2dst, dst2src; mean/stddev/max/min), then TCP flag counts.
FEATURES = [
    "protocol",
    "src2dst_packets",
    "dst2src_packets",
    "src2dst_bytes",
    "dst2src_bytes",
    "bidirectional_duration_ms",
    "bidirectional_min_ps",
    "bidirectional_max_ps",
    "bidirectional_mean_ps",
    "bidirectional_stddev_ps",
    "src2dst_max_ps",
    "src2dst_min_ps",
    "src2dst_mean_ps",
    "src2dst_stddev_ps",
    "dst2src_max_ps",
    "dst2src_min_ps",
    "dst2src_mean_ps",
    "dst2src_stddev_ps",
    "bidirectional_mean_piat_ms",
    "bidirectional_stddev_piat_ms",
    "bidirectional_max_piat_ms",
    "bidirectional_min_piat_ms",
    "src2dst_mean_piat_ms",
    "src2dst_stddev_piat_ms",
    "src2dst_max_piat_ms",
    "src2dst_min_piat_ms",
    "dst2src_mean_piat_ms",
    "dst2src_stddev_piat_ms",
    "dst2src_max_piat_ms",
    "dst2src_min_piat_ms",
    "bidirectional_fin_packets",
    "bidirectional_syn_packets",
    "bidirectional_rst_packets",
    "bidirectional_psh_packets",
    "bidirectional_ack_packets",
    "bidirectional_urg_packets",
    "bidirectional_cwr_packets",
    "bidirectional_ece_packets",
    "src2dst_psh_packets",
    "dst2src_psh_packets",
    "src2dst_urg_packets",
    "dst2src_urg_packets",
]

# The six features the live meter fills when statistics are off.
VOLUME_FEATURES = FEATURES[:6]

# Five volume columns the exploration job draws box plots for.
BOX_COLUMNS = [
    "src2dst_packets",
    "dst2src_packets",
    "src2dst_bytes",
    "dst2src_bytes",
    "bidirectional_duration_ms",
]

# Means, standard deviations and inter-arrival statistics are fractional; everything else is a count.
FLOAT_FEATURES = [
    f for f in FEATURES if f.endswith(("_mean_ps", "_stddev_ps")) or f.endswith("_piat_ms")
]


def feature_type(name: str) -> T.DataType:
    if name == "protocol":
        return T.IntegerType()
    return T.DoubleType() if name in FLOAT_FEATURES else T.LongType()


# Identity of a metered flow: endpoints oriented by the first packet, plus the first packet's time.
FLOW_IDENTITY = [
    ("src_ip", T.StringType()),
    ("src_port", T.IntegerType()),
    ("dst_ip", T.StringType()),
    ("dst_port", T.IntegerType()),
    ("vlan_id", T.IntegerType()),
    ("first_seen_ms", T.LongType()),
]

FLOW_KEY = ["src_ip", "src_port", "dst_ip", "dst_port", "protocol", "vlan_id", "first_seen_ms"]

# A labelled flow export, as a flow meter and a labelling tool write it.
FLOW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("vlan_id", T.IntegerType()),
        T.StructField("bidirectional_first_seen_ms", T.LongType()),
        T.StructField("bidirectional_last_seen_ms", T.LongType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("application_name", T.StringType()),
    ]
    + [T.StructField(f, feature_type(f)) for f in FEATURES[1:]]
    + [T.StructField("label", T.StringType())]
)

# One row per IP packet, as sensors export them and as the capture decoder produces them.
PACKET_SCHEMA = T.StructType(
    [
        T.StructField("packet_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("src_port", T.IntegerType()),
        T.StructField("dst_ip", T.StringType()),
        T.StructField("dst_port", T.IntegerType()),
        T.StructField("protocol", T.IntegerType()),
        T.StructField("vlan_id", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("tcp_flags", T.IntegerType()),
    ]
)

# Records of a message-broker topic, with the columns a Kafka source yields.
BROKER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Flow messages carry every feature as a JSON number.
FLOW_MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.DoubleType()) for f in FEATURES])

FLOW_TOPIC = "network-flows"
SMOKE_TOPIC = "test-topic"

BENIGN = "BENIGN"
ANOMALY = "ANOMALY"
