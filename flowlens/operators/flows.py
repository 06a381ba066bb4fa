"""Packets to bidirectional flows, as Spark jobs.

Flow rules:

* Key: protocol, VLAN id and the unordered pair of (ip, port) endpoints. Null ports and flags are 0.
* Packets with equal packet_id are copies and count once. Within a key packets are ordered by
  (ts_ms, packet_id).
* A packet starts a new flow when it comes at least ``idle_ms`` after the previous packet of its key
  (idle timeout), or at least ``active_ms`` after the current flow's first packet (active timeout).
* The sender of a flow's first packet is ``src``; inter-arrival gaps are measured to the previous
  packet of the same flow, or of the same flow and direction.

Plan, built for one key holding a large share of all packets:

1. Packets are shuffled once, on (key, time bucket) where a bucket spans ``bucket_ms`` <= idle_ms. A
   window inside each bucket drops exact copies and finds in-bucket predecessors; a hot conversation
   is spread over many buckets instead of landing in one task. Wide buckets keep the summaries and the
   partial aggregates of the flows few.
2. Because a bucket is no wider than the idle timeout, an idle gap can only open at a bucket's first
   packet. Sessions are therefore decided on a per-bucket summary (one row per non-empty bucket),
   whose windows are partitioned by key and hold at most span / bucket_ms rows per key.
3. The active timeout is a recurrence (each split restarts the clock). Only sessions longer than
   ``active_ms`` need it. For each of their distinct timestamps a window over an idle-wide cell finds
   where the next flow would start, and pointer doubling over (session, timestamp) then marks the
   starts that are reached: about a dozen joins for a session of thirty days, and no task ever holds a
   whole session.
4. Bucket summaries, with session starts and split points, are joined back to the packets on
   (key, bucket), which the packets are already partitioned by, and one aggregate with map-side
   partial aggregation builds all 42 features.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from flowlens.schema import FEATURES
from flowlens.sources.tables import landed

IDLE_MS = 120_000
ACTIVE_MS = 1_800_000
BUCKET_MS = IDLE_MS

# Flow key columns after endpoints are put in canonical order (endpoint a is the lesser one).
KEY = ["protocol", "vlan_id", "a_ip", "a_port", "b_ip", "b_port"]

# TCP flag bit masks, in the order the bidirectional flag features use.
FLAG_BITS = [
    ("fin", 1),
    ("syn", 2),
    ("rst", 4),
    ("psh", 8),
    ("ack", 16),
    ("urg", 32),
    ("cwr", 128),
    ("ece", 64),
]

# Packets that one task orders at a time; more would not fit a small executor's memory and go to disk.
_TASK_PACKETS = 500_000

# The buckets of long sessions are broadcast, as hashes, to filter packets while there are at most this many.
_BROADCAST_BUCKET_ROWS = 5_000_000


def canonical_packets(packets: DataFrame) -> DataFrame:
    """Project packets onto the flow key, with endpoint a the lesser (ip as text, then port).

    ``side`` is 0 when endpoint a sent the packet and 1 when endpoint b did.
    """
    sp = F.coalesce(F.col("src_port"), F.lit(0)).cast("int")
    dp = F.coalesce(F.col("dst_port"), F.lit(0)).cast("int")
    src_first = (F.col("src_ip") < F.col("dst_ip")) | (
        (F.col("src_ip") == F.col("dst_ip")) & (sp <= dp)
    )
    return packets.select(
        F.col("packet_id").cast("long").alias("packet_id"),
        F.col("ts_ms").cast("long").alias("ts_ms"),
        F.col("protocol").cast("int").alias("protocol"),
        F.col("vlan_id").cast("int").alias("vlan_id"),
        F.when(src_first, F.col("src_ip")).otherwise(F.col("dst_ip")).alias("a_ip"),
        F.when(src_first, sp).otherwise(dp).alias("a_port"),
        F.when(src_first, F.col("dst_ip")).otherwise(F.col("src_ip")).alias("b_ip"),
        F.when(src_first, dp).otherwise(sp).alias("b_port"),
        F.when(src_first, F.lit(0)).otherwise(F.lit(1)).alias("side"),
        F.col("size").cast("long").alias("size"),
        F.coalesce(F.col("tcp_flags"), F.lit(0)).cast("int").alias("tcp_flags"),
    )


def _with_bucket(packets: DataFrame, bucket_ms: int) -> DataFrame:
    return canonical_packets(packets).withColumn("bucket", F.floor(F.col("ts_ms") / bucket_ms))


def _bucketed(packets: DataFrame, bucket_ms: int) -> DataFrame:
    """Canonical packets without copies, with in-bucket predecessors.

    Packets move once, by key and bucket. Copies of a packet then sit next to each other in the order of the
    bucket's window, and all but the first are dropped. Adds ``bucket``, ``prev_ts`` (previous packet of the key in
    the bucket) and ``prev_a_ts`` / ``prev_b_ts`` (previous packet sent by endpoint a / b in the bucket).
    """
    # The tasks grow in number with the packets, and not in size.
    tasks = max(packets.sparkSession.sparkContext.defaultParallelism, packets.count() // _TASK_PACKETS + 1)
    same = F.struct("packet_id", "side", "size", "tcp_flags")
    w = Window.partitionBy(*KEY, "bucket").orderBy("ts_ms", "packet_id", "side", "size", "tcp_flags")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Moved by name: left to the window, the packets would move with all that it derives from them.
    p = _with_bucket(packets, bucket_ms).repartition(tasks, *KEY, "bucket").select(
        "*",
        F.lag("ts_ms").over(w).alias("prev_ts"),
        F.last(F.when(F.col("side") == 0, F.col("ts_ms")), ignorenulls=True).over(before).alias("prev_a_ts"),
        F.last(F.when(F.col("side") == 1, F.col("ts_ms")), ignorenulls=True).over(before).alias("prev_b_ts"),
        F.lag(same).over(w).alias("_before"),
    )
    copy = (F.col("prev_ts") == F.col("ts_ms")) & F.col("_before").eqNullSafe(same)
    return p.where(F.coalesce(~copy, F.lit(True))).drop("_before")


def _bucket_totals(df: DataFrame) -> DataFrame:
    """One row per non-empty (key, bucket): first and last times, the side of the first packet, packets and bytes.

    Every column but `packets` and `bytes` ignores repeated packets, so it can be built from raw packets with
    map-side partial aggregation.
    """
    # (ts_ms, packet_id, side) as one number: Spark aggregates numbers by hashing, but would sort all packets for a struct.
    order = (F.col("ts_ms") * F.lit(Decimal(1 << 64)) + F.col("packet_id")) * 2 + F.col("side")
    return df.groupBy(*KEY, "bucket").agg(
        F.min("ts_ms").alias("min_ts"),
        F.max("ts_ms").alias("max_ts"),
        F.max(F.when(F.col("side") == 0, F.col("ts_ms"))).alias("max_a_ts"),
        F.max(F.when(F.col("side") == 1, F.col("ts_ms"))).alias("max_b_ts"),
        F.pmod(F.min(order), F.lit(2)).cast("int").alias("first_side"),
        F.count(F.lit(1)).alias("packets"),
        F.sum("size").alias("bytes"),
    )


def _bucket_summary(df: DataFrame, idle_ms: int) -> DataFrame:
    """One row per non-empty (key, bucket) of the packets with the session each bucket belongs to."""
    return _with_sessions(_bucket_totals(df), idle_ms)


def _with_sessions(s: DataFrame, idle_ms: int, splits: DataFrame | None = None) -> DataFrame:
    """Bucket totals with the session each bucket belongs to.

    Sessions open only at a bucket's first packet, so this small table decides them all. With `splits`
    (split points keyed by bucket), the same window also carries the latest split point before each bucket.
    """
    if splits is not None:
        s = s.join(splits, KEY + ["bucket"], "left")
    wk = Window.partitionBy(*KEY).orderBy("bucket")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    carried = [
        F.lag("max_ts").over(wk).alias("carry_ts"),
        F.last("max_a_ts", ignorenulls=True).over(before).alias("carry_a_ts"),
        F.last("max_b_ts", ignorenulls=True).over(before).alias("carry_b_ts"),
    ]
    if splits is not None:
        carried.append(F.last("split", ignorenulls=True).over(before).alias("carry_split"))
    s = s.select("*", *carried)
    opens = F.col("carry_ts").isNull() | (F.col("min_ts") - F.col("carry_ts") >= idle_ms)
    s = s.withColumn("_open", F.when(opens, F.struct(F.col("min_ts").alias("t"), F.col("first_side").alias("s"))))
    upto = wk.rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_sess", F.last("_open", ignorenulls=True).over(upto))
    return s.select(
        *KEY,
        "bucket",
        "min_ts",
        "max_ts",
        "packets",
        "bytes",
        "carry_ts",
        "carry_a_ts",
        "carry_b_ts",
        F.col("_sess.t").alias("session_start"),
        F.col("_sess.s").alias("session_side"),
        *(["split", "carry_split"] if splits is not None else []),
    )


def _sessions(summary: DataFrame) -> DataFrame:
    return summary.groupBy(*KEY, "session_start").agg(
        F.max("max_ts").alias("session_end"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
    )


def _next_flow_starts(stamps: DataFrame, idle_ms: int, active_ms: int) -> DataFrame:
    """For every timestamp: where the next flow would start if one started there, and the side that starts it.

    Gaps within a session are shorter than the idle timeout, so the first packet after ts_ms + active_ms
    lies in that moment's idle-wide cell or is the first of the cell after it. Each cell is one window.
    """
    moment = F.struct("ts_ms", "side")
    cell = F.floor(F.col("ts_ms") / idle_ms)
    none = F.lit(None)
    own = stamps.select("session", cell.alias("cell"), F.col("ts_ms").alias("at"), moment.alias("next"), none.cast("long").alias("ts_ms"))
    heads = own.groupBy("session", "cell").agg(F.min("next").alias("next"))
    heads = heads.select("session", F.col("cell") - 1, F.col("next.ts_ms"), "next", none.cast("long"))
    due = F.col("ts_ms") + active_ms
    asked = stamps.select("session", F.floor(due / idle_ms), due, none.cast(own.schema["next"].dataType), "ts_ms")
    # Latest first; a packet at the very moment asked for counts.
    w = Window.partitionBy("session", "cell").orderBy(F.desc("at"), F.desc_nulls_last("next"))
    following = F.last("next", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    seen = own.union(heads).union(asked).select("session", "ts_ms", following.alias("next"))
    return seen.where("ts_ms is not null and next is not null").select(
        "session", "ts_ms", F.col("next.ts_ms").alias("t"), F.col("next.side").alias("side")
    )


def _split_points(stamps: DataFrame, sessions: DataFrame, idle_ms: int, active_ms: int) -> DataFrame:
    """(session, t, side) for every flow start after a session's first, by pointer doubling.

    After n rounds the first 2 ** n flow starts of every session are known and each timestamp knows the
    start 2 ** n flows ahead, so the rounds grow with the logarithm of a session's length. All joins are
    on (session, timestamp): no task holds a whole session.
    """
    jumps = landed(_next_flow_starts(stamps, idle_ms, active_ms), "flow-jumps")
    known = sessions.select("session", F.col("session_start").alias("t"), F.lit(None).cast("int").alias("side"))
    longest = sessions.agg(F.max(F.col("session_end") - F.col("session_start"))).first()[0] or 0
    rounds = (longest // active_ms).bit_length()
    for done in range(1, rounds + 1):
        ahead = known.select("session", F.col("t").alias("ts_ms")).join(jumps, ["session", "ts_ms"])
        known = known.union(landed(ahead.select("session", "t", "side"), "flow-starts"))
        if done < rounds:
            onward = jumps.select("session", F.col("ts_ms").alias("via"), F.col("t").alias("to"), F.col("side").alias("to_side"))
            twice = jumps.select("session", "ts_ms", F.col("t").alias("via")).join(onward, ["session", "via"])
            jumps = landed(twice.select("session", "ts_ms", F.col("to").alias("t"), F.col("to_side").alias("side")), "flow-jumps")
    return known.where("side is not null")


def _active_splits(canon: DataFrame, totals: DataFrame, idle_ms: int, active_ms: int) -> DataFrame:
    """Split points of the active timeout: (key, session_start, split_ts, split_side).

    Built from raw canonical packets (with `bucket`) and their bucket totals, through partial aggregates
    that ignore repeated packets. split_side is the side of the first packet (lowest packet_id) at split_ts.
    Only sessions at least active_ms long can split; they are numbered, so that the search moves
    numbers instead of keys.
    """
    summary = _with_sessions(totals, idle_ms).select(*KEY, "bucket", "max_ts", "packets", "bytes", "session_start").persist(StorageLevel.MEMORY_AND_DISK)
    long_sessions = _sessions(summary).where(F.col("session_end") - F.col("session_start") >= active_ms)
    long_sessions = landed(
        long_sessions.select(*KEY, "session_start", "session_end", F.monotonically_increasing_id().alias("session")), "long-sessions"
    )
    long_buckets = summary.join(long_sessions, KEY + ["session_start"]).select(*KEY, "bucket", "session")
    long_buckets = long_buckets.persist(StorageLevel.MEMORY_AND_DISK)
    if long_buckets.limit(_BROADCAST_BUCKET_ROWS + 1).count() <= _BROADCAST_BUCKET_ROWS:
        # Keep only the packets of long sessions, map-side, before anything moves. Hashes keep the broadcast small;
        # the join below is exact.
        place = F.xxhash64(*KEY, "bucket")
        canon = canon.withColumn("place", place).join(F.broadcast(long_buckets.select(place.alias("place"))), "place", "left_semi")
    per_stamp = (
        canon.groupBy(*KEY, "bucket", "ts_ms")
        .agg(F.min_by("side", "packet_id").alias("side"))
        .join(long_buckets, KEY + ["bucket"])
        .select("session", "ts_ms", "side")
    )
    stamps = landed(per_stamp, "session-timestamps")
    for df in (summary, long_buckets):
        df.unpersist()
    points = _split_points(stamps, long_sessions, idle_ms, active_ms)
    return landed(
        points.join(long_sessions, "session").select(
            *KEY, "session_start", F.col("t").alias("split_ts"), F.col("side").alias("split_side")
        ),
        "flow-splits",
    )


def assign_flows(
    packets: DataFrame,
    idle_ms: int = IDLE_MS,
    active_ms: int = ACTIVE_MS,
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """Each distinct packet with its flow and direction.

    Columns: the canonical key, packet_id, ts_ms, size, tcp_flags, flow_start, direction
    (0 = src2dst, 1 = dst2src), the flow's oriented endpoints, and gaps to the previous packet of
    the flow (``piat``) and of the flow and direction (``dir_piat``), null when there is none.

    The active-timeout split points are found (and written under spark.checkpoint.dir) when
    this is called; the returned DataFrame is lazy.
    """
    if not 0 < bucket_ms <= min(idle_ms, active_ms):
        raise ValueError("bucket_ms must be positive and no wider than either timeout")
    canon = _with_bucket(packets, bucket_ms)
    totals = landed(_bucket_totals(canon), "bucket-totals")
    splits = _active_splits(canon, totals, idle_ms, active_ms)
    split_bucket = splits.select(
        *KEY,
        F.floor(F.col("split_ts") / bucket_ms).alias("bucket"),
        F.struct(F.col("split_ts").alias("t"), F.col("split_side").alias("s")).alias("split"),
    )
    # Bucket totals come from partial aggregates of the raw packets; the packets themselves are
    # shuffled once, for the in-bucket window.
    buckets = _with_sessions(totals, idle_ms, split_bucket).drop("min_ts", "max_ts", "packets", "bytes")
    bucketed = _bucketed(packets, bucket_ms)
    # The packets are already partitioned by (key, bucket); only the summary moves to meet them.
    p = bucketed.join(buckets.hint("shuffle_hash"), KEY + ["bucket"])
    in_bucket_split = F.col("split").isNotNull() & (F.col("ts_ms") >= F.col("split.t"))
    last_split = F.when(in_bucket_split, F.col("split")).otherwise(F.col("carry_split"))
    use_split = last_split.isNotNull() & (last_split["t"] > F.col("session_start"))
    p = p.select(
        *KEY,
        "packet_id",
        "ts_ms",
        "size",
        "tcp_flags",
        "side",
        F.when(use_split, last_split["t"]).otherwise(F.col("session_start")).alias("flow_start"),
        F.when(use_split, last_split["s"]).otherwise(F.col("session_side")).alias("first_side"),
        F.coalesce("prev_ts", "carry_ts").alias("_prev"),
        F.when(
            F.col("side") == 0, F.coalesce("prev_a_ts", "carry_a_ts")
        ).otherwise(F.coalesce("prev_b_ts", "carry_b_ts")).alias("_prev_dir"),
    )
    a_is_src = F.col("first_side") == 0
    return p.select(
        *KEY,
        "packet_id",
        "ts_ms",
        "size",
        "tcp_flags",
        "flow_start",
        F.when(F.col("side") == F.col("first_side"), F.lit(0)).otherwise(F.lit(1)).alias("direction"),
        F.when(a_is_src, F.col("a_ip")).otherwise(F.col("b_ip")).alias("src_ip"),
        F.when(a_is_src, F.col("a_port")).otherwise(F.col("b_port")).alias("src_port"),
        F.when(a_is_src, F.col("b_ip")).otherwise(F.col("a_ip")).alias("dst_ip"),
        F.when(a_is_src, F.col("b_port")).otherwise(F.col("a_port")).alias("dst_port"),
        F.when(F.col("_prev") >= F.col("flow_start"), F.col("ts_ms") - F.col("_prev")).alias("piat"),
        F.when(F.col("_prev_dir") >= F.col("flow_start"), F.col("ts_ms") - F.col("_prev_dir")).alias(
            "dir_piat"
        ),
    )


def packet_flows(packets: DataFrame, **timeouts) -> DataFrame:
    """One row per distinct packet: packet_id, the flow's identity and 'src2dst' / 'dst2src'."""
    a = assign_flows(packets, **timeouts)
    return a.select(
        "packet_id",
        "src_ip",
        "src_port",
        "dst_ip",
        "dst_port",
        "vlan_id",
        F.col("flow_start").alias("first_seen_ms"),
        "protocol",
        F.when(F.col("direction") == 0, F.lit("src2dst")).otherwise(F.lit("dst2src")).alias("direction"),
    )


def idle_sessions(
    packets: DataFrame, idle_ms: int = IDLE_MS, bucket_ms: int = BUCKET_MS
) -> DataFrame:
    """Sessions of each endpoint pair split by idle gaps only, before any active timeout."""
    if not 0 < bucket_ms <= idle_ms:
        raise ValueError("bucket_ms must be positive and no wider than the idle timeout")
    summary = _bucket_summary(_bucketed(packets, bucket_ms), idle_ms)
    s = _sessions(summary)
    return s.select(
        "a_ip",
        "a_port",
        "b_ip",
        "b_port",
        "protocol",
        "vlan_id",
        F.col("session_start").alias("first_ms"),
        F.col("session_end").alias("last_ms"),
        F.col("packets").cast("long").alias("packets"),
        F.col("bytes").cast("long").alias("bytes"),
    )


def _stats(value: Column, cond: Column | None, prefix: str, kind: str) -> list[Column]:
    """min, max, mean and sample stddev of value where cond holds, 0 when undefined."""
    v = value if cond is None else F.when(cond, value)
    mn = F.coalesce(F.min(v), F.lit(0))
    mx = F.coalesce(F.max(v), F.lit(0))
    mean = F.coalesce(F.avg(v), F.lit(0.0))
    sd = F.coalesce(F.stddev_samp(v), F.lit(0.0))
    if kind == "ps":
        return [
            mn.cast("long").alias(f"{prefix}_min_ps"),
            mx.cast("long").alias(f"{prefix}_max_ps"),
            mean.cast("double").alias(f"{prefix}_mean_ps"),
            sd.cast("double").alias(f"{prefix}_stddev_ps"),
        ]
    return [
        mean.cast("double").alias(f"{prefix}_mean_piat_ms"),
        sd.cast("double").alias(f"{prefix}_stddev_piat_ms"),
        mx.cast("double").alias(f"{prefix}_max_piat_ms"),
        mn.cast("double").alias(f"{prefix}_min_piat_ms"),
    ]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _flag(mask: int) -> Column:
    return F.col("tcp_flags").bitwiseAND(F.lit(mask)) != 0


IDENTITY = ["src_ip", "src_port", "dst_ip", "dst_port", "vlan_id", "first_seen_ms"]


def aggregate_flows(assigned: DataFrame, stats: bool = True) -> DataFrame:
    """Aggregate assigned packets into flow records: identity and the 42 features in order.

    With ``stats=False`` only protocol and the five volume and duration features are computed, as a
    meter without statistical analysis reports them.
    """
    fwd = F.col("direction") == 0
    bwd = F.col("direction") == 1
    size = F.col("size")
    aggs = [
        _count_if(fwd).alias("src2dst_packets"),
        _count_if(bwd).alias("dst2src_packets"),
        F.coalesce(F.sum(F.when(fwd, size)), F.lit(0)).cast("long").alias("src2dst_bytes"),
        F.coalesce(F.sum(F.when(bwd, size)), F.lit(0)).cast("long").alias("dst2src_bytes"),
        (F.max("ts_ms") - F.min("ts_ms")).cast("long").alias("bidirectional_duration_ms"),
    ]
    if stats:
        aggs += [
            *_stats(size, None, "bidirectional", "ps"),
            *_stats(size, fwd, "src2dst", "ps"),
            *_stats(size, bwd, "dst2src", "ps"),
            *_stats(F.col("piat"), None, "bidirectional", "piat"),
            *_stats(F.col("dir_piat"), fwd, "src2dst", "piat"),
            *_stats(F.col("dir_piat"), bwd, "dst2src", "piat"),
            *[_count_if(_flag(m)).alias(f"bidirectional_{n}_packets") for n, m in FLAG_BITS],
            _count_if(fwd & _flag(8)).alias("src2dst_psh_packets"),
            _count_if(bwd & _flag(8)).alias("dst2src_psh_packets"),
            _count_if(fwd & _flag(32)).alias("src2dst_urg_packets"),
            _count_if(bwd & _flag(32)).alias("dst2src_urg_packets"),
        ]
    flows = assigned.groupBy(
        "src_ip",
        "src_port",
        "dst_ip",
        "dst_port",
        "vlan_id",
        F.col("flow_start").alias("first_seen_ms"),
        "protocol",
    ).agg(*aggs)
    return flows.select(*IDENTITY, *(FEATURES if stats else FEATURES[:6]))


def flow_table(packets: DataFrame, stats: bool = True, **timeouts) -> DataFrame:
    """The flow record of every flow: identity plus the 42 ordered features, or with
    ``stats=False`` only protocol, volume and duration, as a meter without statistics reports."""
    return aggregate_flows(assign_flows(packets, **timeouts), stats=stats)


def flow_volume(flows: DataFrame) -> DataFrame:
    """Identity, protocol and the six volume features."""
    return flows.select(*IDENTITY, *FEATURES[:6])


def flow_size_stats(flows: DataFrame) -> DataFrame:
    """Identity, protocol and the twelve packet-size statistics."""
    return flows.select(*IDENTITY, "protocol", *FEATURES[6:18])


def flow_piat_stats(flows: DataFrame) -> DataFrame:
    """Identity, protocol and the twelve inter-arrival statistics."""
    return flows.select(*IDENTITY, "protocol", *FEATURES[18:30])


def flow_tcp_flags(flows: DataFrame) -> DataFrame:
    """Identity, protocol and the twelve TCP flag counts."""
    return flows.select(*IDENTITY, "protocol", *FEATURES[30:42])
