"""Host reports: what each address did in the metered traffic, and the attacks each address suffered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators import flows as fl
from flowlens.schema import BENIGN
from flowlens.sources.tables import read_table

INCIDENT_GAP_MS = 600_000


def activity(flows: DataFrame) -> DataFrame:
    """One row per address that starts or receives a flow: flow counts, peers, contacted services, bytes and times.

    `flows` are metered flows with their volume features. A flow from an address to itself counts on both sides.
    """
    last_ms = F.col("first_seen_ms") + F.col("bidirectional_duration_ms")
    service = F.struct("dst_ip", "dst_port", "protocol")

    def side(started: bool):
        own, other = ("src", "dst") if started else ("dst", "src")
        return F.struct(
            F.col(f"{own}_ip").alias("ip"),
            F.col(f"{other}_ip").alias("peer"),
            F.lit(started).alias("started"),
            F.when(F.lit(started), service).alias("service"),
            (F.lit(started) & (F.col("dst2src_packets") == 0)).alias("unanswered"),
            F.col(f"{own}2{other}_bytes").alias("sent"),
            F.col(f"{other}2{own}_bytes").alias("received"),
            F.col("first_seen_ms").alias("first_ms"),
            last_ms.alias("last_ms"),
        )

    sides = flows.select(F.explode(F.array(side(True), side(False))).alias("s")).select("s.*")
    return sides.groupBy("ip").agg(
        F.count_if("started").alias("flows_started"),
        F.count_if(~F.col("started")).alias("flows_received"),
        F.count_distinct(F.when(F.col("peer") != F.col("ip"), F.col("peer"))).alias("peers"),
        F.count_distinct("service").alias("services_contacted"),
        F.count_if("unanswered").alias("unanswered"),
        F.sum("sent").alias("bytes_sent"),
        F.sum("received").alias("bytes_received"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )


def incidents(flows: DataFrame, gap_ms: int = INCIDENT_GAP_MS) -> DataFrame:
    """One row per attacked address and unbroken stretch of attack, from labelled flows.

    An incident ends when no attack flow on the address is open or starts for `gap_ms`. Flows that start in the
    same `gap_ms` of the clock therefore always share an incident, so incidents are decided on one row per address
    and such cell, and an address under heavy attack never has all its flows in one task.
    """
    start, end = F.col("bidirectional_first_seen_ms"), F.col("bidirectional_last_seen_ms")
    attacks = flows.where(~F.col("label").eqNullSafe(F.lit(BENIGN))).dropDuplicates(["flow_id"])
    cells = attacks.groupBy("dst_ip", F.floor(start / gap_ms).alias("cell"), "src_ip").agg(
        F.min(start).alias("start_ms"),
        F.max(F.greatest(start, end)).alias("end_ms"),
        F.count("*").alias("flows"),
        F.sum(F.coalesce("src2dst_packets", F.lit(0)) + F.coalesce("dst2src_packets", F.lit(0))).alias("packets"),
        F.sum(F.coalesce("src2dst_bytes", F.lit(0)) + F.coalesce("dst2src_bytes", F.lit(0))).alias("bytes"),
        F.collect_set("label").alias("labels"),
    )
    by_time = Window.partitionBy("dst_ip").orderBy("cell")
    spans = cells.groupBy("dst_ip", "cell").agg(F.min("start_ms").alias("first"), F.max("end_ms").alias("last"))
    reached = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") >= reached + gap_ms, F.lit(True))
    numbered = spans.withColumn("opens", opens.cast("int")).select("dst_ip", "cell", F.sum("opens").over(by_time).alias("incident"))
    per_source = cells.join(numbered, ["dst_ip", "cell"])
    return per_source.groupBy("dst_ip", "incident").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("flows").alias("flows"),
        F.count_distinct("src_ip").alias("sources"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("labels")))).alias("labels"),
    ).drop("incident")


def host_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every host of the packet table, so that scanners, busy servers and heavy senders stand out."""
    return activity(fl.flow_table(read_table(spark, folder, "packets"), stats=False))


def attack_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Condense the labelled flow table's attack flows into incidents."""
    return incidents(read_table(spark, folder, "flow_records"))
