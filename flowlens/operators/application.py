"""Naming a flow's application from the service table (protocol and server port)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def _service_lookup(services: DataFrame) -> DataFrame:
    """One row per (protocol, port): the service with the lowest service_id.

    Numbers that no packet can carry are left out, so ports bound the lookup's size, not the table.
    """
    real = services.where(F.col("protocol").between(0, 255) & F.col("port").between(0, 65535))
    return real.groupBy("protocol", "port").agg(
        F.min_by(F.struct("application_name", "category"), "service_id").alias("svc")
    )


def flow_application(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Add application_name and category: match dst_port, then src_port, else 'Unknown'.

    A null port counts as 0. The lookup holds a row per port at most and is always broadcast, so
    flows to a popular port never meet in one task.
    """
    side = F.broadcast(_service_lookup(services))
    dst = side.select(F.col("protocol").alias("_dp"), F.col("port").alias("_dport"), F.col("svc").alias("_dsvc"))
    src = side.select(F.col("protocol").alias("_sp"), F.col("port").alias("_sport"), F.col("svc").alias("_ssvc"))
    base = flows.drop("application_name", "category")
    out = base.join(
        dst,
        (F.col("protocol") == F.col("_dp")) & (F.coalesce(F.col("dst_port"), F.lit(0)) == F.col("_dport")),
        "left",
    ).join(
        src,
        (F.col("protocol") == F.col("_sp")) & (F.coalesce(F.col("src_port"), F.lit(0)) == F.col("_sport")),
        "left",
    )
    svc = F.coalesce(F.col("_dsvc"), F.col("_ssvc"))
    return out.select(
        *base.columns,
        F.coalesce(svc["application_name"], F.lit(UNKNOWN)).alias("application_name"),
        svc["category"].alias("category"),
    )
