"""Reference SQL (DuckDB, over `packets` and `services` views) for the traffic reports in ``metering``."""

from flowlens.operators.flow_sql import FLOW_CTES_SQL

APPLICATION_TRAFFIC_WINDOWS_SQL = FLOW_CTES_SQL + """,
svc AS (SELECT protocol, port, arg_min(application_name, service_id) AS app FROM services GROUP BY ALL),
named AS (
  SELECT flows.*, coalesce(d.app, s.app, 'Unknown') AS application_name
  FROM flows LEFT JOIN svc d ON d.protocol = flows.protocol AND d.port = flows.dst_port
             LEFT JOIN svc s ON s.protocol = flows.protocol AND s.port = flows.src_port
)
SELECT application_name, CAST(first_seen_ms // 300000 * 300000 AS BIGINT) AS window_start_ms,
       CAST(count(*) AS BIGINT) AS flows,
       CAST(sum(src2dst_packets + dst2src_packets) AS BIGINT) AS packets,
       CAST(sum(src2dst_bytes + dst2src_bytes) AS BIGINT) AS bytes
FROM named GROUP BY ALL
"""

TOP_TALKERS_SQL = FLOW_CTES_SQL + """
SELECT src_ip, CAST(count(*) AS BIGINT) AS flows,
       CAST(sum(src2dst_packets + dst2src_packets) AS BIGINT) AS packets,
       CAST(sum(src2dst_bytes + dst2src_bytes) AS BIGINT) AS bytes
FROM flows GROUP BY src_ip ORDER BY bytes DESC, src_ip ASC LIMIT 20
"""
