"""Reference SQL (DuckDB, over `packets` and `flow_records` views) for the reports in ``hosts``."""

from flowlens.operators.flow_sql import FLOW_CTES_SQL

HOST_ACTIVITY_SQL = FLOW_CTES_SQL + """,
sides AS (
  SELECT src_ip AS ip, dst_ip AS peer, true AS started, concat_ws('|', dst_ip, dst_port, protocol) AS service,
         dst2src_packets = 0 AS unanswered, src2dst_bytes AS sent, dst2src_bytes AS received,
         first_seen_ms, first_seen_ms + bidirectional_duration_ms AS last_seen_ms FROM flows
  UNION ALL
  SELECT dst_ip, src_ip, false, NULL, false, dst2src_bytes, src2dst_bytes,
         first_seen_ms, first_seen_ms + bidirectional_duration_ms FROM flows
)
SELECT ip, count(*) FILTER (started) AS flows_started, count(*) FILTER (NOT started) AS flows_received,
       count(DISTINCT peer) FILTER (peer <> ip) AS peers, count(DISTINCT service) AS services_contacted,
       count(*) FILTER (unanswered) AS unanswered, CAST(sum(sent) AS BIGINT) AS bytes_sent,
       CAST(sum(received) AS BIGINT) AS bytes_received, min(first_seen_ms) AS first_ms, max(last_seen_ms) AS last_ms
FROM sides GROUP BY ip
"""

ATTACK_INCIDENTS_SQL = """
WITH attacks AS (
  SELECT DISTINCT ON (flow_id) *, bidirectional_first_seen_ms AS s,
         greatest(bidirectional_first_seen_ms, bidirectional_last_seen_ms) AS e
  FROM flow_records WHERE label IS DISTINCT FROM 'BENIGN'
),
starts AS (SELECT dst_ip, s, max(e) AS e FROM attacks GROUP BY ALL),
reached AS (
  SELECT *, max(e) OVER (PARTITION BY dst_ip ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM starts
),
numbered AS (
  SELECT dst_ip, s, sum(CASE WHEN before IS NULL OR s >= before + 600000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY dst_ip ORDER BY s) AS incident FROM reached
)
SELECT dst_ip, min(s) AS start_ms, max(e) AS end_ms, count(*) AS flows, count(DISTINCT src_ip) AS sources,
       CAST(sum(coalesce(src2dst_packets, 0) + coalesce(dst2src_packets, 0)) AS BIGINT) AS packets,
       CAST(sum(coalesce(src2dst_bytes, 0) + coalesce(dst2src_bytes, 0)) AS BIGINT) AS bytes,
       coalesce(list_sort(list(DISTINCT label) FILTER (label IS NOT NULL)), []) AS labels
FROM attacks JOIN numbered USING (dst_ip, s) GROUP BY dst_ip, incident
"""
