"""Reference SQL for the flow meter, for DuckDB over a `packets` view (and `services`).

It states the flow rules directly: sessions by a running maximum of idle-gap starts, and the
active-timeout recurrence as a recursive CTE that jumps from each flow start to the first packet at
least 1,800,000 ms later. Tests compare the Spark plans in ``flows`` with it.
"""

FLOW_CTES_SQL = """
WITH RECURSIVE
dp AS (
  SELECT DISTINCT packet_id, ts_ms, protocol, vlan_id, src_ip, coalesce(src_port, 0) AS sp,
         dst_ip, coalesce(dst_port, 0) AS dpt, size, coalesce(tcp_flags, 0) AS fl
  FROM packets
),
cp AS (
  SELECT packet_id, ts_ms, protocol, vlan_id, size, fl,
         CASE WHEN src_ip < dst_ip OR (src_ip = dst_ip AND sp <= dpt) THEN src_ip ELSE dst_ip END AS a_ip,
         CASE WHEN src_ip < dst_ip OR (src_ip = dst_ip AND sp <= dpt) THEN sp ELSE dpt END AS a_port,
         CASE WHEN src_ip < dst_ip OR (src_ip = dst_ip AND sp <= dpt) THEN dst_ip ELSE src_ip END AS b_ip,
         CASE WHEN src_ip < dst_ip OR (src_ip = dst_ip AND sp <= dpt) THEN dpt ELSE sp END AS b_port,
         CASE WHEN src_ip < dst_ip OR (src_ip = dst_ip AND sp <= dpt) THEN 0 ELSE 1 END AS side
  FROM dp
),
gp AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY protocol, vlan_id, a_ip, a_port, b_ip, b_port
                                     ORDER BY ts_ms, packet_id) AS gap
  FROM cp
),
sp AS (
  SELECT *, max(CASE WHEN gap IS NULL OR gap >= 120000 THEN ts_ms END)
              OVER (PARTITION BY protocol, vlan_id, a_ip, a_port, b_ip, b_port
                    ORDER BY ts_ms, packet_id ROWS UNBOUNDED PRECEDING) AS sess
  FROM gp
),
chain(protocol, vlan_id, a_ip, a_port, b_ip, b_port, sess, fs) AS (
  SELECT DISTINCT protocol, vlan_id, a_ip, a_port, b_ip, b_port, sess, sess FROM sp
  UNION ALL
  SELECT c.protocol, c.vlan_id, c.a_ip, c.a_port, c.b_ip, c.b_port, c.sess, min(s.ts_ms)
  FROM chain c JOIN sp s
    ON s.protocol = c.protocol AND s.vlan_id = c.vlan_id AND s.a_ip = c.a_ip AND s.a_port = c.a_port
   AND s.b_ip = c.b_ip AND s.b_port = c.b_port AND s.sess = c.sess AND s.ts_ms >= c.fs + 1800000
  GROUP BY ALL
),
fp AS (
  SELECT s.*, (SELECT max(c.fs) FROM chain c
               WHERE c.protocol = s.protocol AND c.vlan_id = s.vlan_id AND c.a_ip = s.a_ip
                 AND c.a_port = s.a_port AND c.b_ip = s.b_ip AND c.b_port = s.b_port
                 AND c.sess = s.sess AND c.fs <= s.ts_ms) AS fs
  FROM sp s
),
fo AS (
  SELECT *, first_value(side) OVER (PARTITION BY protocol, vlan_id, a_ip, a_port, b_ip, b_port, fs
                                    ORDER BY ts_ms, packet_id) AS first_side
  FROM fp
),
ap AS (
  SELECT packet_id, ts_ms, protocol, vlan_id, size, fl, fs AS first_seen_ms,
         CASE WHEN side = first_side THEN 0 ELSE 1 END AS dir,
         CASE WHEN first_side = 0 THEN a_ip ELSE b_ip END AS src_ip,
         CASE WHEN first_side = 0 THEN a_port ELSE b_port END AS src_port,
         CASE WHEN first_side = 0 THEN b_ip ELSE a_ip END AS dst_ip,
         CASE WHEN first_side = 0 THEN b_port ELSE a_port END AS dst_port
  FROM fo
),
gaps AS (
  SELECT *,
    ts_ms - lag(ts_ms) OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port, protocol, vlan_id, first_seen_ms
                             ORDER BY ts_ms, packet_id) AS piat,
    ts_ms - lag(ts_ms) OVER (PARTITION BY src_ip, src_port, dst_ip, dst_port, protocol, vlan_id, first_seen_ms, dir
                             ORDER BY ts_ms, packet_id) AS dpiat
  FROM ap
),
flows AS (
  SELECT src_ip, src_port, dst_ip, dst_port, vlan_id, first_seen_ms, protocol,
    CAST(count(*) FILTER (WHERE dir = 0) AS BIGINT) AS src2dst_packets,
    CAST(count(*) FILTER (WHERE dir = 1) AS BIGINT) AS dst2src_packets,
    CAST(coalesce(sum(size) FILTER (WHERE dir = 0), 0) AS BIGINT) AS src2dst_bytes,
    CAST(coalesce(sum(size) FILTER (WHERE dir = 1), 0) AS BIGINT) AS dst2src_bytes,
    CAST(max(ts_ms) - min(ts_ms) AS BIGINT) AS bidirectional_duration_ms,
    CAST(min(size) AS BIGINT) AS bidirectional_min_ps,
    CAST(max(size) AS BIGINT) AS bidirectional_max_ps,
    avg(size) AS bidirectional_mean_ps,
    coalesce(stddev_samp(size), 0) AS bidirectional_stddev_ps,
    CAST(coalesce(max(size) FILTER (WHERE dir = 0), 0) AS BIGINT) AS src2dst_max_ps,
    CAST(coalesce(min(size) FILTER (WHERE dir = 0), 0) AS BIGINT) AS src2dst_min_ps,
    coalesce(avg(size) FILTER (WHERE dir = 0), 0) AS src2dst_mean_ps,
    coalesce(stddev_samp(size) FILTER (WHERE dir = 0), 0) AS src2dst_stddev_ps,
    CAST(coalesce(max(size) FILTER (WHERE dir = 1), 0) AS BIGINT) AS dst2src_max_ps,
    CAST(coalesce(min(size) FILTER (WHERE dir = 1), 0) AS BIGINT) AS dst2src_min_ps,
    coalesce(avg(size) FILTER (WHERE dir = 1), 0) AS dst2src_mean_ps,
    coalesce(stddev_samp(size) FILTER (WHERE dir = 1), 0) AS dst2src_stddev_ps,
    coalesce(avg(piat), 0) AS bidirectional_mean_piat_ms,
    coalesce(stddev_samp(piat), 0) AS bidirectional_stddev_piat_ms,
    CAST(coalesce(max(piat), 0) AS DOUBLE) AS bidirectional_max_piat_ms,
    CAST(coalesce(min(piat), 0) AS DOUBLE) AS bidirectional_min_piat_ms,
    coalesce(avg(dpiat) FILTER (WHERE dir = 0), 0) AS src2dst_mean_piat_ms,
    coalesce(stddev_samp(dpiat) FILTER (WHERE dir = 0), 0) AS src2dst_stddev_piat_ms,
    CAST(coalesce(max(dpiat) FILTER (WHERE dir = 0), 0) AS DOUBLE) AS src2dst_max_piat_ms,
    CAST(coalesce(min(dpiat) FILTER (WHERE dir = 0), 0) AS DOUBLE) AS src2dst_min_piat_ms,
    coalesce(avg(dpiat) FILTER (WHERE dir = 1), 0) AS dst2src_mean_piat_ms,
    coalesce(stddev_samp(dpiat) FILTER (WHERE dir = 1), 0) AS dst2src_stddev_piat_ms,
    CAST(coalesce(max(dpiat) FILTER (WHERE dir = 1), 0) AS DOUBLE) AS dst2src_max_piat_ms,
    CAST(coalesce(min(dpiat) FILTER (WHERE dir = 1), 0) AS DOUBLE) AS dst2src_min_piat_ms,
    CAST(count(*) FILTER (WHERE fl & 1 <> 0) AS BIGINT) AS bidirectional_fin_packets,
    CAST(count(*) FILTER (WHERE fl & 2 <> 0) AS BIGINT) AS bidirectional_syn_packets,
    CAST(count(*) FILTER (WHERE fl & 4 <> 0) AS BIGINT) AS bidirectional_rst_packets,
    CAST(count(*) FILTER (WHERE fl & 8 <> 0) AS BIGINT) AS bidirectional_psh_packets,
    CAST(count(*) FILTER (WHERE fl & 16 <> 0) AS BIGINT) AS bidirectional_ack_packets,
    CAST(count(*) FILTER (WHERE fl & 32 <> 0) AS BIGINT) AS bidirectional_urg_packets,
    CAST(count(*) FILTER (WHERE fl & 128 <> 0) AS BIGINT) AS bidirectional_cwr_packets,
    CAST(count(*) FILTER (WHERE fl & 64 <> 0) AS BIGINT) AS bidirectional_ece_packets,
    CAST(count(*) FILTER (WHERE dir = 0 AND fl & 8 <> 0) AS BIGINT) AS src2dst_psh_packets,
    CAST(count(*) FILTER (WHERE dir = 1 AND fl & 8 <> 0) AS BIGINT) AS dst2src_psh_packets,
    CAST(count(*) FILTER (WHERE dir = 0 AND fl & 32 <> 0) AS BIGINT) AS src2dst_urg_packets,
    CAST(count(*) FILTER (WHERE dir = 1 AND fl & 32 <> 0) AS BIGINT) AS dst2src_urg_packets
  FROM gaps
  GROUP BY src_ip, src_port, dst_ip, dst_port, vlan_id, first_seen_ms, protocol
)
"""

FLOW_TABLE_SQL = FLOW_CTES_SQL + "SELECT * FROM flows"

PACKET_FLOW_ASSIGN_SQL = FLOW_CTES_SQL + """
SELECT packet_id, src_ip, src_port, dst_ip, dst_port, vlan_id, first_seen_ms, protocol,
       CASE WHEN dir = 0 THEN 'src2dst' ELSE 'dst2src' END AS direction
FROM ap
"""

IDLE_SESSIONS_SQL = FLOW_CTES_SQL + """
SELECT a_ip, a_port, b_ip, b_port, protocol, vlan_id, sess AS first_ms, max(ts_ms) AS last_ms,
       CAST(count(*) AS BIGINT) AS packets, CAST(sum(size) AS BIGINT) AS bytes
FROM sp GROUP BY a_ip, a_port, b_ip, b_port, protocol, vlan_id, sess
"""

_IDENT = "src_ip, src_port, dst_ip, dst_port, vlan_id, first_seen_ms, protocol"

FLOW_VOLUME_SQL = FLOW_CTES_SQL + f"""
SELECT {_IDENT}, src2dst_packets, dst2src_packets, src2dst_bytes, dst2src_bytes, bidirectional_duration_ms
FROM flows
"""

FLOW_SIZE_STATS_SQL = FLOW_CTES_SQL + f"""
SELECT {_IDENT}, bidirectional_min_ps, bidirectional_max_ps, bidirectional_mean_ps, bidirectional_stddev_ps,
       src2dst_max_ps, src2dst_min_ps, src2dst_mean_ps, src2dst_stddev_ps,
       dst2src_max_ps, dst2src_min_ps, dst2src_mean_ps, dst2src_stddev_ps
FROM flows
"""

FLOW_PIAT_STATS_SQL = FLOW_CTES_SQL + f"""
SELECT {_IDENT}, bidirectional_mean_piat_ms, bidirectional_stddev_piat_ms, bidirectional_max_piat_ms,
       bidirectional_min_piat_ms, src2dst_mean_piat_ms, src2dst_stddev_piat_ms, src2dst_max_piat_ms,
       src2dst_min_piat_ms, dst2src_mean_piat_ms, dst2src_stddev_piat_ms, dst2src_max_piat_ms,
       dst2src_min_piat_ms
FROM flows
"""

FLOW_TCP_FLAGS_SQL = FLOW_CTES_SQL + f"""
SELECT {_IDENT}, bidirectional_fin_packets, bidirectional_syn_packets, bidirectional_rst_packets,
       bidirectional_psh_packets, bidirectional_ack_packets, bidirectional_urg_packets,
       bidirectional_cwr_packets, bidirectional_ece_packets, src2dst_psh_packets, dst2src_psh_packets,
       src2dst_urg_packets, dst2src_urg_packets
FROM flows
"""
