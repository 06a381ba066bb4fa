"""Reference SQL for the exploration queries, for DuckDB over a `flow_records` view (and `services`).

Each constant states what the matching function in ``exploration`` or ``metering`` returns; tests
run both and compare the rows.
"""

_FEATURES = (
    "protocol, src2dst_packets, dst2src_packets, src2dst_bytes, dst2src_bytes, bidirectional_duration_ms, "
    "bidirectional_min_ps, bidirectional_max_ps, bidirectional_mean_ps, bidirectional_stddev_ps, "
    "src2dst_max_ps, src2dst_min_ps, src2dst_mean_ps, src2dst_stddev_ps, dst2src_max_ps, dst2src_min_ps, "
    "dst2src_mean_ps, dst2src_stddev_ps, bidirectional_mean_piat_ms, bidirectional_stddev_piat_ms, "
    "bidirectional_max_piat_ms, bidirectional_min_piat_ms, src2dst_mean_piat_ms, src2dst_stddev_piat_ms, "
    "src2dst_max_piat_ms, src2dst_min_piat_ms, dst2src_mean_piat_ms, dst2src_stddev_piat_ms, "
    "dst2src_max_piat_ms, dst2src_min_piat_ms, bidirectional_fin_packets, bidirectional_syn_packets, "
    "bidirectional_rst_packets, bidirectional_psh_packets, bidirectional_ack_packets, "
    "bidirectional_urg_packets, bidirectional_cwr_packets, bidirectional_ece_packets, "
    "src2dst_psh_packets, dst2src_psh_packets, src2dst_urg_packets, dst2src_urg_packets"
)
_FLOATS = [
    "bidirectional_mean_ps", "bidirectional_stddev_ps", "src2dst_mean_ps", "src2dst_stddev_ps",
    "dst2src_mean_ps", "dst2src_stddev_ps", "bidirectional_mean_piat_ms", "bidirectional_stddev_piat_ms",
    "bidirectional_max_piat_ms", "bidirectional_min_piat_ms", "src2dst_mean_piat_ms",
    "src2dst_stddev_piat_ms", "src2dst_max_piat_ms", "src2dst_min_piat_ms", "dst2src_mean_piat_ms",
    "dst2src_stddev_piat_ms", "dst2src_max_piat_ms", "dst2src_min_piat_ms",
]
_ALL = [c.strip() for c in _FEATURES.split(",")]



def _nan(c: str) -> str:
    """NaN test; spelled through isfinite/isinf, which hold for every NaN bit pattern."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


# No null among the 42 features and application_name, no NaN among float features.
_CLEAN = " AND ".join(
    [f"{c} IS NOT NULL" for c in _ALL + ["application_name"]] + [f"NOT {_nan(c)}" for c in _FLOATS]
)
# The 42 features and the label present, every float feature finite.
_READY = " AND ".join([f"{c} IS NOT NULL" for c in _ALL + ["label"]] + [f"isfinite({c})" for c in _FLOATS])

FEATURE_SELECT_SQL = f"SELECT {_FEATURES}, label FROM flow_records"

MISSING_VALUE_ROWS_SQL = (
    "SELECT flow_id, missing_columns FROM (SELECT flow_id, CAST("
    + " + ".join(
        [
            f"(CASE WHEN {c} IS NULL{' OR ' + _nan(c) if c in _FLOATS else ''} THEN 1 ELSE 0 END)"
            for c in _ALL + ["application_name", "label"]
        ]
    )
    + " AS INTEGER) AS missing_columns FROM flow_records) WHERE missing_columns > 0"
)

DROP_INCOMPLETE_FLOWS_SQL = f"SELECT flow_id, {_FEATURES}, label FROM flow_records WHERE {_READY}"

LABEL_BINARIZE_SQL = """
SELECT DISTINCT flow_id, label,
       CASE WHEN label IS NOT DISTINCT FROM 'BENIGN' THEN 'BENIGN' ELSE 'ANOMALY' END AS label_binary
FROM flow_records
"""

FLOW_APPLICATION_SQL = """
WITH f AS (SELECT DISTINCT flow_id, protocol, coalesce(src_port, 0) AS sp, coalesce(dst_port, 0) AS dp
           FROM flow_records),
svc AS (SELECT protocol, port, arg_min(application_name, service_id) AS app,
               arg_min(category, service_id) AS cat FROM services GROUP BY protocol, port)
SELECT f.flow_id, coalesce(d.app, s.app, 'Unknown') AS application_name,
       CASE WHEN d.app IS NOT NULL THEN d.cat ELSE s.cat END AS category
FROM f LEFT JOIN svc d ON d.protocol = f.protocol AND d.port = f.dp
       LEFT JOIN svc s ON s.protocol = f.protocol AND s.port = f.sp
"""

CATEGORY_INDEX_SQL = f"""
SELECT application_name, flows,
       CAST(row_number() OVER (ORDER BY flows DESC, application_name ASC) - 1 AS INTEGER) AS idx
FROM (SELECT application_name, CAST(count(*) AS BIGINT) AS flows FROM flow_records WHERE {_CLEAN}
      GROUP BY application_name)
"""

LABEL_INDEX_SQL = f"""
SELECT label_binary, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, label_binary ASC) - 1 AS INTEGER) AS label_idx
FROM (SELECT CASE WHEN label = 'BENIGN' THEN 'BENIGN' ELSE 'ANOMALY' END AS label_binary,
             CAST(count(*) AS BIGINT) AS rows
      FROM flow_records WHERE {_READY} GROUP BY 1)
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT DISTINCT flow_id,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(flow_id AS VARCHAR)), 1, 8)) AS UBIGINT)
            < 0.7 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM flow_records WHERE {_READY}
"""

CATEGORY_ENCODING_KEEP_SQL = f"""
WITH idx AS (
  SELECT application_name, row_number() OVER (ORDER BY n DESC, application_name ASC) - 1 AS i
  FROM (SELECT application_name, count(*) AS n FROM flow_records WHERE {_CLEAN} GROUP BY 1)
)
SELECT DISTINCT f.flow_id, f.application_name,
       CAST(coalesce(idx.i, (SELECT count(*) FROM idx)) AS INTEGER) AS application_name_idx
FROM flow_records f LEFT JOIN idx ON idx.application_name = f.application_name
"""

CLEAN_FLOW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows FROM flow_records WHERE {_CLEAN}"

APPLICATION_FLOW_COUNTS_SQL = f"""
SELECT application_name, CAST(count(*) AS BIGINT) AS flows FROM flow_records WHERE {_CLEAN}
GROUP BY application_name
"""

APPLICATION_SHARE_SQL = f"""
SELECT application_name, flows, 100.0 * flows / sum(flows) OVER () AS share_pct
FROM (SELECT application_name, CAST(count(*) AS BIGINT) AS flows FROM flow_records WHERE {_CLEAN}
      GROUP BY application_name)
"""

LABEL_CLASS_COUNTS_SQL = """
SELECT label, CASE WHEN label IS NOT DISTINCT FROM 'BENIGN' THEN 'BENIGN' ELSE 'ANOMALY' END AS label_binary,
       CAST(count(*) AS BIGINT) AS flows
FROM flow_records GROUP BY label
"""

_BOX_COLUMNS = ["src2dst_packets", "dst2src_packets", "src2dst_bytes", "dst2src_bytes", "bidirectional_duration_ms"]


def _box_sql(values: str) -> str:
    return f"""
WITH v AS ({values}),
q AS (SELECT column_name, CAST(count(*) AS BIGINT) AS rows, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.rows, f.q1, f.median, f.q3,
       min(v.value) FILTER (WHERE v.value >= f.lo AND v.value <= f.hi) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value >= f.lo AND v.value <= f.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS BIGINT) AS outliers
FROM f JOIN v USING (column_name)
GROUP BY f.column_name, f.rows, f.q1, f.median, f.q3
"""


FEATURE_BOX_STATS_SQL = _box_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM flow_records WHERE {_CLEAN}"
        for c in _BOX_COLUMNS
    )
)

# Scaling by a positive stddev keeps order, so the raw statistics are divided by it.
SCALED_BOX_STATS_SQL = f"""
WITH b AS ({FEATURE_BOX_STATS_SQL}),
c AS (SELECT * FROM flow_records WHERE {_CLEAN}),
s AS (SELECT {" UNION ALL SELECT ".join(f"'{c}' AS column_name, stddev_samp({c}) AS sd FROM c" for c in _BOX_COLUMNS)})
SELECT b.column_name || '_scaled' AS column_name, rows,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE q1 / sd END AS q1,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE median / sd END AS median,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE q3 / sd END AS q3,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE lower_whisker / sd END AS lower_whisker,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE upper_whisker / sd END AS upper_whisker,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0 ELSE outliers END AS outliers
FROM b JOIN s USING (column_name)
"""

FLOW_PREVIEW_SQL = """
SELECT flow_id, application_name, protocol, src2dst_packets, dst2src_packets, label
FROM flow_records ORDER BY flow_id LIMIT 20
"""

FEATURE_SCALE_FACTORS_SQL = f"""
WITH c AS (SELECT * FROM flow_records WHERE {_CLEAN}),
idx AS (SELECT application_name, row_number() OVER (ORDER BY n DESC, application_name ASC) - 1 AS i
        FROM (SELECT application_name, count(*) AS n FROM c GROUP BY 1)),
v AS (SELECT CAST(idx.i AS DOUBLE) AS application_name_idx, c.* FROM c JOIN idx USING (application_name))
SELECT slot, column_name, stddev FROM (
  {" UNION ALL ".join(
      f"SELECT {i} AS slot, '{n}' AS column_name, stddev_samp(CAST({n} AS DOUBLE)) AS stddev FROM v"
      for i, n in enumerate(["application_name_idx"] + _ALL)
  )}
)
"""

FEATURE_ASSEMBLE_SQL = f"""
WITH c AS (SELECT * FROM flow_records WHERE {_CLEAN}),
idx AS (SELECT application_name, row_number() OVER (ORDER BY n DESC, application_name ASC) - 1 AS i
        FROM (SELECT application_name, count(*) AS n FROM c GROUP BY 1))
SELECT flow_id, [CAST(idx.i AS DOUBLE), {", ".join(f"CAST({c} AS DOUBLE)" for c in _ALL)}] AS features_vec
FROM c JOIN idx USING (application_name)
"""

FEATURE_STANDARD_SCALE_SQL = f"""
WITH c AS (SELECT * FROM flow_records WHERE {_CLEAN}),
idx AS (SELECT application_name, row_number() OVER (ORDER BY n DESC, application_name ASC) - 1 AS i
        FROM (SELECT application_name, count(*) AS n FROM c GROUP BY 1)),
v AS (SELECT flow_id, CAST(idx.i AS DOUBLE) AS application_name_idx, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _ALL)}
      FROM c JOIN idx USING (application_name)),
s AS (SELECT {", ".join(f"stddev_samp({n}) AS sd_{n}" for n in ["application_name_idx"] + _ALL)} FROM v)
SELECT flow_id, [{", ".join(
    f"CASE WHEN coalesce(sd_{n}, 0) = 0 THEN 0.0 ELSE {n} / sd_{n} END"
    for n in ["application_name_idx"] + _ALL
)}] AS features_scaled
FROM v, s
"""
