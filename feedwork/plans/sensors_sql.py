"""Reference SQL (DuckDB dialect) for the sensor jobs."""

_INT_FIELDS = ["sensor_ts", "sensor_id"] + [f"sensor_{i}" for i in range(12)]

#: Good readings: every field a JSON integer (in range), one row per msg_offset.
VALID_READINGS = (
    """
WITH _so AS (
  SELECT msg_offset, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM sensor_feed
), _sf AS (
  SELECT msg_offset, arrival_ts,
"""
    + ",\n".join(
        f"         CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{f}') AS {'BIGINT' if f == 'sensor_ts' else 'INTEGER'}) END AS {f}"
        for f in _INT_FIELDS)
    + """
  FROM _so
), readings AS (
  SELECT DISTINCT ON (msg_offset) msg_offset, arrival_ts, sensor_ts AS ts_ms, epoch_ms(sensor_ts) AS sensor_ts,
         sensor_id, """ + ", ".join(f"sensor_{i}" for i in range(12)) + """
  FROM _sf WHERE """ + " AND ".join(f"{f} IS NOT NULL" for f in _INT_FIELDS) + """
  ORDER BY msg_offset
)
""")

#: Good CSV sensor messages: at least four trimmed tokens, integer time and sensor id.
VALID_MESSAGES = r"""
, _mt AS (
  SELECT msg_offset, arrival_ts, string_split(line, ',') AS t FROM sensor_messages WHERE line IS NOT NULL
), _mf AS (
  SELECT msg_offset, arrival_ts, len(t) AS n,
         trim(t[1], ' ' || chr(9) || chr(13) || chr(10)) AS a, trim(t[2], ' ' || chr(9) || chr(13) || chr(10)) AS b,
         trim(t[3], ' ' || chr(9) || chr(13) || chr(10)) AS uuid, trim(t[4], ' ' || chr(9) || chr(13) || chr(10)) AS message
  FROM _mt
), messages AS (
  SELECT msg_offset, arrival_ts, TRY_CAST(a AS BIGINT) AS unixtsd, TRY_CAST(b AS INTEGER) AS sensor_id, uuid, message
  FROM _mf WHERE n >= 4 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
    AND TRY_CAST(b AS INTEGER) IS NOT NULL
)
"""

SENSOR_INGEST = VALID_READINGS + """
SELECT msg_offset, sensor_ts, sensor_id, """ + ", ".join(f"sensor_{i}" for i in range(12)) + """ FROM readings
"""

SENSOR_EVENT_COUNTS = VALID_READINGS + "SELECT sensor_id, count(*) AS msg_no FROM readings GROUP BY 1"

SENSOR_THRESHOLD = VALID_READINGS + """
SELECT msg_offset, sensor_ts, sensor_id, sensor_0 FROM readings WHERE sensor_0 >= 50
"""

SENSOR_RANGE_SPLIT = VALID_READINGS + """
SELECT msg_offset, 'A' AS branch, sensor_id, sensor_0 FROM readings WHERE sensor_id <= 11 AND sensor_id >= 77
UNION ALL
SELECT msg_offset, 'B', sensor_id, sensor_0 FROM readings WHERE sensor_id >= 56 AND sensor_id <= 55
UNION ALL
SELECT msg_offset, 'C', sensor_id, sensor_0 FROM readings WHERE sensor_id >= 56 AND sensor_id >= 55
"""

SENSOR_GEO = VALID_READINGS + """
SELECT r.msg_offset, r.sensor_ts, r.sensor_id, r.sensor_0 AS pressure, r.sensor_1 AS torsion, s.city, s.lat, s.lon
FROM readings r JOIN sensor_sites s ON r.sensor_id = s.site_id
"""

SENSOR_RUNNING = VALID_READINGS + """
SELECT msg_offset, sensor_id,
       count(*) OVER w AS run_count, sum(sensor_0) OVER w AS run_sum
FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ts, msg_offset ROWS UNBOUNDED PRECEDING)
"""

SENSOR_PAIR_AVERAGE = VALID_READINGS + """
, _n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_ts, msg_offset) AS rn FROM readings)
SELECT sensor_id, (rn - 1) // 2 + 1 AS group_no, CAST(floor(sum(sensor_0) / 2) AS BIGINT) AS avg_value,
       arg_max(msg_offset, rn) AS last_offset
FROM _n GROUP BY 1, 2 HAVING count(*) = 2
"""

SENSOR_RESCALE = VALID_READINGS + """
SELECT msg_offset, sensor_id, sensor_ts, CAST(floor(sensor_0 * 1000 + 0.5) AS BIGINT) AS scaled FROM readings
"""

SENSOR_ZSCORE = VALID_READINGS + """
, _s AS (
  SELECT *, avg(sensor_0) OVER w AS mean, stddev_samp(sensor_0) OVER w AS std, count(sensor_0) OVER w AS hist
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, msg_offset ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT msg_offset, sensor_id, sensor_ts, sensor_0, mean, std, (sensor_0 - mean) / std AS z
FROM _s WHERE hist >= 10 AND std > 0 AND abs(sensor_0 - mean) > 3 * std
"""

SENSOR_SILENCE = VALID_READINGS + """
, _l AS (SELECT sensor_id, sensor_ts, lag(sensor_ts) OVER (PARTITION BY sensor_id ORDER BY sensor_ts) AS prev FROM readings)
SELECT sensor_id, prev AS gap_start, sensor_ts AS gap_end, (epoch_ms(sensor_ts) - epoch_ms(prev)) / 1000.0 AS gap_seconds
FROM _l WHERE prev IS NOT NULL AND epoch_ms(sensor_ts) - epoch_ms(prev) > 300000
"""

MESSAGE_PARSE = VALID_READINGS + VALID_MESSAGES + """
SELECT msg_offset, unixtsd, sensor_id, uuid, message FROM messages
"""

MESSAGE_UUID_DEDUP = VALID_READINGS + VALID_MESSAGES + """
SELECT lower(uuid) AS uuid, arg_min(msg_offset, (arrival_ts, msg_offset)) AS msg_offset,
       arg_min(sensor_id, (arrival_ts, msg_offset)) AS sensor_id, arg_min(unixtsd, (arrival_ts, msg_offset)) AS unixtsd,
       arg_min(message, (arrival_ts, msg_offset)) AS message, count(*) AS copies
FROM messages GROUP BY lower(uuid)
"""

SENSOR_MESSAGE_JOIN = VALID_READINGS + VALID_MESSAGES + """
SELECT r.msg_offset AS iot_offset, m.msg_offset, epoch_ms(r.ts_ms - r.ts_ms % 10000) AS window_start, r.sensor_id,
       r.sensor_ts, m.unixtsd, m.uuid, m.message, r.sensor_0
FROM readings r JOIN messages m
  ON r.sensor_id = m.sensor_id AND r.ts_ms - r.ts_ms % 10000 = m.unixtsd - m.unixtsd % 10000
"""

MESSAGE_LOCATIONS = VALID_READINGS + VALID_MESSAGES + """
SELECT m.msg_offset, 'ok' AS type, 'message enrichment' AS subtype, m.unixtsd AS sensor_ts, m.uuid, m.sensor_id,
       m.message, trim(s.city) AS location
FROM messages m JOIN sensor_sites s ON m.sensor_id = s.site_id
"""

SENSOR_LATEST = VALID_READINGS + """
SELECT DISTINCT ON (sensor_id) sensor_id, sensor_ts, msg_offset, """ + ", ".join(f"sensor_{i}" for i in range(12)) + """
FROM readings ORDER BY sensor_id, ts_ms DESC, msg_offset DESC
"""
