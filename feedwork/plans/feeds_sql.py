"""Reference SQL (DuckDB dialect) for the tag, relay, road, ticket and catalog jobs."""

_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

#: Tag rows: JSON objects with tagname, val and ts all present and non-null.
VALID_TAGS = r"""
WITH _to AS (
  SELECT msg_offset, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM tag_feed
), tags AS (
  SELECT msg_offset, arrival_ts, json_extract_string(j, '$.ts') AS ts_text,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.ts'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMPTZ) END AS ts,
         json_extract_string(j, '$.tagname') AS tagname,
         CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.val')), """ + _NUMBER + r""")
              THEN TRY_CAST(trim(json_extract_string(j, '$.val')) AS DOUBLE) END AS val
  FROM _to
  WHERE json_extract_string(j, '$.ts') IS NOT NULL AND json_extract_string(j, '$.tagname') IS NOT NULL
    AND json_extract_string(j, '$.val') IS NOT NULL
)
"""

TAG_INGEST = VALID_TAGS + "SELECT msg_offset, ts_text, ts, tagname, val FROM tags"

TAG_SELECTION = VALID_TAGS + """
SELECT msg_offset, ts, tagname, val FROM tags WHERE tagname IN ('Sinusoid', 'Sawtooth')
"""

TAG_DENOISE_MEAN = VALID_TAGS + """
SELECT to_timestamp(floor(epoch(ts) / 30) * 30) AS window_start, tagname,
       arg_min(ts_text, (arrival_ts, msg_offset)) AS first_ts, avg(val) AS value, count(*) AS readings
FROM tags WHERE tagname IN ('Sinusoid', 'Sawtooth') AND ts IS NOT NULL AND val IS NOT NULL
GROUP BY 1, 2
"""

#: The fold r1 = x1, rk = (r(k-1) + xk) / k equals sum_k xk (k-1)! / n!.
TAG_DENOISE_FOLD = VALID_TAGS + """
, _w AS (
  SELECT to_timestamp(floor(epoch(ts) / 30) * 30) AS window_start, tagname, ts_text, val, arrival_ts, msg_offset,
         row_number() OVER (PARTITION BY tagname, floor(epoch(ts) / 30) ORDER BY arrival_ts, msg_offset) AS k,
         count(*) OVER (PARTITION BY tagname, floor(epoch(ts) / 30)) AS n
  FROM tags WHERE tagname IN ('Sinusoid', 'Sawtooth') AND ts IS NOT NULL AND val IS NOT NULL
)
SELECT window_start, tagname, arg_min(ts_text, (arrival_ts, msg_offset)) AS first_ts,
       sum(val * exp(lgamma(k) - lgamma(n + 1))) AS value
FROM _w GROUP BY 1, 2
"""

TAG_MINUTE_RESAMPLE = VALID_TAGS + """
, _t AS (SELECT trim(tagname) AS tagname, date_trunc('minute', ts) AS m, val FROM tags WHERE ts IS NOT NULL AND val IS NOT NULL)
, _pm AS (SELECT tagname, m, count(*) AS readings, avg(val) AS mv FROM _t GROUP BY 1, 2)
, _g AS (
  SELECT tagname, unnest(generate_series(min(m), max(m), INTERVAL 1 MINUTE)) AS minute_start FROM _pm GROUP BY 1
)
SELECT g.tagname, g.minute_start, coalesce(p.readings, 0) AS readings,
       last_value(p.mv IGNORE NULLS) OVER (PARTITION BY g.tagname ORDER BY g.minute_start
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean_val,
       p.readings IS NULL AS filled
FROM _g g LEFT JOIN _pm p ON p.tagname = g.tagname AND p.m = g.minute_start
"""

TAG_SMOOTHING = VALID_TAGS.replace("WITH _to", "WITH RECURSIVE _to", 1) + """
, _t AS (
  SELECT msg_offset, trim(tagname) AS tagname, ts, val,
         row_number() OVER (PARTITION BY trim(tagname) ORDER BY ts, msg_offset) AS k
  FROM tags WHERE ts IS NOT NULL AND val IS NOT NULL
), _s AS (
  SELECT tagname, k, val AS s FROM _t WHERE k = 1
  UNION ALL
  SELECT t.tagname, t.k, 0.2 * t.val + 0.8 * s.s FROM _s s JOIN _t t ON t.tagname = s.tagname AND t.k = s.k + 1
)
SELECT t.msg_offset, t.tagname, t.ts, t.val, s.s AS smoothed FROM _t t JOIN _s s USING (tagname, k)
"""

#: Relay lines: 'msg_id' then ':' or '=' and an integer, a comma, then 'Current_time_is:' and the time.
PARSED_RELAY = r"""
WITH _rl AS (
  SELECT msg_offset, arrival_ts, committed, line, strpos(line, ',') AS pos FROM relay_log
), _rp AS (
  SELECT msg_offset, arrival_ts, committed,
         regexp_extract(trim(line[1:pos - 1]), '^msg_id[:=]([+-]?[0-9]+)$', 1) AS id_t,
         trim(line[pos + 1:]) AS tail
  FROM _rl WHERE pos > 0
), relay AS (
  SELECT msg_offset, arrival_ts, committed, CAST(id_t AS BIGINT) AS msg_id,
         trim(tail[17:]) AS current_time, TRY_CAST(trim(tail[17:]) AS TIMESTAMPTZ) AS current_ts
  FROM _rp WHERE id_t <> '' AND starts_with(tail, 'Current_time_is:')
)
"""

RELAY_PARSE = PARSED_RELAY + "SELECT msg_offset, committed, msg_id, current_time, current_ts FROM relay"

COMMITTED_READ = """
SELECT msg_offset, arrival_ts, line, row_number() OVER (ORDER BY arrival_ts, msg_offset) AS seq
FROM relay_log WHERE committed
"""

RELAY_GAPS = PARSED_RELAY + """
, _d AS (SELECT DISTINCT msg_id FROM relay WHERE committed)
, _n AS (SELECT msg_id AS after_id, lead(msg_id) OVER (ORDER BY msg_id) AS before_id FROM _d)
SELECT after_id, before_id, before_id - after_id - 1 AS missing FROM _n WHERE before_id - after_id > 1
"""

RELAY_DUPLICATES = PARSED_RELAY + """
SELECT msg_id, count(*) AS copies, arg_min(msg_offset, (arrival_ts, msg_offset)) AS first_offset
FROM relay WHERE committed GROUP BY msg_id HAVING count(*) > 1
"""

#: Road readings whose five fields are all JSON integers.
CONFORMED_ROAD = """
WITH _qo AS (
  SELECT msg_offset, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM road_feed
), _q AS (
  SELECT msg_offset, arrival_ts, value,
         json_type(j, '$.sensor_ts') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.sensor_id') IN ('BIGINT', 'UBIGINT')
         AND TRY_CAST(json_extract_string(j, '$.sensor_id') AS INTEGER) IS NOT NULL
         AND json_type(j, '$.temp') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.rain_level') IN ('BIGINT', 'UBIGINT')
         AND json_type(j, '$.visibility_level') IN ('BIGINT', 'UBIGINT') AS ok, j
  FROM _qo
), road AS (
  SELECT msg_offset, arrival_ts, coalesce(ok, false) AS ok, value,
         CASE WHEN ok THEN epoch_ms(CAST(json_extract_string(j, '$.sensor_ts') AS BIGINT)) END AS sensor_ts,
         CASE WHEN ok THEN CAST(json_extract_string(j, '$.sensor_id') AS INTEGER) END AS sensor_id,
         CASE WHEN ok THEN CAST(json_extract_string(j, '$.temp') AS DOUBLE) END AS temp,
         CASE WHEN ok THEN CAST(json_extract_string(j, '$.rain_level') AS DOUBLE) END AS rain_level,
         CASE WHEN ok THEN CAST(json_extract_string(j, '$.visibility_level') AS DOUBLE) END AS visibility_level
  FROM _q
), enriched AS (
  SELECT r.*, s.city, s.lat, s.lon AS long FROM road r JOIN sensor_sites s ON r.sensor_id = s.site_id WHERE r.ok
), stored AS (
  SELECT sensor_id, sensor_ts, arg_min(temp, (arrival_ts, msg_offset)) AS temp,
         arg_min(rain_level, (arrival_ts, msg_offset)) AS rain_level,
         arg_min(visibility_level, (arrival_ts, msg_offset)) AS visibility_level,
         arg_min(city, (arrival_ts, msg_offset)) AS city
  FROM enriched GROUP BY sensor_id, sensor_ts
)
"""

ROAD_CONFORM = CONFORMED_ROAD + """
SELECT msg_offset, CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status, sensor_ts, sensor_id, temp, rain_level,
       visibility_level, CASE WHEN NOT ok THEN value END AS raw
FROM road
"""

ROAD_ENRICHMENT = CONFORMED_ROAD + """
SELECT msg_offset, sensor_id, sensor_ts, 'ok' AS type, 'road weather enrichment' AS subtype, temp, rain_level, visibility_level, city, lat, long FROM enriched
"""

ROAD_TRAFFIC_COUNTS = CONFORMED_ROAD + """
SELECT sensor_id, temp, city, count(*) AS readings FROM stored GROUP BY 1, 2, 3
"""

ROAD_CITY_HOURLY = CONFORMED_ROAD + """
SELECT trim(city) AS city, date_trunc('hour', sensor_ts) AS hour_start, count(*) AS readings,
       count(DISTINCT sensor_id) AS sensors, avg(temp) AS avg_temp, max(rain_level) AS max_rain,
       min(visibility_level) AS min_visibility
FROM stored WHERE city IS NOT NULL GROUP BY 1, 2
"""

#: Ticket lines with exactly ten comma fields and numeric fields that parse.
VALID_TICKETS = r"""
WITH _tl AS (
  SELECT line_id, landed_file, line_no, regexp_replace(line, '\r$', '') AS l FROM ticket_lines
), _tt AS (
  SELECT line_id, line_no, string_split(l, ',') AS t FROM _tl WHERE l IS NOT NULL AND trim(l) <> ''
), tickets AS (
  SELECT line_id, line_no, CAST(trim(t[1]) AS BIGINT) AS trxtsd, t[2] AS creditcardid, trim(t[3]) AS creditcardtype,
         CAST(trim(t[4]) AS INTEGER) AS shopid, t[5] AS gamename, CAST(trim(t[6]) AS DOUBLE) AS amount,
         CAST(trim(t[6]) AS DECIMAL(18,2)) AS amount_exact,
         trim(t[7]) AS fx, trim(t[8]) AS targetfx, CAST(trim(t[9]) AS BIGINT) AS fxtsd, CAST(trim(t[10]) AS DOUBLE) AS fxrate
  FROM _tt
  WHERE len(t) = 10 AND regexp_full_match(trim(t[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(t[4]), '[+-]?[0-9]+')
    AND regexp_full_match(trim(t[9]), '[+-]?[0-9]+')
    AND regexp_full_match(trim(t[6]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(trim(t[10]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
), located AS (
  SELECT k.line_id, k.shopid AS atmid, s.city, s.lat, s.lon FROM tickets k JOIN sensor_sites s ON k.shopid = s.site_id
)
"""

TICKET_TABLE = VALID_TICKETS + """
SELECT line_id, trxtsd, creditcardid, creditcardtype, shopid, gamename, amount, fx, targetfx, fxtsd, fxrate FROM tickets
"""

TICKET_LOCATIONS = VALID_TICKETS + "SELECT line_id, atmid, city, lat, lon FROM located"

LOCATION_RANKING = VALID_TICKETS + """
SELECT atmid, city, lat, lon, count(*) AS trx_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, atmid) AS INTEGER) AS position
FROM located GROUP BY 1, 2, 3, 4
"""

PARTITION_OVERWRITE = VALID_TICKETS + """
SELECT line_id, shopid, trxtsd, creditcardid, amount, fxrate FROM tickets WHERE shopid <> 17 OR line_no % 2 = 1
"""

PARTITION_RETAIN = VALID_TICKETS + """
SELECT 'retained' AS phase, shopid, count(*) AS rows FROM tickets WHERE shopid = 17 GROUP BY 2
UNION ALL
SELECT 'recovered', shopid, count(*) FROM tickets GROUP BY 2
"""

SITE_VIEWS = VALID_TICKETS + """
SELECT 'site_' || l.atmid AS view_name, t.line_id, t.trxtsd, t.creditcardid, t.amount, l.city
FROM tickets t JOIN located l USING (line_id) WHERE l.atmid IN (1, 6, 9)
"""

TABLE_PREVIEW = VALID_TICKETS + """
SELECT line_id, trxtsd, creditcardid, creditcardtype, shopid, gamename, amount, fx, targetfx, fxtsd, fxrate
FROM tickets ORDER BY line_id LIMIT 5
"""

GAME_REVENUE = VALID_TICKETS + """
SELECT trim(gamename) AS gamename, count(*) AS tickets, count(DISTINCT creditcardid) AS cards,
       CAST(sum(amount_exact) AS DECIMAL(18,2)) AS amount_total
FROM tickets GROUP BY 1
"""

TABLE_ROW_COUNTS = """
SELECT 'payment_feed' AS table_name, count(*) AS rows FROM payment_feed
UNION ALL SELECT 'fx_feed', count(*) FROM fx_feed
UNION ALL SELECT 'sensor_feed', count(*) FROM sensor_feed
UNION ALL SELECT 'sensor_messages', count(*) FROM sensor_messages
UNION ALL SELECT 'tag_feed', count(*) FROM tag_feed
UNION ALL SELECT 'relay_log', count(*) FROM relay_log
UNION ALL SELECT 'road_feed', count(*) FROM road_feed
UNION ALL SELECT 'ticket_lines', count(*) FROM ticket_lines
UNION ALL SELECT 'chargebacks', count(*) FROM chargebacks
UNION ALL SELECT 'sensor_sites', count(*) FROM sensor_sites
"""

SITE_QUALITY = """
WITH _d AS (SELECT site_id, count(*) AS n FROM sensor_sites GROUP BY 1)
SELECT DISTINCT site_id, issue FROM (
  SELECT site_id, 'null_city' AS issue FROM sensor_sites WHERE city IS NULL
  UNION ALL SELECT site_id, 'padded_city' FROM sensor_sites WHERE city <> trim(city)
  UNION ALL SELECT site_id, 'null_coords' FROM sensor_sites WHERE lat IS NULL OR lon IS NULL
  UNION ALL SELECT site_id, 'coords_out_of_range' FROM sensor_sites
            WHERE lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
  UNION ALL SELECT site_id, 'duplicate_id' FROM _d WHERE n > 1)
"""

RELAY_RESULTS = PARSED_RELAY + """
SELECT msg_offset, 'TEST - Exactly Once' AS type, msg_id, current_time,
       json_object('type', 'TEST - Exactly Once', 'msg_id', msg_id, 'Current_time_is', current_time)::VARCHAR AS json
FROM relay WHERE committed
"""

ROAD_KEYED_TABLE = CONFORMED_ROAD + """
SELECT sensor_id, sensor_ts, 'ok' AS type, 'road weather enrichment' AS subtype, temp, rain_level, visibility_level,
       city, (SELECT lat FROM sensor_sites WHERE site_id = sensor_id) AS lat,
       (SELECT lon FROM sensor_sites WHERE site_id = sensor_id) AS long
FROM stored
"""
