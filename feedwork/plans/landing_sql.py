"""Reference SQL (DuckDB dialect) for the whole landing jobs."""

from feedwork.plans import feeds_sql, payments_sql, rates_sql, sensors_sql

#: What each feed's typed messages are.
TYPED = {
    "payment_feed": f"SELECT msg_offset FROM ({payments_sql.PAYMENT_INGEST}) WHERE status = 'ok'",
    "fx_feed": rates_sql.RATE_INGEST, "sensor_feed": sensors_sql.SENSOR_INGEST, "sensor_messages": sensors_sql.MESSAGE_PARSE,
    "tag_feed": feeds_sql.TAG_INGEST, "relay_log": feeds_sql.RELAY_PARSE,
    "road_feed": f"SELECT msg_offset FROM ({feeds_sql.ROAD_CONFORM}) WHERE status = 'ok'",
    "ticket_lines": feeds_sql.TICKET_TABLE,
}

LANDING_COUNTS = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, landed, typed, ids - typed AS rejected, landed - ids AS copies
FROM (SELECT count(*) AS landed, count(DISTINCT {'line_id' if feed == 'ticket_lines' else 'msg_offset'}) AS ids FROM {feed}),
     (SELECT count(DISTINCT {'line_id' if feed == 'ticket_lines' else 'msg_offset'}) AS typed FROM ({typed}))
""" for feed, typed in TYPED.items())

WAREHOUSE_REFRESH = f"""
WITH _located AS (
  SELECT p.shop_id AS atmid, s.city, s.lat, s.lon, count(*) AS trx_count,
         count(*) FILTER (WHERE p.window_start < TIMESTAMP '2024-05-06 10:00:00') AS stale_count
  FROM ({rates_sql.PAYMENT_RATE_PAIRS}) p JOIN sensor_sites s ON s.site_id = p.shop_id GROUP BY 1, 2, 3, 4
)
SELECT *, row_number() OVER (ORDER BY trx_count DESC, atmid) AS position FROM _located
"""
