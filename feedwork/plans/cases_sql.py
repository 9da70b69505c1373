"""Reference SQL (DuckDB dialect) for the follow-up of disputed and suspicious payments and sensor outages."""

from feedwork.plans.payments_sql import VALID_PAYMENTS
from feedwork.plans.sensors_sql import MESSAGE_UUID_DEDUP, SENSOR_SILENCE

IMPOSSIBLE_TRAVEL = VALID_PAYMENTS + """
, _p AS (
  SELECT p.msg_offset, p.cc_id, p.ts_ms, s.lat, s.lon,
         lag(p.msg_offset) OVER w AS prev_offset, lag(p.ts_ms) OVER w AS prev_ms, lag(s.lat) OVER w AS lat0, lag(s.lon) OVER w AS lon0
  FROM payments p JOIN sensor_sites s ON s.site_id = p.shop_id
  WHERE s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY p.cc_id ORDER BY p.ts_ms, p.msg_offset)
), _d AS (
  SELECT msg_offset, prev_offset, cc_id, (ts_ms - prev_ms) / 1000.0 AS gap_seconds,
         2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ** 2
           + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2))) AS distance_km
  FROM _p WHERE prev_offset IS NOT NULL AND (lat <> lat0 OR lon <> lon0)
)
SELECT * FROM _d WHERE distance_km > 900 * gap_seconds / 3600
"""

PURCHASE_POINTS = VALID_PAYMENTS + """
, _h AS (
  SELECT cc_id, min(ts_ms) AS hit_ms FROM payments
  WHERE msg_offset IN (SELECT msg_offset FROM chargebacks WHERE is_fraud) GROUP BY cc_id
)
SELECT p.shop_id, count(DISTINCT p.cc_id) AS cards, count(DISTINCT p.cc_id) FILTER (WHERE p.ts_ms < h.hit_ms) AS hit_cards,
       count(DISTINCT p.cc_id) FILTER (WHERE p.ts_ms < h.hit_ms) / count(DISTINCT p.cc_id) AS hit_rate
FROM payments p LEFT JOIN _h h USING (cc_id) GROUP BY p.shop_id
"""

SETTLEMENTS = VALID_PAYMENTS + """
, _s AS (
  SELECT f.value, any_value(p.shop_id) AS shop_id, any_value(p.fx) AS fx, any_value(p.amount_orig) AS amount,
         bool_or(p.msg_offset IN (SELECT msg_offset FROM chargebacks WHERE msg_offset IS NOT NULL)) AS disputed
  FROM payments p JOIN payment_feed f USING (msg_offset) GROUP BY f.value
), _t AS (
  SELECT shop_id, fx, count(*) AS payments, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS sales,
         coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS refunds,
         coalesce(sum(amount) FILTER (WHERE amount > 0 AND disputed), 0) AS withheld
  FROM _s GROUP BY shop_id, fx
)
SELECT *, sales + refunds - withheld AS payout FROM _t
"""

SENSOR_OUTAGES = f"""
WITH _gaps AS ({SENSOR_SILENCE}), _messages AS ({MESSAGE_UUID_DEDUP})
SELECT g.sensor_id, g.gap_start, g.gap_end, (SELECT any_value(city) FROM sensor_sites WHERE site_id = g.sensor_id) AS city,
       (SELECT max(unixtsd) FROM _messages m WHERE m.sensor_id = g.sensor_id AND m.unixtsd <= epoch_ms(g.gap_start)) AS last_unixtsd,
       (SELECT arg_max(message, (unixtsd, msg_offset)) FROM _messages m
        WHERE m.sensor_id = g.sensor_id AND m.unixtsd <= epoch_ms(g.gap_start)) AS last_message,
       (SELECT count(*) FROM _messages m WHERE m.sensor_id = g.sensor_id
        AND m.unixtsd > epoch_ms(g.gap_start) AND m.unixtsd < epoch_ms(g.gap_end)) AS messages_during
FROM _gaps g
"""

FRAUD_FEATURES = VALID_PAYMENTS + """
, _r AS (SELECT msg_offset, min(reported_ts) AS reported_ts FROM chargebacks WHERE is_fraud GROUP BY msg_offset
), _card AS (
  SELECT p.msg_offset, count(q.msg_offset) AS card_payments,
         count(*) FILTER (WHERE q.arrival_ts >= p.arrival_ts - INTERVAL 1 HOUR) AS card_payments_1h,
         CAST(sum(q.amount_orig) FILTER (WHERE q.fx = p.fx) AS DOUBLE) / nullif(count(*) FILTER (WHERE q.fx = p.fx), 0) AS card_mean,
         count(*) FILTER (WHERE q.shop_id = p.shop_id) = 0 AS new_shop
  FROM payments p LEFT JOIN payments q ON q.cc_id = p.cc_id AND (q.arrival_ts, q.msg_offset) < (p.arrival_ts, p.msg_offset)
  GROUP BY p.msg_offset
), _shop AS (
  SELECT p.msg_offset, count(r.msg_offset) AS shop_frauds
  FROM payments p LEFT JOIN (SELECT * FROM payments JOIN _r USING (msg_offset)) r
    ON r.shop_id = p.shop_id AND (r.arrival_ts, r.msg_offset) < (p.arrival_ts, p.msg_offset) AND r.reported_ts < p.arrival_ts
  GROUP BY p.msg_offset
)
SELECT *, msg_offset IN (SELECT msg_offset FROM _r) AS label FROM _card JOIN _shop USING (msg_offset)
"""

PLACE_TOTALS = VALID_PAYMENTS + """
, _p AS (
  SELECT p.*, s.country, lower(trim(nfc_normalize(s.city))) AS city
  FROM payments p LEFT JOIN sensor_sites s ON s.site_id = p.shop_id
)
SELECT CASE WHEN grouping(shop_id) = 0 THEN 'shop' WHEN grouping(city) = 0 THEN 'city' WHEN grouping(country) = 0 THEN 'country'
            ELSE 'all' END AS level,
       country, city, shop_id, fx, count(*) AS payments, CAST(sum(amount_orig) AS DECIMAL(18,2)) AS amount_total,
       count(DISTINCT cc_id) AS cards
FROM _p GROUP BY GROUPING SETS ((country, city, shop_id, fx), (country, city, fx), (country, fx), (fx))
"""

ERASED_ROWS = VALID_PAYMENTS + """
, _n AS (
  SELECT DISTINCT cc_id FROM payments WHERE regexp_full_match(cc_id, '[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{3}7')
), _pay AS (SELECT msg_offset, EXISTS (SELECT 1 FROM _n WHERE contains(value, cc_id)) AS gone FROM payment_feed
), _all AS (
  SELECT 'payment_feed' AS feed, gone FROM _pay
  UNION ALL SELECT 'ticket_lines', EXISTS (SELECT 1 FROM _n WHERE contains(line, cc_id)) FROM ticket_lines
  UNION ALL SELECT 'chargebacks', EXISTS (SELECT 1 FROM _n WHERE contains(reason, cc_id))
                                  OR msg_offset IN (SELECT msg_offset FROM _pay WHERE gone) FROM chargebacks
)
SELECT f.feed, count(gone) AS landed, count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept
FROM (VALUES ('payment_feed'), ('ticket_lines'), ('chargebacks')) f(feed) LEFT JOIN _all USING (feed) GROUP BY f.feed
"""
