"""Reference SQL (DuckDB dialect) for the payment jobs, used by the tests as an
independent statement of each result over the landed tables as views."""

#: Good payments of ``payment_feed``: JSON objects with all eight fields non-null,
#: integer timestamp and shop id, numeric amount (quoted numbers accepted).
VALID_PAYMENTS = r"""
WITH _obj AS (
  SELECT msg_offset, kafka_partition, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM payment_feed
), _fields AS (
  SELECT msg_offset, kafka_partition, arrival_ts, value,
         trim(json_extract_string(j, '$.timestamp')) AS ts_t,
         json_extract_string(j, '$.cc_id') AS cc_id,
         json_extract_string(j, '$.cc_type') AS cc_type,
         trim(json_extract_string(j, '$.shop_id')) AS shop_t,
         json_extract_string(j, '$.shop_name') AS shop_name,
         json_extract_string(j, '$.fx') AS fx,
         json_extract_string(j, '$.fx_account') AS fx_account,
         trim(json_extract_string(j, '$.amount_orig')) AS amt_t
  FROM _obj
), _typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(ts_t, '[+-]?[0-9]+') THEN TRY_CAST(ts_t AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(shop_t, '[+-]?[0-9]+') THEN TRY_CAST(shop_t AS INTEGER) END AS shop_id,
         CASE WHEN regexp_full_match(amt_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(amt_t AS DECIMAL(18,2)) END AS amount_orig
  FROM _fields
), payments AS (
  SELECT msg_offset, kafka_partition, arrival_ts, ts_ms, epoch_ms(ts_ms) AS event_ts,
         cc_id, cc_type, shop_id, shop_name, fx, fx_account, amount_orig
  FROM _typed
  WHERE ts_ms IS NOT NULL AND cc_id IS NOT NULL AND cc_type IS NOT NULL AND shop_id IS NOT NULL
    AND shop_name IS NOT NULL AND fx IS NOT NULL AND fx_account IS NOT NULL AND amount_orig IS NOT NULL
)
"""

PAYMENT_INGEST = VALID_PAYMENTS + """
SELECT f.msg_offset,
       CASE WHEN p.msg_offset IS NULL THEN 'bad' ELSE 'ok' END AS status,
       p.event_ts, p.cc_id, p.cc_type, p.shop_id, p.shop_name, p.fx, p.fx_account, p.amount_orig,
       CASE WHEN p.msg_offset IS NOT NULL THEN p.fx || '_' || p.fx_account END AS fx_pair,
       CASE WHEN p.msg_offset IS NULL THEN f.value END AS raw
FROM payment_feed f LEFT JOIN payments p ON p.msg_offset = f.msg_offset
"""

CARD_FRAUD_ALERTS = VALID_PAYMENTS + """
SELECT epoch_ms(ts_ms - ts_ms % 30000) AS window_start, cc_id,
       count(*) FILTER (WHERE amount_orig >= 40.00) AS trx_no
FROM payments GROUP BY 1, 2 HAVING count(*) FILTER (WHERE amount_orig >= 40.00) > 1
"""

CARD_BURSTS_AS_CODED = VALID_PAYMENTS + """
SELECT epoch_ms(ts_ms - ts_ms % 30000) AS window_start, cc_id,
       arg_min(shop_name, (arrival_ts, msg_offset)) AS shop_name, count(*) AS trx_no
FROM payments GROUP BY 1, 2
HAVING count(*) > 1 AND arg_min(amount_orig, (arrival_ts, msg_offset)) >= 40.00
"""

WINDOW_VOLUME = VALID_PAYMENTS + """
SELECT epoch_ms(ts_ms - ts_ms % 30000) AS window_start, count(*) AS trx_no,
       arg_min(cc_id || '_' || fx || '_' || fx_account || '_' || CAST(amount_orig AS VARCHAR),
               (arrival_ts, msg_offset)) AS first_fingerprint
FROM payments GROUP BY 1 HAVING count(*) > 1
"""

DUPLICATE_FINGERPRINTS = VALID_PAYMENTS + """
SELECT epoch_ms(ts_ms - ts_ms % 30000) AS window_start, cc_id, fx, fx_account, amount_orig, count(*) AS trx_no
FROM payments GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""

AMOUNT_ROUTES = VALID_PAYMENTS + """
SELECT msg_offset, 'above' AS route, cc_id, cc_type, amount_orig, fx FROM payments WHERE amount_orig >= 40.01
UNION ALL
SELECT msg_offset, 'below' AS route, cc_id, cc_type, amount_orig, fx FROM payments WHERE amount_orig <= 40.01
"""

APPROVAL_LABELS = VALID_PAYMENTS + """
SELECT msg_offset,
       CASE WHEN amount_orig > 40.00 THEN 'nok' ELSE 'okay' END AS type,
       CASE WHEN amount_orig > 40.00 THEN 'verification required - amount above 40'
            ELSE 'auto approval - amount below 40' END AS subtype,
       cc_id, fx, amount_orig
FROM payments
"""

CARD_TYPE_CURRENCY_TOTALS = VALID_PAYMENTS + """
SELECT cc_type, fx, count(*) AS trx_count, CAST(sum(amount_orig) AS DECIMAL(18,2)) AS amount_total
FROM payments GROUP BY 1, 2
"""

SHOP_COUNT_TRACE = VALID_PAYMENTS + """
SELECT msg_offset, nfc_normalize(trim(shop_name)) AS shop_name,
       row_number() OVER (PARTITION BY nfc_normalize(trim(shop_name)) ORDER BY arrival_ts, msg_offset) AS trx_no
FROM payments
"""

TUMBLING_WINDOWS = VALID_PAYMENTS + """
SELECT msg_offset, event_ts, epoch_ms(ts_ms - ts_ms % 30000) AS window_start,
       epoch_ms(ts_ms - ts_ms % 30000 + 30000) AS window_end
FROM payments
"""

CARD_VELOCITY = VALID_PAYMENTS + """
, _w AS (
  SELECT cc_id, amount_orig, ts_ms - ts_ms % 10000 - k * 10000 AS ws
  FROM payments, range(0, 6) AS r(k)
)
SELECT epoch_ms(ws) AS window_start, cc_id, count(*) AS trx_count,
       CAST(sum(amount_orig) AS DECIMAL(18,2)) AS amount_total
FROM _w GROUP BY 1, 2 HAVING count(*) >= 3
"""

CARD_SESSIONS = VALID_PAYMENTS + """
, _g AS (
  SELECT cc_id, event_ts, amount_orig,
         CASE WHEN lag(ts_ms) OVER (PARTITION BY cc_id ORDER BY ts_ms) IS NULL
                OR ts_ms - lag(ts_ms) OVER (PARTITION BY cc_id ORDER BY ts_ms) > 300000 THEN 1 ELSE 0 END AS new_s
  FROM payments
), _s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY cc_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM _g
)
SELECT cc_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS payments,
       CAST(sum(amount_orig) AS DECIMAL(18,2)) AS amount_total
FROM _s GROUP BY cc_id, sid
"""

LATE_ARRIVALS = VALID_PAYMENTS + """
SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS payments,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) - ts_ms > 60000) AS late,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) - ts_ms < 0) AS early,
       max(epoch_ms(arrival_ts) - ts_ms) / 1000.0 AS max_delay_s
FROM payments GROUP BY 1
"""

SHOP_HOURLY_REVENUE = VALID_PAYMENTS + """
SELECT shop_id, date_trunc('hour', event_ts) AS hour_start, fx, count(*) AS trx_count,
       CAST(sum(amount_orig) AS DECIMAL(18,2)) AS amount_total, count(DISTINCT cc_id) AS cards
FROM payments GROUP BY 1, 2, 3
"""

TOP_SHOPS = VALID_PAYMENTS + """
SELECT shop_id, trx_count, amount_total, CAST(position AS INTEGER) AS position FROM (
  SELECT shop_id, count(*) AS trx_count, CAST(sum(amount_orig) AS DECIMAL(18,2)) AS amount_total,
         row_number() OVER (ORDER BY count(*) DESC, shop_id) AS position
  FROM payments GROUP BY shop_id) WHERE position <= 10
"""

PAYMENT_GEO = VALID_PAYMENTS + """
SELECT p.msg_offset, p.shop_id, p.cc_id, p.amount_orig, s.city, s.lat, s.lon
FROM payments p JOIN sensor_sites s ON p.shop_id = s.site_id
"""

PAYMENT_FIELD_PROFILE = r"""
WITH _o AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM payment_feed
), _f(field, kind) AS (
  VALUES ('timestamp', 'integer'), ('cc_id', 'string'), ('cc_type', 'string'), ('shop_id', 'integer'),
         ('shop_name', 'string'), ('fx', 'string'), ('fx_account', 'string'), ('amount_orig', 'number')
), _t AS (
  SELECT f.field, f.kind, json_type(o.j, '$.' || f.field) AS t
  FROM _o o, _f f WHERE o.j IS NOT NULL
)
SELECT '_json' AS field, (SELECT count(*) FROM _o WHERE j IS NULL) AS missing, 0 AS wrong_type,
       (SELECT count(*) FROM payment_feed) AS total
UNION ALL
SELECT field,
       count(*) FILTER (WHERE t IS NULL OR t = 'NULL') AS missing,
       count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL' AND NOT (
           (kind = 'integer' AND t IN ('BIGINT', 'UBIGINT')) OR
           (kind = 'number' AND t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OR
           (kind = 'string' AND t = 'VARCHAR'))) AS wrong_type,
       (SELECT count(*) FROM payment_feed) AS total
FROM _t GROUP BY field
"""

RETRY_FIRST_COPIES = """
SELECT arg_min(msg_offset, (arrival_ts, msg_offset)) AS msg_offset, min(arrival_ts) AS arrival_ts, value,
       count(*) AS copies
FROM payment_feed WHERE value IS NOT NULL GROUP BY value
"""

SHOP_DISPUTES = VALID_PAYMENTS + """
, _l AS (SELECT msg_offset, bool_or(is_fraud) AS fraud FROM chargebacks GROUP BY msg_offset)
SELECT p.shop_id, count(*) AS payments, count(l.msg_offset) AS disputed,
       count(*) FILTER (WHERE l.fraud) AS fraud, count(l.msg_offset) / count(*) AS dispute_rate
FROM payments p LEFT JOIN _l l ON p.msg_offset = l.msg_offset GROUP BY p.shop_id
"""

_RULE_OUTCOMES = VALID_PAYMENTS + """
, _l AS (SELECT msg_offset, bool_or(is_fraud) AS fraud FROM chargebacks GROUP BY msg_offset)
, _a AS (
  SELECT ts_ms - ts_ms % 30000 AS ws, cc_id FROM payments GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE amount_orig >= 40.00) > 1
), _s AS (
  SELECT date_trunc('hour', p.event_ts) AS hour_start,
         (p.amount_orig >= 40.00 AND a.cc_id IS NOT NULL) AS flag, coalesce(l.fraud, false) AS pos
  FROM payments p
  LEFT JOIN _a a ON a.cc_id = p.cc_id AND a.ws = p.ts_ms - p.ts_ms % 30000
  LEFT JOIN _l l ON l.msg_offset = p.msg_offset
)
"""

_CONFUSION = """
SELECT {keys} count(*) FILTER (WHERE flag AND pos) AS tp, count(*) FILTER (WHERE flag AND NOT pos) AS fp,
       count(*) FILTER (WHERE NOT flag AND pos) AS fn, count(*) FILTER (WHERE NOT flag AND NOT pos) AS tn,
       CASE WHEN count(*) FILTER (WHERE flag) > 0
            THEN count(*) FILTER (WHERE flag AND pos) / count(*) FILTER (WHERE flag) END AS precision,
       CASE WHEN count(*) FILTER (WHERE pos) > 0
            THEN count(*) FILTER (WHERE flag AND pos) / count(*) FILTER (WHERE pos) END AS recall
FROM _s {group}
"""

FRAUD_RULE_CONFUSION = _RULE_OUTCOMES + _CONFUSION.format(keys="", group="")

FRAUD_RULE_CONFUSION_BY_HOUR = _RULE_OUTCOMES + _CONFUSION.format(keys="hour_start,", group="GROUP BY hour_start")

PAYMENT_TABLE = VALID_PAYMENTS + """
SELECT msg_offset, event_ts, cc_id, cc_type, shop_id, shop_name, fx, fx_account, amount_orig,
       CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS event_hour
FROM payments
"""

#: Components of the card-shop graph: every node reachable from a node, then the smallest name.
CARD_SHOP_COMPONENTS = VALID_PAYMENTS.replace("WITH _obj", "WITH RECURSIVE _obj", 1) + """
, _e AS (
  SELECT DISTINCT 'card:' || cc_id AS a, 'shop:' || CAST(shop_id AS VARCHAR) AS b FROM payments
), _u AS (SELECT a, b FROM _e UNION SELECT b, a FROM _e
), _r(node, label) AS (
  SELECT a, a FROM _u
  UNION
  SELECT u.b, r.label FROM _r r JOIN _u u ON u.a = r.node
), _c AS (SELECT node, min(label) AS component FROM _r GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM _c
"""

#: As above, with shops that have a 500th of all payments or more left out.
COMPONENTS_WITHOUT_HUBS = CARD_SHOP_COMPONENTS.replace("""
  SELECT DISTINCT 'card:' || cc_id AS a, 'shop:' || CAST(shop_id AS VARCHAR) AS b FROM payments
""", """
  SELECT DISTINCT 'card:' || cc_id AS a, CASE WHEN 500 * count(*) OVER (PARTITION BY shop_id) >= count(*) OVER ()
    THEN 'card:' || cc_id ELSE 'shop:' || CAST(shop_id AS VARCHAR) END AS b FROM payments
""")

DISPUTE_REASONS = VALID_PAYMENTS + """
, _c AS (
  SELECT p.shop_id, coalesce(c.reason, 'unknown') AS reason, c.msg_offset, c.is_fraud, p.amount_orig
  FROM chargebacks c JOIN payments p ON p.msg_offset = c.msg_offset
), _p AS (
  SELECT shop_id, reason, msg_offset, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f, any_value(amount_orig) AS a
  FROM _c GROUP BY 1, 2, 3
)
SELECT shop_id, reason, sum(n) AS cases, count(*) AS payments, sum(f) AS fraud_cases,
       CAST(sum(a) AS DECIMAL(18,2)) AS amount_disputed
FROM _p GROUP BY 1, 2
"""

MONITOR_TOPICS = f"""
SELECT 'shop_count' AS topic, shop_name, NULL AS cc_type, NULL::TIMESTAMP AS window_start, NULL AS cc_id, NULL AS fx,
       NULL AS fx_account, NULL::DECIMAL(18,2) AS amount_orig, max(trx_no) AS trx_no, NULL::DECIMAL(18,2) AS amount_total
FROM ({SHOP_COUNT_TRACE}) GROUP BY shop_name
UNION ALL
SELECT 'card_type_total', NULL, cc_type, NULL, NULL, fx, NULL, NULL, trx_count, amount_total FROM ({CARD_TYPE_CURRENCY_TOTALS})
UNION ALL
SELECT 'duplicate_alarm', NULL, NULL, window_start, cc_id, fx, fx_account, amount_orig, trx_no, NULL
FROM ({DUPLICATE_FINGERPRINTS})
"""
