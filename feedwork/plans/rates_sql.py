"""Reference SQL (DuckDB dialect) for the exchange-rate jobs."""

from feedwork.plans.payments_sql import VALID_PAYMENTS

#: Good rate ticks: time from fx_ts or else timestamp, trimmed upper-case codes, numeric rate.
VALID_RATES = r"""
, _ro AS (
  SELECT msg_offset, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM fx_feed
), _rf AS (
  SELECT msg_offset, arrival_ts, value,
         trim(coalesce(json_extract_string(j, '$.fx_ts'), json_extract_string(j, '$.timestamp'))) AS t_t,
         upper(trim(json_extract_string(j, '$.fx'), ' ' || chr(9) || chr(13) || chr(10))) AS fx,
         upper(trim(json_extract_string(j, '$.fx_target'), ' ' || chr(9) || chr(13) || chr(10))) AS fx_target,
         trim(json_extract_string(j, '$.fx_rate')) AS r_t
  FROM _ro
), rates AS (
  SELECT msg_offset, arrival_ts, value AS payload, TRY_CAST(t_t AS BIGINT) AS fx_ms,
         epoch_ms(TRY_CAST(t_t AS BIGINT)) AS fx_ts, fx, fx_target, TRY_CAST(r_t AS DOUBLE) AS fx_rate
  FROM _rf
  WHERE regexp_full_match(t_t, '[+-]?[0-9]+') AND fx IS NOT NULL AND fx <> '' AND fx_target IS NOT NULL
    AND fx_target <> '' AND regexp_full_match(r_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
"""

RATE_INGEST = VALID_PAYMENTS + VALID_RATES + """
SELECT msg_offset, fx_ts, fx, fx_target, fx_rate, payload FROM rates
"""

RATE_MINUTE_BARS = VALID_PAYMENTS + VALID_RATES + """
SELECT fx, fx_target, date_trunc('minute', fx_ts) AS minute_start,
       arg_min(fx_rate, (fx_ms, msg_offset)) AS open, max(fx_rate) AS high, min(fx_rate) AS low,
       arg_max(fx_rate, (fx_ms, msg_offset)) AS close, count(*) AS ticks
FROM rates GROUP BY 1, 2, 3
"""

PAYMENT_RATE_PAIRS = VALID_PAYMENTS + VALID_RATES + """
SELECT p.msg_offset AS trx_offset, r.msg_offset AS fx_offset, epoch_ms(p.ts_ms - p.ts_ms % 2000) AS window_start,
       p.ts_ms AS "timestamp", p.cc_id, p.cc_type, p.shop_id, p.shop_name, p.amount_orig, p.fx, r.fx_target,
       r.fx_ms AS timestamp_fx, r.fx_rate
FROM payments p JOIN rates r
  ON p.fx = r.fx AND p.fx_account = r.fx_target AND p.ts_ms - p.ts_ms % 2000 = r.fx_ms - r.fx_ms % 2000
"""

PAYMENT_LATEST_RATE = VALID_PAYMENTS + VALID_RATES + """
SELECT p.msg_offset AS trx_offset, r.msg_offset AS fx_offset, p.cc_id, p.amount_orig, p.fx, p.fx_account,
       p.event_ts AS payment_ts, r.fx_ts, r.fx_rate, p.ts_ms - r.fx_ms AS rate_age_ms
FROM payments p, LATERAL (
  SELECT * FROM rates r WHERE r.fx = p.fx AND r.fx_target = p.fx_account AND r.fx_ms <= p.ts_ms
  ORDER BY r.fx_ms DESC, r.msg_offset DESC LIMIT 1) r
"""

CONVERTED_ACCOUNT_TOTALS = VALID_PAYMENTS + VALID_RATES + """
, _m AS (
  SELECT p.*, (SELECT r.fx_rate FROM rates r WHERE r.fx = p.fx AND r.fx_target = p.fx_account AND r.fx_ms <= p.ts_ms
               ORDER BY r.fx_ms DESC, r.msg_offset DESC LIMIT 1) AS latest
  FROM payments p
), _c AS (SELECT *, CASE WHEN fx = fx_account THEN 1.0 ELSE latest END AS rate FROM _m)
SELECT fx_account, date_trunc('hour', event_ts) AS hour_start, count(*) AS payments, count(rate) AS converted,
       sum(CAST(amount_orig AS DOUBLE) * rate) AS converted_total
FROM _c GROUP BY 1, 2
"""

LATEST_RATE_TABLE = VALID_PAYMENTS + VALID_RATES + """
SELECT fx, fx_target, arg_max(fx_ts, (fx_ms, msg_offset)) AS fx_ts, arg_max(fx_rate, (fx_ms, msg_offset)) AS fx_rate,
       arg_max(msg_offset, (fx_ms, msg_offset)) AS fx_offset
FROM rates GROUP BY 1, 2
"""

#: Closing-rate products around every currency cycle A->B->C->A with all legs in the minute.
RATE_TRIANGLES = VALID_PAYMENTS + VALID_RATES + """
, bars AS (
  SELECT fx, fx_target, date_trunc('minute', fx_ts) AS minute_start, arg_max(fx_rate, (fx_ms, msg_offset)) AS close
  FROM rates GROUP BY 1, 2, 3
)
SELECT ab.minute_start, ab.fx AS fx_a, ab.fx_target AS fx_b, bc.fx_target AS fx_c,
       ab.close * bc.close * ca.close AS product, ab.close * bc.close * ca.close - 1.0 AS deviation
FROM bars ab
JOIN bars bc ON bc.fx = ab.fx_target AND bc.minute_start = ab.minute_start
JOIN bars ca ON ca.fx = bc.fx_target AND ca.fx_target = ab.fx AND ca.minute_start = ab.minute_start
WHERE ab.fx < ab.fx_target AND ab.fx < bc.fx_target
"""
