"""Ingestion: raw topic rows to typed rows.

Every feed lands as an envelope (``msg_offset``, ``kafka_partition``,
``arrival_ts``) plus a text payload. The functions here turn each feed into
typed columns with JVM-side JSON and text expressions, so the whole step is a
narrow projection that runs inside whole-stage code generation, needs no
shuffle (except where a feed must be de-duplicated) and works unchanged on a
streaming DataFrame.

Bad rows are handled in one of three ways, chosen by ``on_error``:

* ``"fail"``: the job stops at the first bad row (``raise_error``);
* ``"drop"``: bad rows are left out;
* ``"quarantine"``: every row is returned with a ``status`` column; bad rows
  carry their raw text, and :func:`feedwork.sources.warehouse.land_checked`
  stores them aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwork.functions.jsonfields import (accept_repeated_keys, object_text_ok, text_fields, to_double, to_int, to_long, to_money,
                                          typed_fields)
from feedwork.functions.text import as_decimal_text, as_integer, strip

ON_ERROR = ("fail", "drop", "quarantine")

#: Fields of a card payment message.
PAYMENT_FIELDS = ("timestamp", "cc_id", "cc_type", "shop_id", "shop_name", "fx", "fx_account", "amount_orig")

#: Sensor channels of an IoT reading.
SENSOR_CHANNELS = tuple(f"sensor_{i}" for i in range(12))

#: Road-weather reading fields that must be JSON integers.
ROAD_FIELDS = ("sensor_ts", "sensor_id", "temp", "rain_level", "visibility_level")

#: ISO-8601 date-time text: date, ``T``, time with optional fraction, optional ``Z`` or offset.
ISO_8601_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"

#: Ticket CSV columns, in file order.
TICKET_COLUMNS = ("trxtsd", "creditcardid", "creditcardtype", "shopid", "gamename",
                  "amount", "fx", "targetfx", "fxtsd", "fxrate")


def _parsed(df: DataFrame, only_ok: bool = False) -> DataFrame:
    """Fix a parse result as a row source.

    Without this, the optimizer pushes a later filter on ``status`` below the
    projection and inlines the text-field JSON parse into it, parsing each
    payload once per referenced field. Passing the row through ``inline`` (a
    generator) keeps the parse in one place: every payload is parsed once.
    Used for the payment and rate feeds, whose status depends on many text
    fields; measured there it cut the parse cost about fivefold.
    """
    rows = F.array(F.struct(*[F.col(c) for c in df.columns]))
    if only_ok:
        rows = F.filter(rows, lambda r: r["status"] == "ok")
    return df.select(F.inline(rows))


def all_present(cols: list[Column]) -> Column:
    """True when every column is non-null, as one expression (keeps plans small to optimize)."""
    return F.size(F.array_compact(F.array(*[c.cast("string") for c in cols]))) == len(cols)


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def _apply_mode(df: DataFrame, ok: Column, on_error: str, what: str, raw: Column) -> DataFrame:
    """Shared handling of bad rows; ``df`` must carry a ``status`` column."""
    _check_mode(on_error)
    if on_error == "drop":
        return df.where(ok).drop("status")
    if on_error == "fail":
        checked = F.when(ok, F.lit("ok")).otherwise(
            F.raise_error(F.concat(F.lit(f"bad {what} at msg_offset "), F.col("msg_offset").cast("string"),
                                   F.lit(": "), F.coalesce(F.substring(raw, 1, 200), F.lit("<null>")))))
        return df.withColumn("status", checked).where(F.col("status") == "ok").drop("status")
    return df


# --------------------------------------------------------------------------- payments

def parse_payments(raw: DataFrame, keep_payload: bool = False, keep_partition: bool = True) -> DataFrame:
    """All payment_feed rows with status, typed columns and a reason for bad ones.

    A row is ok when ``value`` is a JSON object holding all of
    :data:`PAYMENT_FIELDS` non-null, ``timestamp`` and ``shop_id`` integers and
    ``amount_orig`` a number (any of them possibly quoted). Text values are kept
    exactly as sent. Columns: the envelope, ``status``, ``reason``, ``ts_ms``,
    ``event_ts``, the payment fields, ``fx_pair`` and ``raw`` (the payload of bad rows).
    ``keep_payload`` adds ``payload``, the text of good rows (for exports that nest the
    message whole); ``keep_partition=False`` leaves ``kafka_partition`` unread.
    """
    env = ["msg_offset", "kafka_partition", "arrival_ts"] if keep_partition else ["msg_offset", "arrival_ts"]
    j = text_fields(F.col("value"), PAYMENT_FIELDS)
    parsed = raw.select(*env, "value", j.alias("j")).select(
        *env, "value",
        to_long(F.col("j.timestamp")).alias("ts_ms"),
        F.col("j.cc_id").alias("cc_id"),
        F.col("j.cc_type").alias("cc_type"),
        to_int(F.col("j.shop_id")).alias("shop_id"),
        F.col("j.shop_name").alias("shop_name"),
        F.col("j.fx").alias("fx"),
        F.col("j.fx_account").alias("fx_account"),
        to_money(F.col("j.amount_orig")).alias("amount_orig"),
        F.array_compact(F.array(*[F.when(F.col(f"j.{f}").isNull(), F.lit(f)) for f in PAYMENT_FIELDS])).alias("_missing"),
    )
    missing = F.col("_missing")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(F.size(missing) == len(PAYMENT_FIELDS), F.lit("not a JSON object or no payment fields"))
        .when(~object_text_ok(F.col("value")), F.lit("text after the JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing or null: "), F.array_join(missing, ",")))
        .when(F.col("ts_ms").isNull(), F.lit("timestamp is not an integer"))
        .when(F.col("shop_id").isNull(), F.lit("shop_id is not an integer"))
        .when(F.col("amount_orig").isNull(), F.lit("amount_orig is not a number"))
    )
    ok = reason.isNull()
    typed = ["ts_ms", "cc_id", "cc_type", "shop_id", "shop_name", "fx", "fx_account", "amount_orig"]
    out = parsed.select(
        *env,
        F.when(ok, "ok").otherwise("bad").alias("status"),
        reason.alias("reason"),
        *[F.when(ok, F.col(c)).alias(c) for c in typed],
        F.when(ok, F.concat_ws("_", "fx", "fx_account")).alias("fx_pair"),
        F.when(~ok, F.col("value")).alias("raw"),
        *([F.when(ok, F.col("value")).alias("payload")] if keep_payload else []),
    )
    return _parsed(out.withColumn("event_ts", F.timestamp_millis("ts_ms")))


def ingest_transactions(raw: DataFrame, on_error: str = "drop", keep_payload: bool = False,
                        keep_partition: bool = True) -> DataFrame:
    """Typed card payments from a payment topic (table or stream).

    With ``on_error="quarantine"`` every row is returned with ``status``; with
    ``"drop"`` only good payments; with ``"fail"`` the job fails on a bad row.
    """
    parsed = parse_payments(raw, keep_payload, keep_partition)
    return _apply_mode(parsed, F.col("status") == "ok", on_error, "payment", F.col("raw"))


def payments(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Good payments only: ``msg_offset``, ``arrival_ts``, ``ts_ms``, ``event_ts``, the eight
    fields and ``fx_pair`` (plus ``payload``, the message text, with ``keep_payload``).

    Producer retries stay separate rows: each counts as a payment.
    """
    return ingest_transactions(raw, "drop", keep_payload, keep_partition=False).drop("reason", "raw")


# --------------------------------------------------------------------------- rates

def parse_rates(raw: DataFrame) -> DataFrame:
    """Exchange-rate ticks with their payload kept whole.

    The tick time is ``fx_ts`` or, when that field is missing or null,
    ``timestamp``; currency codes are trimmed and upper-cased; numbers may be
    quoted. Columns: envelope, ``status``, ``fx_ms``, ``fx_ts``, ``fx``,
    ``fx_target``, ``fx_rate`` and ``payload`` (the message text unchanged).
    """
    j = text_fields(F.col("value"), ("fx_ts", "timestamp", "fx", "fx_target", "fx_rate"))
    parsed = raw.select("msg_offset", "kafka_partition", "arrival_ts", "value", j.alias("j")).select(
        "msg_offset", "kafka_partition", "arrival_ts",
        to_long(F.coalesce(F.col("j.fx_ts"), F.col("j.timestamp"))).alias("fx_ms"),
        F.upper(strip(F.col("j.fx"))).alias("fx"),
        F.upper(strip(F.col("j.fx_target"))).alias("fx_target"),
        to_double(F.col("j.fx_rate")).alias("fx_rate"),
        F.col("value").alias("payload"),
    )
    ok = (object_text_ok(F.col("payload")) & all_present([F.col("fx_ms"), F.col("fx_rate"), F.nullif("fx", F.lit("")),
                                                          F.nullif("fx_target", F.lit(""))]))
    return _parsed(parsed.select(
        "msg_offset", "kafka_partition", "arrival_ts",
        F.when(ok, "ok").otherwise("bad").alias("status"),
        "fx_ms", F.timestamp_millis("fx_ms").alias("fx_ts"), "fx", "fx_target", "fx_rate", "payload",
    ))


def ingest_rates(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed rate ticks; malformed ticks are dropped by default."""
    parsed = parse_rates(raw)
    return _apply_mode(parsed, F.col("status") == "ok", on_error, "rate", F.col("payload"))


def ingest_json(raw: DataFrame, keys: dict[str, T.DataType], payload_col: str = "value",
                on_error: str = "drop") -> DataFrame:
    """Any JSON object: the listed keys as typed columns plus the whole payload text.

    A row is bad when its payload is not a JSON object.
    """
    accept_repeated_keys(raw.sparkSession)
    parsed = raw.withColumn("_j", typed_fields(F.col(payload_col), keys)).withColumn(
        "_obj", F.col(payload_col).isNotNull() & F.ltrim(F.col(payload_col)).startswith("{")
        & F.expr(f"try_parse_json(`{payload_col}`)").isNotNull())
    out = parsed.select("*", *[F.col(f"_j.{k}").alias(k) for k in keys]).withColumn(
        "status", F.when(F.col("_obj"), "ok").otherwise("bad")).drop("_j", "_obj")
    return _apply_mode(out, F.col("status") == "ok", on_error, "JSON message", F.col(payload_col))


# --------------------------------------------------------------------------- sensors

def parse_sensors(raw: DataFrame) -> DataFrame:
    """IoT readings: time, sensor id and twelve integer channels, with status.

    ``sensor_ts``, ``sensor_id`` and every channel must be JSON integers; a
    missing, null, quoted or ``"NaN"`` channel makes the row bad.
    """
    schema = {"sensor_ts": T.LongType(), "sensor_id": T.IntegerType(),
              **{c: T.IntegerType() for c in SENSOR_CHANNELS}}
    j = typed_fields(F.col("value"), schema)
    parsed = raw.select("msg_offset", "kafka_partition", "arrival_ts", "value", j.alias("j"))
    ok = object_text_ok(F.col("value")) & all_present([F.col(f"j.{c}") for c in schema])
    return parsed.select(
        "msg_offset", "kafka_partition", "arrival_ts",
        F.when(ok, "ok").otherwise("bad").alias("status"),
        F.col("j.sensor_ts").alias("ts_ms"),
        F.timestamp_millis(F.col("j.sensor_ts")).alias("sensor_ts"),
        F.col("j.sensor_id").alias("sensor_id"),
        *[F.col(f"j.{c}").alias(c) for c in SENSOR_CHANNELS],
        F.when(~ok, F.col("value")).alias("raw"),
    )


def ingest_sensors(raw: DataFrame, on_error: str = "drop", dedupe: bool = True) -> DataFrame:
    """Typed IoT readings, one per message.

    Feeds that land some rows twice (same ``msg_offset``) are read once: with
    ``dedupe`` the good rows are de-duplicated on ``msg_offset``, a shuffle that
    spreads evenly because offsets are unique per message. On a stream the
    de-duplication is bounded by the watermark when one is set.
    """
    parsed = parse_sensors(raw)
    out = _apply_mode(parsed, F.col("status") == "ok", on_error, "sensor reading", F.col("raw"))
    if dedupe:
        if out.isStreaming:
            out = out.dropDuplicatesWithinWatermark(["msg_offset"])
        else:
            out = out.dropDuplicates(["msg_offset"])
    return out


def sensors(raw: DataFrame) -> DataFrame:
    """Good, de-duplicated readings."""
    return ingest_sensors(raw, "drop").drop("raw")


# --------------------------------------------------------------------------- CSV sensor messages

def parse_sensor_messages(raw: DataFrame) -> DataFrame:
    """``unixtsd, sensor_id, uuid, message`` lines split into columns.

    Tokens are trimmed of blanks and carriage returns. A line with fewer than
    four tokens, or whose time or sensor id is not an integer, is bad; tokens
    after the fourth are ignored, so a message with a comma keeps only its
    first part.
    """
    tokens = F.split(F.col("line"), ",")
    parsed = raw.select("msg_offset", "kafka_partition", "arrival_ts", "line", tokens.alias("_t")).select(
        "msg_offset", "kafka_partition", "arrival_ts", "line",
        F.size("_t").alias("_n"),
        as_integer(strip(F.get(F.col("_t"), 0)), "bigint").alias("unixtsd"),
        as_integer(strip(F.get(F.col("_t"), 1)), "int").alias("sensor_id"),
        strip(F.get(F.col("_t"), 2)).alias("uuid"),
        strip(F.get(F.col("_t"), 3)).alias("message"),
    )
    ok = (F.col("_n") >= 4) & F.col("unixtsd").isNotNull() & F.col("sensor_id").isNotNull()
    return parsed.select(
        "msg_offset", "kafka_partition", "arrival_ts",
        F.when(ok, "ok").otherwise("bad").alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("unixtsd", "sensor_id", "uuid", "message")],
        F.when(ok, F.timestamp_millis("unixtsd")).alias("msg_ts"),
        F.when(~ok, F.col("line")).alias("raw"),
    )


def ingest_csv_messages(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    parsed = parse_sensor_messages(raw)
    return _apply_mode(parsed, F.col("status") == "ok", on_error, "sensor message", F.col("raw"))


# --------------------------------------------------------------------------- OPC tags

def parse_tags(raw: DataFrame) -> DataFrame:
    """Industrial tag readings ``(ts, tagname, val)``; ``unit`` is dropped.

    ``val`` is the number its text holds (a quoted or plain JSON number), null
    otherwise. ``ts`` is the ISO-8601 text with its offset applied, null when it
    does not parse. ``status`` is ok when tagname, val and ts are all present
    and non-null in the JSON.
    """
    j = text_fields(F.col("value"), ("val", "tagname", "ts"))
    parsed = raw.select("msg_offset", "kafka_partition", "arrival_ts", "value", j.alias("j"))
    ok = object_text_ok(F.col("value")) & all_present([F.col("j.val"), F.col("j.tagname"), F.col("j.ts")])
    return parsed.select(
        "msg_offset", "kafka_partition", "arrival_ts",
        F.when(ok, "ok").otherwise("bad").alias("status"),
        F.col("j.ts").alias("ts_text"),
        F.when(F.col("j.ts").rlike(ISO_8601_RE), F.col("j.ts").try_cast("timestamp")).alias("ts"),
        F.col("j.tagname").alias("tagname"),
        to_double(F.col("j.val")).alias("val"),
        F.when(~ok, F.col("value")).alias("raw"),
    )


def ingest_tags(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    parsed = parse_tags(raw)
    return _apply_mode(parsed, F.col("status") == "ok", on_error, "tag reading", F.col("raw"))


# --------------------------------------------------------------------------- relay lines

def parse_relay_lines(raw: DataFrame) -> DataFrame:
    """``msg_id:<n>, Current_time_is:<ISO-8601>`` lines to id and time.

    The part before the first comma must be ``msg_id`` followed by ``:`` or
    ``=`` and an integer; the part after must start with ``Current_time_is:``.
    Both parts are trimmed. Lines without a comma or of another shape are bad.
    """
    line = F.col("line")
    pos = F.instr(line, ",")
    head = F.when(pos > 0, F.trim(F.substring(line, F.lit(1), pos - 1)))
    tail = F.when(pos > 0, F.trim(F.expr("substring(line, instr(line, ',') + 1)")))
    msg_id = F.regexp_extract(head, r"^msg_id[:=]([+-]?[0-9]+)$", 1)
    label = "Current_time_is:"
    current = F.when(tail.startswith(label), F.trim(F.expr(f"substring(trim(substring(line, instr(line, ',') + 1)), {len(label) + 1})")))
    parsed = raw.select(
        "msg_offset", "arrival_ts", "committed", "line",
        F.when(msg_id != "", msg_id.try_cast("bigint")).alias("msg_id"),
        current.alias("current_time"),
        F.when(pos == 0, F.lit("no comma")).alias("_nocomma"),
    )
    ok = F.col("msg_id").isNotNull() & F.col("current_time").isNotNull()
    return parsed.select(
        "msg_offset", "arrival_ts", "committed",
        F.when(ok, "ok").otherwise("bad").alias("status"),
        F.when(ok, F.col("msg_id")).alias("msg_id"),
        F.when(ok, F.col("current_time")).alias("current_time"),
        F.when(ok, F.col("current_time").try_cast("timestamp")).alias("current_ts"),
        F.when(~ok, F.coalesce(F.col("_nocomma"), F.lit("unexpected shape"))).alias("reason"),
        F.when(~ok, F.col("line")).alias("raw"),
    )


def ingest_labelled_messages(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    parsed = parse_relay_lines(raw)
    return _apply_mode(parsed, F.col("status") == "ok", on_error, "relay line", F.col("raw"))


def committed(raw: DataFrame) -> DataFrame:
    """Only messages of committed transactions (aborted sends are invisible)."""
    return raw.where(F.col("committed"))


# --------------------------------------------------------------------------- road weather

def parse_road(raw: DataFrame) -> DataFrame:
    """Road-weather readings conformed to the keyed table's record schema.

    All of :data:`ROAD_FIELDS` must be JSON integers; anything else fails.
    Conformed rows carry ``sensor_ts`` as a timestamp and readings as doubles.
    """
    schema = {"sensor_ts": T.LongType(), "sensor_id": T.IntegerType(), "temp": T.LongType(),
              "rain_level": T.LongType(), "visibility_level": T.LongType()}
    j = typed_fields(F.col("value"), schema)
    parsed = raw.select("msg_offset", "arrival_ts", "value", j.alias("j"))
    ok = object_text_ok(F.col("value")) & all_present([F.col(f"j.{c}") for c in schema])
    return parsed.select(
        "msg_offset", "arrival_ts",
        F.when(ok, "ok").otherwise("failed").alias("status"),
        F.when(ok, F.timestamp_millis("j.sensor_ts")).alias("sensor_ts"),
        F.when(ok, F.col("j.sensor_id")).alias("sensor_id"),
        *[F.when(ok, F.col(f"j.{c}").cast("double")).alias(c) for c in ("temp", "rain_level", "visibility_level")],
        F.when(~ok, F.col("value")).alias("raw"),
    )


def conform_to_schema(raw: DataFrame, on_error: str = "quarantine") -> DataFrame:
    parsed = parse_road(raw)
    return _apply_mode(parsed, F.col("status") == "ok", on_error, "road reading", F.col("raw"))


# --------------------------------------------------------------------------- ticket CSV lines

def parse_ticket_lines(raw: DataFrame) -> DataFrame:
    """Landed ticket CSV lines to the declared ten-column schema.

    The trailing carriage return is removed; blank lines and header lines are
    skipped (``status = 'skipped'``). A kept line must have exactly ten comma
    fields with integer ``trxtsd``, ``shopid``, ``fxtsd`` and decimal
    ``amount``, ``fxrate`` after trimming; other lines are ``bad``. Text fields
    are kept as written except ``creditcardtype``, ``fx`` and ``targetfx``,
    which are trimmed.
    """
    line = F.regexp_replace(F.col("line"), r"\r$", "")
    t = F.split(line, ",", -1)
    parsed = raw.select("line_id", "landed_file", "line_no", "line", line.alias("_l"), t.alias("_t")).select(
        "line_id", "landed_file", "line_no", "line", "_l",
        F.size("_t").alias("_n"),
        *[F.get(F.col("_t"), i).alias(f"_{c}") for i, c in enumerate(TICKET_COLUMNS)],
    )
    blank = F.col("_l").isNull() | (F.trim(F.col("_l")) == "")
    header = F.lower(F.trim(F.col("_trxtsd"))) == "trxtsd"
    typed = {
        "trxtsd": as_integer(F.trim(F.col("_trxtsd")), "bigint"),
        "creditcardid": F.col("_creditcardid"),
        "creditcardtype": F.trim(F.col("_creditcardtype")),
        "shopid": as_integer(F.trim(F.col("_shopid")), "int"),
        "gamename": F.col("_gamename"),
        "amount": as_decimal_text(F.trim(F.col("_amount"))).try_cast("double"),
        "fx": F.trim(F.col("_fx")),
        "targetfx": F.trim(F.col("_targetfx")),
        "fxtsd": as_integer(F.trim(F.col("_fxtsd")), "bigint"),
        "fxrate": as_decimal_text(F.trim(F.col("_fxrate"))).try_cast("double"),
    }
    fields_ok = (F.col("_n") == 10)
    for c in ("trxtsd", "shopid", "amount", "fxtsd", "fxrate"):
        fields_ok = fields_ok & typed[c].isNotNull()
    status = F.when(blank | header, "skipped").when(fields_ok, "ok").otherwise("bad")
    reason = (F.when(F.col("_n") != 10, F.concat(F.lit("expected 10 fields, got "), F.col("_n").cast("string")))
              .otherwise(F.lit("a number field does not parse")))
    ok = status == "ok"
    return parsed.select(
        "line_id", "landed_file", "line_no",
        status.alias("status"),
        *[F.when(ok, v).alias(k) for k, v in typed.items()],
        F.when(ok, as_decimal_text(F.trim(F.col("_amount"))).try_cast("decimal(18,2)")).alias("amount_exact"),
        F.when(status == "bad", reason).alias("reason"),
        F.when(status != "ok", F.col("line")).alias("raw"),
    )


def ingest_tickets(raw: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed tickets; skipped (blank, header) lines never appear."""
    parsed = parse_ticket_lines(raw).where(F.col("status") != "skipped")
    return _apply_mode(parsed, F.col("status") == "ok", on_error, "ticket line", F.col("raw"))


def tickets(raw: DataFrame) -> DataFrame:
    """Good tickets: ``line_id`` plus the ten typed columns."""
    return ingest_tickets(raw, "drop").select("line_id", *TICKET_COLUMNS)


# --------------------------------------------------------------------------- record schemas

_AVRO_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
               "string": T.StringType(), "boolean": T.BooleanType(), "bytes": T.BinaryType()}


def record_schema(avsc: dict) -> tuple[T.StructType, list[str]]:
    """An Avro record schema (parsed JSON) as a Spark schema and its required fields.

    A field whose type is a union with ``"null"`` is optional; any other field is
    required. ``long`` fields with the ``timestamp-millis`` logical type stay
    epoch milliseconds here; :func:`conform_record` turns them into timestamps.
    """
    fields, required = [], []
    for f in avsc["fields"]:
        t = f["type"]
        optional = isinstance(t, list) and "null" in t
        if isinstance(t, list):
            t = next(x for x in t if x != "null")
        base = t["type"] if isinstance(t, dict) else t
        if base not in _AVRO_TYPES:
            raise ValueError(f"unsupported field type {t!r} for {f['name']}")
        fields.append(T.StructField(f["name"], _AVRO_TYPES[base], True))
        if not optional:
            required.append(f["name"])
    return T.StructType(fields), required


def _millis_fields(avsc: dict) -> set[str]:
    out = set()
    for f in avsc["fields"]:
        t = f["type"]
        for x in (t if isinstance(t, list) else [t]):
            if isinstance(x, dict) and x.get("logicalType") == "timestamp-millis":
                out.add(f["name"])
    return out


def conform_record(raw: DataFrame, avsc: dict, payload_col: str = "value", on_error: str = "quarantine") -> DataFrame:
    """Read JSON payloads against a named record schema before loading them.

    Each field is read with its declared type (a value of another JSON type reads
    as null); a row conforms when it is a JSON object and every required field
    is present with its type. ``timestamp-millis`` fields become timestamps.
    """
    schema, required = record_schema(avsc)
    millis = _millis_fields(avsc)
    j = F.from_json(F.col(payload_col), schema)
    ok = object_text_ok(F.col(payload_col)) & (all_present([F.col(f"_r.{c}") for c in required])
                                               if required else F.lit(True))
    cols = [F.when(ok, F.timestamp_millis(F.col(f"_r.{f.name}")) if f.name in millis else F.col(f"_r.{f.name}"))
            .alias(f.name) for f in schema.fields]
    envelope = [c for c in raw.columns if c != payload_col]
    out = raw.select(*envelope, F.col(payload_col), j.alias("_r")).select(
        *envelope, F.when(ok, "ok").otherwise("failed").alias("status"), *cols,
        F.when(~ok, F.col(payload_col)).alias("raw"))
    return _apply_mode(out, F.col("status") == "ok", on_error, "record", F.col("raw"))
