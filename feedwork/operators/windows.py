"""Event-time windows and the alerts built on them.

Windows are epoch-aligned and half-open, ``[start, start + size)``, as Spark's
``window`` function makes them. The same functions run on a table or on a
stream: on a stream, call :func:`with_lateness` first so that windows close
once the watermark passes them and their state is released.

Scale notes: every aggregation here is keyed by ``(window, key)``, so a hot
card or shop is cut into one group per window, and every aggregate used
(``count``, ``count_if``, ``sum``, ``min_by``) is computed partially before the
shuffle (map-side combine).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedwork.functions.times import duration_ms


def with_lateness(df: DataFrame, time_col: str = "event_ts", lateness: str | None = None) -> DataFrame:
    """Attach a watermark (streams only) so windowed state is released."""
    if lateness is None or not df.isStreaming:
        return df
    return df.withWatermark(time_col, lateness)


def tumble(df: DataFrame, size: str = "30 seconds", time_col: str | None = "event_ts",
           lateness: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding each row.

    ``time_col=None`` stamps rows with the processing time instead (the
    arrival clock of the job), as a wall-clock window would.
    """
    if time_col is None:
        df = df.withColumn("processing_ts", F.current_timestamp())
        time_col = "processing_ts"
    df = with_lateness(df, time_col, lateness)
    w = F.window(time_col, size)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def _first_in_arrival(value: Column) -> Column:
    """The value of the earliest row in arrival order (arrival_ts, msg_offset)."""
    return F.min_by(value, F.struct("arrival_ts", "msg_offset"))


def card_fraud_alerts(trx: DataFrame, size: str = "30 seconds", at_least: float = 40.0,
                      time_col: str = "event_ts") -> DataFrame:
    """Cards with more than one payment of at least ``at_least`` in a window.

    Small payments are not filtered out before the aggregate: on a stream they
    still move the watermark and so close windows.
    """
    big = F.col("amount_orig") >= F.lit(at_least).cast("decimal(18,2)")
    return (trx.groupBy(F.window(time_col, size).alias("w"), "cc_id")
            .agg(F.count_if(big).alias("trx_no"))
            .where(F.col("trx_no") > 1)
            .select(F.col("w.start").alias("window_start"), "cc_id", "trx_no"))


def card_bursts(trx: DataFrame, size: str = "30 seconds", at_least: float = 40.0,
                time_col: str = "event_ts") -> DataFrame:
    """Cards with several payments in a window whose first payment (arrival order) is large."""
    first = _first_in_arrival(F.struct("amount_orig", "shop_name"))
    return (trx.groupBy(F.window(time_col, size).alias("w"), "cc_id")
            .agg(F.count(F.lit(1)).alias("trx_no"), first.alias("first"))
            .where((F.col("trx_no") > 1) & (F.col("first.amount_orig") >= F.lit(at_least).cast("decimal(18,2)")))
            .select(F.col("w.start").alias("window_start"), "cc_id", F.col("first.shop_name").alias("shop_name"),
                    "trx_no"))


def fingerprint(sep: str = "_") -> Column:
    """``cc_id, fx, fx_account, amount_orig`` joined as text."""
    return F.concat_ws(sep, "cc_id", "fx", "fx_account", F.col("amount_orig").cast("string"))


def window_volume(trx: DataFrame, size: str = "30 seconds", time_col: str = "event_ts") -> DataFrame:
    """Windows holding more than one payment, with the first payment's fingerprint."""
    return (trx.groupBy(F.window(time_col, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("trx_no"), _first_in_arrival(fingerprint()).alias("first_fingerprint"))
            .where(F.col("trx_no") > 1)
            .select(F.col("w.start").alias("window_start"), "trx_no", "first_fingerprint"))


def duplicate_transactions(trx: DataFrame, size: str = "30 seconds", time_col: str = "event_ts") -> DataFrame:
    """Fingerprints ``(cc_id, fx, fx_account, amount_orig)`` seen more than once in a window."""
    return (trx.groupBy(F.window(time_col, size).alias("w"), "cc_id", "fx", "fx_account", "amount_orig")
            .agg(F.count(F.lit(1)).alias("trx_no"))
            .where(F.col("trx_no") > 1)
            .select(F.col("w.start").alias("window_start"), "cc_id", "fx", "fx_account", "amount_orig", "trx_no"))


def card_velocity(trx: DataFrame, size: str = "60 seconds", slide: str = "10 seconds", at_least: int = 3,
                  time_col: str = "event_ts") -> DataFrame:
    """Cards with ``at_least`` payments inside any sliding window (count and exact total)."""
    return (trx.groupBy(F.window(time_col, size, slide).alias("w"), "cc_id")
            .agg(F.count(F.lit(1)).alias("trx_count"), F.sum("amount_orig").alias("amount_total"))
            .where(F.col("trx_count") >= at_least)
            .select(F.col("w.start").alias("window_start"), "cc_id", "trx_count",
                    F.col("amount_total").cast("decimal(18,2)").alias("amount_total")))


def sessions(df: DataFrame, key: str, time_col: str, gap: str = "5 minutes",
             measures: dict[str, Column] | None = None) -> DataFrame:
    """Gap-based sessions per key: a new session starts after more than ``gap`` of silence.

    Rows are first reduced to one fragment per ``(key, gap-wide time bucket)``:
    two rows in the same bucket are less than ``gap`` apart and so always share
    a session. Fragments are then chained per key in time order. The second
    step sees at most one row per key and bucket, so its size is bounded by the
    time span, not by the data volume, and a hot key never lands whole in one task.

    ``measures`` maps output names to additive aggregates (count, sum) that are
    summed over a session; the result has ``key``, ``session_start``,
    ``session_end`` and the measures.
    """
    measures = measures or {"events": F.count(F.lit(1))}
    gap_ms = duration_ms(gap)
    ms = F.unix_millis(F.col(time_col))
    frag = (df.where(F.col(time_col).isNotNull())
            .groupBy(key, F.floor(ms / gap_ms).alias("_bucket"))
            .agg(F.min(time_col).alias("_start"), F.max(time_col).alias("_end"),
                 *[agg.alias(name) for name, agg in measures.items()]))
    w = Window.partitionBy(key).orderBy("_start")
    prev_end = F.lag("_end").over(w)
    gap_s = gap_ms / 1000.0
    new = F.when(prev_end.isNull(), 1).when(
        (F.unix_micros("_start") - F.unix_micros(prev_end)) > F.lit(int(gap_s * 1_000_000)), 1).otherwise(0)
    frag = frag.withColumn("_new", new).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (frag.groupBy(key, "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 *[F.sum(name).alias(name) for name in measures])
            .drop("_session"))


def silence_gaps(df: DataFrame, key: str, time_col: str, gap: str = "5 minutes") -> DataFrame:
    """Periods longer than ``gap`` in which a key sent nothing.

    Readings are reduced to their first and last time per ``(key, gap-wide
    bucket)``; no gap can lie inside a bucket, so gaps are found between
    consecutive non-empty buckets, a step bounded by the time span.
    """
    gap_ms = duration_ms(gap)
    ms = F.unix_millis(F.col(time_col))
    frag = (df.where(F.col(time_col).isNotNull())
            .groupBy(key, F.floor(ms / gap_ms).alias("_bucket"))
            .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last")))
    w = Window.partitionBy(key).orderBy("_bucket")
    frag = frag.withColumn("gap_start", F.lag("_last").over(w))
    secs = (F.unix_micros("_first") - F.unix_micros("gap_start")) / 1_000_000.0
    return (frag.where(F.col("gap_start").isNotNull() & (secs > gap_ms / 1000.0))
            .select(key, "gap_start", F.col("_first").alias("gap_end"), secs.alias("gap_seconds")))
