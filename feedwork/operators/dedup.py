"""De-duplication and delivery audits.

Batch forms group by the duplicate key with partial aggregation, so copies
are collapsed before the shuffle. Stream forms use
``dropDuplicatesWithinWatermark``, whose state is bounded by the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwork.functions.times import duration_ms
from feedwork.operators.running import numbered, with_previous


def first_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("arrival_ts", "msg_offset"),
                 copies_col: str = "copies") -> DataFrame:
    """One row per key: the earliest row in ``order``, plus the number of rows with that key."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*others), F.struct(*order))
    return (df.groupBy(*keys).agg(first.alias("_first"), F.count(F.lit(1)).alias(copies_col))
            .select(*keys, "_first.*", copies_col))


def drop_retries(stream: DataFrame, keys: Sequence[str], horizon: str = "10 minutes",
                 time_col: str = "arrival_ts", order: Sequence[str] = ("arrival_ts", "msg_offset")) -> DataFrame:
    """Streaming de-duplication: the first copy of each key in ``order``, copies within ``horizon`` dropped.

    Keyed state remembers a delivered key until the watermark (``horizon``
    behind the newest arrival) passes its last copy, so memory stays bounded by
    the retry horizon. Inside a micro-batch the copies of a key are ordered
    explicitly, so the earliest one is delivered.
    """
    keys = list(keys)
    order = list(order)
    schema = stream.schema
    state_schema = "last_ms long"
    horizon_ms = duration_ms(horizon)

    def first_copy(key, chunks, state):
        import pandas as pd
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        last_ms = int(rows[time_col].max().value // 1_000_000)
        if not state.exists:
            yield rows.iloc[:1][[f.name for f in schema.fields]]
        previous = state.get[0] if state.exists else last_ms
        newest = max(previous, last_ms)
        state.update((newest,))
        state.setTimeoutTimestamp(max(newest + horizon_ms, state.getCurrentWatermarkMs() + 1))

    watermarked = stream.withWatermark(time_col, horizon)
    return watermarked.groupBy(*keys).applyInPandasWithState(first_copy, schema, state_schema, "append",
                                                             "EventTimeTimeout")


def repeated(df: DataFrame, key: str, order: Sequence[str] = ("arrival_ts", "msg_offset")) -> DataFrame:
    """Keys occurring in more than one row: ``copies`` and the ``first_offset`` in arrival order."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"),
                                F.min_by("msg_offset", F.struct(*order)).alias("first_offset"))
            .where(F.col("copies") > 1))


def id_gaps(ids: DataFrame, id_col: str) -> DataFrame:
    """Consecutive pairs of distinct ids more than 1 apart: ``after_id``, ``before_id``, ``missing``.

    The distinct ids are numbered in order and joined to their neighbours by
    number, which spreads sparse and dense ids alike.
    """
    distinct = ids.select(F.col(id_col).alias("before_id")).where("before_id IS NOT NULL").distinct()
    pairs = with_previous(numbered(distinct, ["before_id"], "place"), [], "place", ["before_id"])
    missing = F.col("before_id") - F.col("prev_before_id") - 1
    return pairs.where(missing > 0).select(F.col("prev_before_id").alias("after_id"), "before_id", missing.alias("missing"))
