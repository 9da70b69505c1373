"""Signal processing on tag readings: window denoising, resampling, exponential smoothing.

Every operator here keeps a hot tag spread over many tasks: windows are keyed by
``(tag, window)``, the resampling grid is bounded by the time span, and the
exponential smoothing works on fixed-size chunks of each tag's series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedwork.functions.times import minute_start
from feedwork.operators import running

#: Rows from the end of a window that can reach the running fold. The row ``m``
#: places before the last is divided by more than ``(m+1)!``, which from here on
#: takes even the largest double below the smallest one, so nothing is cut off.
FOLD_TAIL = 320
#: Chunks of exponential smoothing that a value can reach: each takes it down by ``e^-300``.
CARRIED_CHUNKS = 5


def _fold_part(x, n, m):
    """What the row ``m`` places before the last adds to the fold of ``n`` rows: ``x / (n-m) / ... / n``."""
    return F.aggregate(F.sequence(F.lit(0), m), x.cast("double"), lambda acc, i: acc / (n - m + i).cast("double"))


def denoise(tags: DataFrame, size: str = "30 seconds", method: str = "fold", key: str = "tagname",
            time_col: str = "ts", value: str = "val") -> DataFrame:
    """One value per key and tumbling window, stamped with the first reading's time text.

    ``method="mean"`` is the arithmetic mean. ``method="fold"`` is the running
    fold ``r1 = x1, rk = (r(k-1) + xk) / k`` in arrival order, which unrolls to
    ``rn = sum_k xk (k-1)! / n!``. Only the last :data:`FOLD_TAIL` rows of a
    window can change it, and a filter on ``row_number`` over the window lets
    Spark keep just those rows per task before the shuffle, so a window is never
    gathered whole.
    """
    order = F.struct("arrival_ts", "msg_offset")
    w = F.window(time_col, size)
    base = (tags.groupBy(key, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(value).alias("_mean"),
                 F.min_by("ts_text", order).alias("first_ts")))
    if method == "mean":
        return base.select(F.col("w.start").alias("window_start"), key, "first_ts",
                           F.col("_mean").alias("value"), "readings")
    if method != "fold":
        raise ValueError("method must be 'fold' or 'mean'")
    keyed = tags.withColumn("_ws", F.window(time_col, size).start)
    rank = F.row_number().over(Window.partitionBy(key, "_ws").orderBy(F.desc("arrival_ts"), F.desc("msg_offset")))
    tail = (keyed.withColumn("_rn", rank).where(F.col("_rn") <= FOLD_TAIL)
            .select(key, "_ws", (F.col("_rn") - 1).alias("_m"), value))
    counted = base.select(key, F.col("w.start").alias("_ws"), "readings", "first_ts")
    weighted = tail.join(counted, [key, "_ws"]).withColumn(
        "_term", _fold_part(F.col(value), F.col("readings"), F.col("_m")))
    folded = weighted.groupBy(key, "_ws").agg(F.sum("_term").alias("value"))
    return counted.join(folded, [key, "_ws"]).select(
        F.col("_ws").alias("window_start"), key, "first_ts", "value", "readings")


def resample_minutes(tags: DataFrame, key: str = "tagname", time_col: str = "ts", value: str = "val") -> DataFrame:
    """A regular one-minute grid per key from its first to its last minute.

    Each minute has its reading count and mean; an empty minute carries the
    last earlier mean forward (``filled``). The grid has one row per key and
    minute, so its size follows the time span, not the data volume.
    """
    per_min = (tags.groupBy(key, minute_start(F.col(time_col)).alias("minute_start"))
               .agg(F.count(F.lit(1)).alias("readings"), F.avg(value).alias("_mean")))
    span = per_min.groupBy(key).agg(F.min("minute_start").alias("_lo"), F.max("minute_start").alias("_hi"))
    grid = span.select(key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    full = grid.join(per_min, [key, "minute_start"], "left")
    w = Window.partitionBy(key).orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        key, "minute_start",
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
        F.last("_mean", ignorenulls=True).over(w).alias("mean_val"),
        F.col("readings").isNull().alias("filled"))


def exponential_smoothing(df: DataFrame, key: str, order: list[str], value: str, alpha: float = 0.2,
                          bucket_col: str | None = None, out_col: str = "smoothed") -> DataFrame:
    """``s1 = x1, sk = alpha * xk + (1 - alpha) * s(k-1)`` per key in ``order``.

    Each key's series is numbered (:func:`running.sequence_index`) and cut into
    chunks of ``C`` rows, with ``C`` chosen so that ``(1 - alpha)^C`` is about
    ``e^-300``. Inside a chunk the recurrence is a scaled cumulative sum
    (a window over ``(key, chunk)``); the value entering a chunk sums what each
    earlier chunk leaves behind, weighted by ``(1 - alpha)^C`` for every chunk in
    between. After :data:`CARRIED_CHUNKS` of them even the largest double is below
    the smallest one, so nothing is cut off. Tasks hold one chunk; the result
    matches the sequential recurrence to rounding.
    """
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must be in (0, 1]")
    bucket = running.second_bucket(bucket_col or order[0])
    d = running.sequence_index(df, [key], order, bucket)
    if alpha == 1.0:
        return d.withColumn(out_col, F.col(value).cast("double")).drop("idx")
    decay = 1.0 - alpha
    chunk = max(2, math.ceil(300.0 / -math.log(decay)))
    p = F.pmod(F.col("idx") - 1, F.lit(chunk))
    d = d.withColumn("_chunk", F.floor((F.col("idx") - 1) / chunk)).withColumn("_p", p)
    term = F.when(F.col("_p") == 0, F.col(value)).otherwise(
        F.lit(alpha) * F.col(value) * F.pow(F.lit(decay), -F.col("_p")))
    w = Window.partitionBy(key, "_chunk").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    d = (d.withColumn("_local", F.pow(F.lit(decay), F.col("_p")) * F.sum(term).over(w))
         .withColumn("_x0", F.first(value).over(w)))
    left = F.when(F.col("_chunk") == 0, F.col("_local")).otherwise(F.col("_local") - decay ** chunk * F.col("_x0"))
    reached = []
    for later in range(1, CARRIED_CHUNKS + 1):
        reached.append(F.struct((F.col("_chunk") + later).alias("_chunk"), left.alias("_in")))
        left = left * decay ** chunk
    carry = (d.where(F.col("_p") == chunk - 1).select(key, F.inline(F.array(*reached)))
             .groupBy(key, "_chunk").agg(F.sum("_in").alias("_in")))
    out = d.join(carry, [key, "_chunk"], "left")
    corr = F.when(F.col("_in").isNull(), F.lit(0.0)).otherwise(
        F.pow(F.lit(decay), F.col("_p") + 1) * (F.col("_in") - F.col("_x0")))
    return out.withColumn(out_col, F.col("_local") + corr).drop("_chunk", "_p", "_local", "_x0", "_in", "idx")
