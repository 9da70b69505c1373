"""Joins: window joins of two feeds, an as-of (latest rate) join, and lookups.

* Window joins are equi-joins on the key plus the window, so a hot key is cut
  per window, and on a stream the window equality lets Spark drop join state
  once the watermark passes a window.
* The as-of join never sorts a whole key: see :func:`asof_join`.
* Lookup joins leave the choice between a broadcast and a shuffle to Spark,
  which knows the lookup's size in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedwork.functions.times import duration_ms


def lookup_join(df: DataFrame, lookup: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
                how: str = "inner") -> DataFrame:
    """Join a lookup table; null keys never match."""
    cond = [df[l] == lookup[r] for l, r in zip(left_on, right_on)]
    return df.join(lookup, cond, how)


def window_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
                left_time: str, right_time: str, size: str,
                left_name: str = "l", right_name: str = "r") -> DataFrame:
    """Every left row with every right row of equal key in the same tumbling window.

    Each side is reduced to ``(key..., window, struct of its columns)`` so the
    result has one event-time column per side, which a streaming join needs.
    Output columns: ``window_start``, the key columns (left names) and two
    structs named ``left_name`` and ``right_name``.
    """
    lk = [f"_k{i}" for i in range(len(left_keys))]
    l = left.select(*[F.col(c).alias(k) for c, k in zip(left_keys, lk)],
                    F.window(left_time, size).alias("window"),
                    F.struct(*left.columns).alias(left_name))
    r = right.select(*[F.col(c).alias(k) for c, k in zip(right_keys, lk)],
                     F.window(right_time, size).alias("window"),
                     F.struct(*right.columns).alias(right_name))
    joined = l.join(r, on=[*lk, "window"], how="inner")
    return joined.select(F.col("window.start").alias("window_start"),
                         *[F.col(k).alias(c) for k, c in zip(lk, left_keys)], left_name, right_name)


def asof_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
              left_time: str, right_time: str, right_cols: Sequence[str], right_tiebreak: str,
              bucket: str = "1 second", tolerance: str | None = None, value_name: str = "match") -> DataFrame:
    """Attach to each left row the newest right row of equal key at or before its time.

    Among right rows of the same time the greatest ``right_tiebreak`` wins. A
    left row with no such right row (or one older than ``tolerance``) gets a
    null ``value_name`` struct; all left rows are kept.

    Plan, exact at any key skew:

    1. time is cut into ``bucket``-wide pieces; per ``(key, bucket)`` the last
       right row is found with ``max_by`` (partial aggregation);
    2. for each ``(key, bucket)`` that holds left rows, the last right row of
       the earlier buckets is carried forward with a window over this small
       per-bucket table;
    3. inside each ``(key, bucket)`` left and right rows are merged in time
       order (right first on ties) and the carried value fills the start.
    """
    b_us = duration_ms(bucket) * 1000
    lk = [f"_k{i}" for i in range(len(left_keys))]
    lt = F.unix_micros(F.col(left_time))
    rt = F.unix_micros(F.col(right_time))
    r_val = F.struct(*[F.col(c) for c in right_cols])
    L = left.select(*[F.col(c).alias(k) for c, k in zip(left_keys, lk)],
                    lt.alias("_t"), F.floor(lt / b_us).alias("_b"), F.struct(*left.columns).alias("_left"))
    R = right.select(*[F.col(c).alias(k) for c, k in zip(right_keys, lk)],
                     rt.alias("_t"), F.floor(rt / b_us).alias("_b"),
                     F.col(right_tiebreak).alias("_tb"), r_val.alias("_val"))
    R = R.where(F.col("_t").isNotNull())
    for k in lk:
        R = R.where(F.col(k).isNotNull())
    last_per_bucket = R.groupBy(*lk, "_b").agg(F.max_by("_val", F.struct("_t", "_tb")).alias("_last"))
    left_buckets = L.select(*lk, "_b").distinct()
    per_bucket = left_buckets.join(last_per_bucket, on=[*lk, "_b"], how="full")
    w_prev = Window.partitionBy(*lk).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*lk, "_b", F.last("_last", ignorenulls=True).over(w_prev).alias("_carry"))
    merged = L.select(*lk, "_b", "_t", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_tb"),
                      F.lit(None).cast(r_val_type(right, right_cols)).alias("_val"), "_left").unionByName(
        R.select(*lk, "_b", "_t", F.lit(0).alias("_kind"), F.col("_tb").cast("bigint").alias("_tb"), "_val",
                 F.lit(None).cast(left_struct_type(left)).alias("_left")))
    w_in = Window.partitionBy(*lk, "_b").orderBy("_t", "_kind", "_tb").rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("_cur", F.last("_val", ignorenulls=True).over(w_in)).where(F.col("_kind") == 1)
    out = merged.join(carry, on=[*lk, "_b"], how="left").withColumn(value_name, F.coalesce("_cur", "_carry"))
    if tolerance is not None:
        tol_us = duration_ms(tolerance) * 1000
        age = F.col("_t") - F.unix_micros(F.col(f"{value_name}.{right_time}")) if right_time in right_cols else None
        if age is None:
            raise ValueError("tolerance needs the right time among right_cols")
        out = out.withColumn(value_name, F.when(age <= tol_us, F.col(value_name)))
    return out.select("_left.*", value_name)


def r_val_type(df: DataFrame, cols: Sequence[str]):
    from pyspark.sql import types as T
    return T.StructType([df.schema[c] for c in cols])


def left_struct_type(df: DataFrame):
    return df.schema


def spread_join(rows: DataFrame, table: DataFrame, key: str, spread_by: str, parts: int = 32) -> DataFrame:
    """``rows`` joined to the one row per ``key`` in ``table``, with no task holding all rows of a frequent key.

    Rows of one key fall into ``parts`` by a hash of ``spread_by``. First each part that occurs looks up
    the key, one row each; then the rows join to their part's answer.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)))
    answers = rows.select(key, "_part").distinct().join(table, key)
    return rows.join(answers, [key, "_part"]).drop("_part")
