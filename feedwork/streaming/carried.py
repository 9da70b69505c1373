"""Streams that carry their open work from one micro-batch to the next.

Every micro-batch is worked on with the operators of landed tables, so a hot key is
spread as it is there. A step takes the new messages and what the batch before left open,
and returns all that is final or still open, each row marked by ``part``. This goes
to the batch's own folder in one write, as plain Parquet:

    <out>/rows/batch=<n>/part=<part>/...

A batch that is repeated after a failure reads the same predecessor and replaces its own folder,
so nothing is published twice. Only the last batch's open rows are ever read again.

A stop closes nothing. Once a finite feed has been read, :func:`end_feed` leaves a mark
that the next run reads as the feed's last message; steps then settle all open work.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedwork.operators.running import second_bucket

#: A step: new messages, the rows of the batch before, and whether the feed has ended.
Step = Callable[[DataFrame, DataFrame, bool], DataFrame]


def run_carried(stream: DataFrame, out: str, columns: str, step: Step, partition_by: Sequence[str] = (),
                trigger: dict | None = None):
    """Start ``step`` over the micro-batches of ``stream``; its rows have ``columns``, of which one is ``part``.

    ``partition_by`` names further columns by which files are told apart.
    """
    spark, marks = stream.sparkSession, os.path.join(out, "end")
    spark.createDataFrame([], stream.schema).write.mode("ignore").parquet(marks)
    ends = spark.readStream.schema(stream.schema).parquet(marks)
    both = stream.withColumn("ended", F.lit(False)).unionByName(ends.withColumn("ended", F.lit(True)))

    def advance(batch: DataFrame, batch_id: int) -> None:
        before = (spark.read.schema(columns).parquet(os.path.join(out, "rows", f"batch={batch_id - 1}")) if batch_id
                  else spark.createDataFrame([], columns))
        batch = batch.persist()
        try:
            ended = not batch.where("ended").isEmpty()
            rows = step(batch.where("NOT ended").drop("ended"), before, ended)
            rows.write.mode("overwrite").partitionBy("part", *partition_by).parquet(os.path.join(out, "rows", f"batch={batch_id}"))
        finally:
            batch.unpersist()

    return (both.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoint")).foreachBatch(advance)
            .trigger(**(trigger or {"availableNow": True})).start())


def end_feed(spark: SparkSession, out: str) -> None:
    """Mark the feed of the job at ``out`` as ended; call it when all messages have landed, then run the job again."""
    marks = os.path.join(out, "end")
    last = [F.lit(None).cast(f.dataType).alias(f.name) for f in spark.read.parquet(marks).schema]
    spark.range(1).select(*last).write.mode("append").parquet(marks)


def read_part(spark: SparkSession, out: str, columns: str, part: str, last: bool = False) -> DataFrame:
    """All rows of one part that the job at ``out`` has written, or only those of its last batch."""
    rows = spark.read.schema(f"{columns}, batch int").parquet(os.path.join(out, "rows"))
    if last:
        rows = rows.where(F.col("batch") == rows.where(F.col("part") == part).agg(F.max("batch")).first()[0])
    return rows.where(F.col("part") == part).drop("part", "batch")


def clock_time(event: str = "event_ts", arrival: str = "arrival_ts") -> Column:
    """How far a message moves the event clock, in epoch milliseconds: never past its own arrival."""
    return F.unix_millis(F.least(event, arrival))


def clock_row(clock_ms: int | None, name: str = "clock") -> list[Column]:
    """The columns of a row that carries a clock."""
    return [F.lit(clock_ms).cast("bigint").alias("clock_ms"), F.lit(name).alias("part")]


def clock_of(before: DataFrame, times: DataFrame | None = None, name: str = "clock") -> int | None:
    """The carried clock, moved on by the one column of ``times``."""
    clocks = before.where(F.col("part") == name).select("clock_ms")
    return (clocks if times is None else clocks.union(times)).agg(F.max("clock_ms")).first()[0]


def with_clock(rows: DataFrame, start_ms: int | None, event: str = "event_ts", arrival: str = "arrival_ts",
               tie: str = "msg_offset") -> DataFrame:
    """``rows`` with ``clock_ms``: the event clock that all earlier arrivals have set, null for the first of all.

    Each arrival second is put in order by itself, after the greatest time of the seconds before.
    """
    timed = rows.withColumn("_second", second_bucket(arrival)).withColumn("_time", clock_time(event, arrival))
    within = Window.partitionBy("_second").orderBy(arrival, tie).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = timed.groupBy("_second").agg(F.max("_time").alias("_most")).select("_second", F.max("_most").over(earlier).alias("_most"))
    return timed.withColumn("_within", F.max("_time").over(within)).join(seconds, "_second").withColumn(
        "clock_ms", F.greatest(F.lit(start_ms).cast("bigint"), "_most", "_within")).drop("_second", "_time", "_within", "_most")
