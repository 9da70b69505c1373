"""Topic sources and sinks for Structured Streaming.

A topic is read either from Kafka or from a folder of landed files that carry
the same envelope (``msg_offset``, ``kafka_partition``, ``arrival_ts`` and a
text payload). The Kafka connector is not bundled; its options are built here
and used when the connector is on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Envelope of a landed topic row with a text payload.
ENVELOPE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RELAY_ENVELOPE = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("committed", T.BooleanType()),
    T.StructField("line", T.StringType()),
])


#: Low bits of a message id that hold the offset within its partition.
OFFSET_BITS = 44


def kafka_options(endpoint: str, topic: str, start: str = "earliest", committed_only: bool = False,
                  max_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a Kafka topic read; ``start`` is explicit (``earliest``, ``latest`` or JSON offsets)."""
    opts = {"kafka.bootstrap.servers": endpoint, "subscribe": topic, "startingOffsets": start,
            "failOnDataLoss": "true"}
    if committed_only:
        opts["kafka.isolation.level"] = "read_committed"
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return opts


def message_id(partition: Column, offset: Column) -> Column:
    """An id that is unique in the topic: the partition above the low :data:`OFFSET_BITS` bits, the offset in them."""
    return F.shiftleft(partition.cast("bigint"), OFFSET_BITS) + offset


def kafka_envelope(messages: DataFrame) -> DataFrame:
    """Kafka's columns as the landed envelope, for JSON (``value``) and text (``line``) topics alike.

    Offsets repeat between partitions, so ``msg_offset`` holds the partition above
    the low :data:`OFFSET_BITS` bits and is unique in the topic. Aborted sends don't
    arrive where the topic is read with ``committed_only``.
    """
    text = F.col("value").cast("string")
    return messages.select(
        message_id(F.col("partition"), F.col("offset")).alias("msg_offset"),
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("partition_offset"), F.col("timestamp").alias("arrival_ts"), text.alias("value"),
        text.alias("line"), F.lit(True).alias("committed"))


def kafka_copies(messages: DataFrame) -> DataFrame:
    """Messages as Kafka's sink takes them: in their own partition, with their source position as headers.

    That sink delivers at least once. Copies of a message have equal headers, by which readers drop them.
    """
    def header(name: str) -> Column:
        return F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value"))

    return messages.select(F.col("kafka_partition").alias("partition"), F.col("value").cast("binary").alias("value"),
                           F.array(header("kafka_partition"), header("partition_offset")).alias("headers"))


def kafka_originals(messages: DataFrame) -> DataFrame:
    """Messages that :func:`kafka_copies` sent, with their source position; read them with Kafka's ``includeHeaders``.

    Copies of a message come with the same position, by which
    :func:`feedwork.streaming.payments.run_card_spending` tells them.
    """
    sent = F.map_from_entries(F.transform("headers", lambda h: F.struct(h["key"], h["value"].cast("string"))))
    return messages.select(sent["kafka_partition"].cast("int").alias("kafka_partition"),
                           sent["partition_offset"].cast("bigint").alias("partition_offset"),
                           F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, source: str, topic: str | None = None, start: str = "earliest",
               committed_only: bool = False, fmt: str = "parquet", schema: T.StructType = ENVELOPE,
               file_name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame with the landed envelope.

    ``fmt="kafka"`` reads ``topic`` from brokers at ``source``, see :func:`kafka_envelope`. Otherwise ``source`` is a
    folder of landed files; with ``file_name``, one table in it, which is a file or itself a folder of files. Files
    are taken in order, ``max_files_per_trigger`` at a time.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**kafka_options(source, topic, start, committed_only)).load()
        return kafka_envelope(raw)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only where a pattern names it.
    out = reader.load(os.path.join(source, f"{{{file_name}}}") if file_name else source)
    if committed_only and "committed" in out.columns:
        out = out.where(F.col("committed"))
    return out


def write_topic(df: DataFrame, sink: str, checkpoint: str, topic: str | None = None, fmt: str = "text",
                endpoint: str | None = None, trigger: dict | None = None, query_name: str | None = None):
    """Publish a ``value`` column to a topic (Kafka) or a folder of text files.

    File sinks are exactly once (the sink log records committed batches);
    the Kafka sink is at least once, so a restart may repeat the last batch.
    """
    w = df.select(F.col("value").cast("string").alias("value")).writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if fmt == "kafka":
        w = w.format("kafka").option("kafka.bootstrap.servers", endpoint).option("topic", topic)
    else:
        w = w.format(fmt).option("path", sink)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()
