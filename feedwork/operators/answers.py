"""A store of an external service's answers, so that each id is asked about only until it has one.

Every request leaves a row in the store: the id and the body, or null where no answer came in
time. Tasks store answers block by block as they come in. A task that is tried again
looks up what its earlier attempt has stored, and a later run what all runs before it have, so
no answered request is repeated but those of a block that was lost before it was stored.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.operators.joins import spread_join
from feedwork.operators.service import Fetch, ServiceTimeout, http_fetch
from feedwork.streaming.keyed import path_exists

REQUESTS = "id string, body string"


def read_answers(spark: SparkSession, store: str) -> DataFrame:
    """One row per id that was ever asked about: its answer, null without one, and its ``requests``."""
    asked = (spark.read.schema(REQUESTS).option("recursiveFileLookup", True).parquet(store) if path_exists(spark, store)
             else spark.createDataFrame([], REQUESTS))
    return asked.groupBy("id").agg(F.max("body").alias("body"), F.count("*").alias("requests"))


def ask_missing(ids: DataFrame, store: str, url: str, timeout: float = 5.0, fetch: Fetch | None = None, tasks: int = 32,
                concurrency: int = 16, block: int = 1000) -> int:
    """Ask once about each distinct ``id`` (text) without a stored answer; returns the number of requests.

    ``url`` holds ``{key}`` in place of the id. A timeout, a failed connection or a status of 500 and more is no
    answer; the next run asks again. ``tasks`` times ``concurrency`` requests run at a time at most.
    """
    answered = read_answers(ids.sparkSession, store).where("body IS NOT NULL").select("id")
    missing = ids.select("id").where("id IS NOT NULL").distinct().join(answered, "id", "left_anti")
    call, run = fetch or http_fetch, uuid.uuid4().hex

    def answer(key: str) -> str | None:
        try:
            status, body = call(url.format(key=key), timeout)
        except (ServiceTimeout, ConnectionError):
            return None
        return body if status < 500 else None

    def ask(batches):
        files, folder = fs.FileSystem.from_uri(f"{store}/{run}/{TaskContext.get().partitionId()}")
        files.create_dir(folder)
        earlier = [f.path for f in files.get_file_info(fs.FileSelector(folder)) if not f.base_name.startswith("_")]
        done = {key for path in earlier for key in pq.read_table(path, ["id"], filesystem=files)["id"].to_pylist()}
        with ThreadPoolExecutor(concurrency) as pool:
            for batch in batches:
                keys = [key for key in batch["id"].to_pylist() if key not in done]
                for i in range(0, len(keys), block):
                    part, name = keys[i:i + block], f"{uuid.uuid4().hex}.parquet"
                    rows = pa.table({"id": pa.array(part, pa.string()), "body": pa.array(pool.map(answer, part), pa.string())})
                    pq.write_table(rows, f"{folder}/_{name}", filesystem=files)
                    files.move(f"{folder}/_{name}", f"{folder}/{name}")  # readers see whole files only
                    yield pa.record_batch({"requests": pa.array([len(part)], pa.int64())})

    return missing.repartition(tasks, "id").mapInArrow(ask, "requests bigint").agg(F.sum("requests")).first()[0] or 0


def publish_answered(messages: DataFrame, key: str, store: str, topic: str, type_label: str) -> DataFrame:
    """Publish each message whose id has an answer to the folder ``topic``, once; returns what the topic holds.

    ``messages`` has ``msg_offset`` and ``key``; ``value`` is the published text.
    """
    spark = messages.sparkSession
    answers = read_answers(spark, store).where("body IS NOT NULL")
    keyed = messages.select("msg_offset", key, F.col(key).cast("string").alias("id")).where("id IS NOT NULL")
    rows = spread_join(keyed, answers, "id", "msg_offset").select("msg_offset", key, "body", "requests")
    rows = rows.withColumn("value", F.to_json(F.struct(F.lit(type_label).alias("type"), "msg_offset", key, "body")))
    if path_exists(spark, topic):
        rows = rows.join(spark.read.schema(rows.schema).parquet(topic).select("msg_offset"), "msg_offset", "left_anti")
    rows.write.mode("append").parquet(topic)
    return spark.read.schema(rows.schema).parquet(topic)
