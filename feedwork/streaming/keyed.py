"""Keyed tables on plain partitioned Parquet, written from ``foreachBatch``.

Each micro-batch has the folder ``batch_id=<n>`` and writes it in overwrite mode, so
a batch that is repeated after a failure replaces its own rows. Readers take the
folder as a partitioned table and resolve keys across batches:

* an *upsert* table keeps, per key, the row that is greatest in a given order,
  so a late row older than the stored one never wins;
* an *insert-only* table stores the first row per key and never updates it:
  rows whose key is already stored by an earlier batch, or that come later in
  the same batch, go to a reject table. Comparing only with earlier batches
  means a replayed batch never rejects its own rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that its URI names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (), fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Write one micro-batch to its own folder, in place of an earlier attempt at the same batch."""
    options = {"partitionOverwriteMode": "static"} | (options or {})
    df.write.mode("overwrite").format(fmt).options(**options).partitionBy(*partition_by).save(
        os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """All batches of a table, with their ``batch_id``; ``None`` when nothing was written."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(path)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row greatest in ``order`` (a partial aggregation)."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*")


def upsert_latest(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Upsert one micro-batch: store each key's greatest row of the batch."""
    write_batch(latest_per_key(batch, keys, order), path, batch_id)


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], schema=None) -> DataFrame | None:
    """The upsert table: per key, the greatest row over all batches; for ``schema`` see :func:`read_inserted`."""
    df = read_inserted(spark, path, schema)
    return None if df is None else latest_per_key(df, keys, order)


def insert_new_keys(batch: DataFrame, batch_id: int, table: str, rejects: str, keys: Sequence[str],
                    order: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Insert-only load of one micro-batch into ``table``; repeated keys go to ``rejects``.

    Rows of equal ``keys`` must have equal ``partition_by`` columns. Then only the stored keys between the
    least and greatest value of the first of these columns in the batch are read.
    """
    keys = list(keys)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    rows = batch.withColumn("_rank", rank).withColumn("_stored", F.lit(False))
    stored = read_batches(batch.sparkSession, table, StructType([*batch.schema.fields]).add("batch_id", "integer"))
    if stored is not None:
        earlier = stored.where(F.col("batch_id") < batch_id)
        for column in partition_by[:1]:
            earlier = earlier.where(F.col(column).between(*batch.agg(F.min(column), F.max(column)).first()))
        known = earlier.select(*keys).distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, keys, "left").withColumn("_stored", F.coalesce("_known", F.lit(False))).drop("_known")
    rows = rows.select(*batch.columns, "_rank", "_stored").persist()
    try:
        new = (F.col("_rank") == 1) & ~F.col("_stored")
        reason = F.when(F.col("_rank") > 1, "repeated key in batch").otherwise("key already stored")
        write_batch(rows.where(new).drop("_rank", "_stored"), table, batch_id, partition_by)
        write_batch(rows.where(~new).withColumn("reason", reason).drop("_rank", "_stored"), rejects, batch_id)
    finally:
        rows.unpersist()


def read_inserted(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The stored rows; ``schema`` is needed where the table may have none, as before the first message arrives."""
    df = read_batches(spark, path, schema, fmt)
    if df is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return df.drop("batch_id")
