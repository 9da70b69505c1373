"""Staging of rows that a job reads more than once.

Jobs whose plan uses their input in several branches (a per-bucket total joined
back to the rows, an as-of merge, a carry between chunks) would otherwise scan
and parse the raw feed once per branch. Writing the narrowed rows once as
Parquet in the run's shared folder and reading them back makes every branch a
column-pruned scan of typed data, and cuts the lineage: after the loss of an
executor, work restarts from the staged files and not from the raw feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from feedwork.session import run_dir


def stage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under a new run folder and return the Parquet read of it."""
    spark = df.sparkSession
    path = os.path.join(run_dir(spark, f"stage-{name}"), name)
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
