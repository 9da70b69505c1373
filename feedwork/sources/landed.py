"""Landed feed tables.

Each feed is stored as Parquet under a base folder, one ``<name>.parquet`` per
feed. Reading through :func:`load` keeps the scan lazy, so Catalyst prunes
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: The landed feeds of the monitor, as stored.
FEEDS = (
    "payment_feed", "fx_feed", "sensor_feed", "sensor_messages", "tag_feed",
    "relay_log", "road_feed", "ticket_lines", "chargebacks", "sensor_sites",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(base_dir, name))
