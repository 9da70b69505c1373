"""Jobs over the landed tables as a whole: row counts and lookup validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwork.operators import reports
from feedwork.sources.landed import FEEDS, load


def table_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each landed table as stored (repeated and invalid rows included)."""
    return reports.row_counts({name: load(spark, base_dir, name) for name in FEEDS})


def site_lookup_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites with missing or suspect location fields, one row per site and issue."""
    s = load(spark, base_dir, "sensor_sites")
    dup = s.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n"))
    s = s.join(dup, "site_id", "left")
    issues = F.array_compact(F.array(
        F.when(F.col("city").isNull(), F.lit("null_city")),
        F.when(F.col("city") != F.trim("city"), F.lit("padded_city")),
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("null_coords")),
        F.when(~F.col("lat").between(-90, 90) | ~F.col("lon").between(-180, 180), F.lit("coords_out_of_range")),
        F.when(F.col("_n") > 1, F.lit("duplicate_id")),
    ))
    return s.select("site_id", F.explode(issues).alias("issue")).distinct()
