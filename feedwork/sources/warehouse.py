"""Catalog tables: external CSV tables, managed columnar copies, partitioned loads.

These wrap Spark SQL DDL so jobs can register, promote and maintain tables by
name. Tables created here live in the database the caller names; jobs give each
run its own database under the shared folder (:func:`feedwork.session.run_database`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _table_type(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None


def external_table(spark: SparkSession, name: str, schema: T.StructType, path: str, header: bool = False,
                   fmt: str = "csv", **options: str) -> DataFrame:
    """(Re)register ``name`` over the files at ``path`` with a declared schema and scan it by name.

    An existing external registration is replaced (its files stay); an existing
    managed table of that name is left alone and an error is raised.
    """
    kind = _table_type(spark, name)
    if kind is not None and kind.upper() != "EXTERNAL":
        raise ValueError(f"{name} exists as a {kind} table; not replacing it")
    if kind is not None:
        spark.sql(f"DROP TABLE {name}")
    settings = ", ".join(f"{key} '{value}'" for key, value in {"header": str(header).lower(), **options}.items())
    spark.sql(f"CREATE TABLE {name} ({ddl_columns(schema)}) USING {fmt} OPTIONS ({settings}) LOCATION '{path}'")
    return spark.table(name)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read a folder of CSV files with a declared schema (no inference)."""
    return spark.read.schema(schema).option("header", header).option("ignoreLeadingWhiteSpace", True).csv(path)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def promote_to_orc(df: DataFrame, name: str) -> DataFrame:
    """Copy ``df`` into the managed ORC table ``name`` unless that table already exists."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        df.write.format("orc").mode("ignore").saveAsTable(name)
    return spark.table(name)


def save_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: Iterable[str] = (),
               path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as the new table ``name``, optionally partitioned and external at ``path``.

    ``mode="ignore"`` keeps an existing table as it is (a rerun then changes nothing).
    """
    w = df.write.format(fmt).mode(mode)
    parts = list(partition_by)
    if parts:
        w = w.partitionBy(*parts)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def store_build(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a new build of ``name`` and return that build.

    Each build is a table of its own and ``name`` a view of the newest, so readers never see half a build.
    """
    build = f"{name}_{uuid.uuid4().hex[:10]}"
    stored = save_table(df, build, fmt="orc")
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {build}")
    return stored


def land_checked(parsed: DataFrame, name: str, ok_value: str = "ok") -> DataFrame:
    """Store parsed rows once as the new table ``name``, and the rejected ones as ``<name>_quarantine`` too.

    ``parsed`` has a ``status`` column. The quarantine is copied from the stored
    rows, so that the raw feed is parsed once. Returns the stored rows.
    """
    stored = save_table(parsed, name)
    save_table(stored.where(stored["status"] != ok_value), f"{name}_quarantine")
    return stored


def refresh(spark: SparkSession, name: str) -> DataFrame:
    """Re-read a stored table after its files changed."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df``; columns are matched by name.

    Dynamic partition overwrite: partitions absent from ``df`` keep their rows;
    the files of the partitions present are replaced, as a partitioned load intends.
    """
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    (df.select(*target_cols).write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").insertInto(table))


def load_version(rows: DataFrame, table: str, column: str, version: int) -> None:
    """Store ``rows`` as the partition ``column=version`` of ``table``, in place of an earlier load of it.

    The table is created if need be. Columns that it lacks are added; columns that ``rows`` lacks become null.
    A column whose type has changed is an error.
    """
    spark = rows.sparkSession
    if not table_exists(spark, table):
        spark.sql(f"CREATE TABLE {table} ({ddl_columns(rows.schema)}, `{column}` int) USING parquet PARTITIONED BY (`{column}`)")
    have = {f.name: f.dataType for f in spark.table(table).schema}
    changed = [f.name for f in rows.schema if have.get(f.name, f.dataType) != f.dataType]
    if changed:
        raise ValueError(f"{table} holds {', '.join(changed)} with another type")
    added = T.StructType([f for f in rows.schema if f.name not in have])
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl_columns(added)})")
    lacking = {name: F.lit(None).cast(kind) for name, kind in have.items() if name not in rows.columns}
    overwrite_partitions(rows.withColumns({**lacking, column: F.lit(version)}), table)


def partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The table's partitions as ``{column: value}`` dicts (catalog metadata only)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = {}
        for part in row[0].split("/"):
            k, v = part.split("=", 1)
            spec[k] = v
        out.append(spec)
    return out


def retain_partitions(spark: SparkSession, table: str, column: str, keep: Iterable) -> None:
    """Detach every partition whose ``column`` value is not in ``keep``; files stay in place.

    Spark rejects inequality in a partition spec, so each partition is dropped by equality.
    The table must be external, so that dropping a partition keeps its files.
    """
    kind = _table_type(spark, table)
    if kind is None or kind.upper() != "EXTERNAL":
        raise ValueError(f"{table} must be an external table, so that detached partitions keep their files")
    keep_s = {str(k) for k in keep}
    doomed = [spec[column] for spec in partitions(spark, table) if spec[column] not in keep_s]
    for i in range(0, len(doomed), 500):
        specs = ", ".join(f"PARTITION ({column} = {v!r})" for v in doomed[i:i + 500])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Rediscover partitions from the table's folder."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
