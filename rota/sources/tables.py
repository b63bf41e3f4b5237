"""Reading tables with their declared schemas and writing new snapshots.

A table change never rewrites files in place. Each run writes its tables to a
fresh folder and then records them in a manifest; readers follow the newest
manifest. A failed run leaves no manifest, so the previous snapshot stays
current, and a rerun simply writes another folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` (``{root}/{name}.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def new_version() -> str:
    """A sortable, unique folder name for one run's output."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, base: str, name: str, version: str) -> str:
    """Write ``df`` as table ``name`` of run ``version`` under ``base``; returns its folder."""
    path = f"{base.rstrip('/')}/{name}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, base: str, version: str, paths: dict[str, str]) -> None:
    """Record the tables of run ``version`` as current, after all of them were written."""
    rows = [(version, name, path) for name, path in sorted(paths.items())]
    manifest = spark.createDataFrame(rows, "version string, table_name string, path string")
    manifest.coalesce(1).write.mode("errorifexists").json(
        f"{base.rstrip('/')}/_manifests/{version}"
    )


def write_and_publish(spark: SparkSession, base: str, tables: dict[str, DataFrame],
                      version: str | None = None) -> dict[str, str]:
    """Write several tables of one run, then publish them together."""
    version = version or new_version()
    paths = {name: write_snapshot(df, base, name, version) for name, df in tables.items()}
    publish(spark, base, version, paths)
    return paths


def current_path(spark: SparkSession, base: str, name: str) -> str | None:
    """Folder of the newest published snapshot of ``name`` under ``base``."""
    manifests = spark.read.schema("version string, table_name string, path string").json(
        f"{base.rstrip('/')}/_manifests/*"
    )
    row = (manifests.filter(F.col("table_name") == name)
           .orderBy(F.col("version").desc()).select("path").first())
    return row["path"] if row else None


def read_current(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = current_path(spark, base, name)
    if path is None:
        raise FileNotFoundError(f"no published snapshot of {name} under {base}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
